"""The trie of all conversation prefixes, built from sorted shards and a small skeleton between them."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.tables import materialize

#: Turns of a shard, the most shards, and bytes of splitter paths: what is broadcast stays below that.
TURNS, SHARDS, SPLITTER_BYTES = 20_000, 20_000, 64 << 20
#: Only conversations of at most so many turns serve as splitters.
LONGEST_SPLITTER = 256
#: Digest of a turn in bytes, and conversations per piece of a list that spans shards.
DIGEST, PIECE = 16, 100_000

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: A node that spans shards is named by the first splitter that starts with it, and its depth.
_FOUND = f"{_NODE}, splitter int, parent_splitter int, ends string"
_NAMES = [f.split()[0] for f in _FOUND.split(", ")]
_TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[f.split()[1]] for f in _FOUND.split(", ")]


class Skeleton:
    """Paths of the splitters. Their prefixes are the only nodes that can have members in several shards."""

    def __init__(self, keys: list[tuple[list[bytes], int]]):
        self.keys = keys
        # for each splitter and depth, the first splitter with the same prefix
        self.first: list[list[int]] = []
        for i, (path, _) in enumerate(keys):
            shared = 0
            if i:
                for a, b in zip(keys[i - 1][0], path):
                    if a != b:
                        break
                    shared += 1
            self.first.append((self.first[i - 1][: shared + 1] if i else []) + [i] * (len(path) - shared if i else len(path) + 1))

    def shard(self, path: list[bytes], conv_id: int) -> int:
        return bisect_right(self.keys, (path, conv_id))


class _Node:
    __slots__ = ("digest", "chars", "low", "high", "smallest", "convs", "children", "leaves", "saved", "ends", "piece", "waiting")

    def __init__(self, digest: bytes, chars: int, low: bool, high: bool):
        self.digest, self.chars, self.low, self.high = digest, chars, low, high
        self.smallest, self.convs, self.children, self.leaves, self.saved = 1 << 63, 0, 0, 0, 0
        self.ends, self.piece, self.waiting = None, [], []


class _Shard:
    """One pass over the sorted paths of a shard with only the nodes of the current path open.

    A node's totals go to the node above when it closes, those of a node that spans shards as partial sums: what
    counts once for each node is added by the last shard that has members of it.
    """

    def __init__(self, number: int, skeleton: Skeleton):
        self.low = skeleton.keys[number - 1][0] if number else None
        self.high = skeleton.keys[number][0] if number < len(skeleton.keys) else None
        self.low_names = skeleton.first[number - 1] if number else []
        self.high_names = skeleton.first[number] if number < len(skeleton.keys) else []
        self.open = [_Node(b"", 0, self.low is not None, self.high is not None)]
        self.found: list[tuple] = []

    def add(self, path: list[bytes], chars: list[int], conv_id: int) -> None:
        shared = 0
        for node, digest in zip(self.open[1:], path):
            if node.digest != digest:
                break
            shared += 1
        self.close(shared + 1)
        for d in range(shared, len(path)):
            above, digest = self.open[-1], path[d]
            self.open.append(_Node(
                digest, chars[d], above.low and d < len(self.low) and self.low[d] == digest, above.high and d < len(self.high) and self.high[d] == digest))
        node = self.open[-1]
        node.convs += 1
        node.smallest = min(node.smallest, conv_id)
        if node.low or node.high:
            node.piece.append(conv_id)
            if len(node.piece) == PIECE:
                self.give_piece(node, len(self.open) - 1)
        elif node.ends is None:
            node.ends = hashlib.sha256(str(conv_id).encode())
        else:
            node.ends.update(f",{conv_id}".encode())

    def name(self, node: _Node, depth: int) -> int | None:
        return self.low_names[depth] if node.low else self.high_names[depth] if node.high else None

    def give_piece(self, node: _Node, depth: int) -> None:
        ids, node.piece = ",".join(map(str, node.piece)), []
        self.found.append((int(ids.split(",", 1)[0]), depth, *[None] * 6, self.name(node, depth), None, ids))

    def close(self, size: int) -> None:
        """Close the deepest nodes until `size` are open."""
        while len(self.open) > size:
            node = self.open.pop()
            depth, last = len(self.open), not node.high
            leaves = node.leaves + (last and not node.children)
            saved = node.saved + node.chars * (node.convs - last)
            above = self.open[-1] if self.open else None
            if above is not None:
                above.convs += node.convs
                above.smallest = min(above.smallest, node.smallest)
                above.children += last
                above.leaves += leaves
                above.saved += saved
            if node.piece:
                self.give_piece(node, depth)
            name = self.name(node, depth)
            ends = None if name is not None else (node.ends or hashlib.sha256()).hexdigest()
            # the node above is known in full when it closes, unless it spans shards
            self.found += [(i, d, node.smallest, *rest) for i, d, _, *rest in node.waiting]
            row = (node.smallest, depth, None, node.convs, node.children, leaves, saved, ends, name, None, None)
            if above is None:
                self.found.append(row)
            elif above.low or above.high:
                self.found.append((*row[:9], self.name(above, depth - 1), None))
            else:
                above.waiting.append(row)


def _paths(turns: DataFrame, members: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """conv_id and the digest and length of its turns in order; texts are left behind before anything is shuffled."""
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    whole = F.concat(F.octet_length(by).cast("string"), F.lit(":"), by, said)
    digest = F.substring(F.unhex(F.sha2(whole.cast("binary"), 256)), 1, DIGEST)
    steps = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.struct(F.col(turn).alias("turn"), digest.alias("digest"), F.length(said).alias("chars")).alias("step"))
    if members is not None:
        steps = steps.unionByName(members.select(F.col(conv_id).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("step"))
    path = F.transform(ordered, lambda s: F.struct(s["digest"].alias("digest"), s["chars"].alias("chars")))
    return steps.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


def _splitters(paths: DataFrame) -> list[tuple[list[bytes], int]]:
    """Sampled rows that cut the sorted paths into shards of about TURNS turns."""
    rows, turns = paths.agg(F.count("*"), F.sum(F.size("path") + 1)).first()
    shards = min(SHARDS, -(-(turns or 0) // TURNS))
    if shards < 2:
        return []
    sample = paths.where(F.size("path") <= LONGEST_SPLITTER).sample(min(1.0, 8 * shards / rows), seed=1)
    keys = sorted(([bytes(d) for d in r.digest], r.conv_id) for r in sample.select("path.digest", "conv_id").collect())
    keys = [keys[len(keys) * i // shards] for i in range(1, shards)] if len(keys) >= shards else keys
    while sum(len(path) + 1 for path, _ in keys) * DIGEST > SPLITTER_BYTES:
        keys = keys[::2]
    return keys


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)


def _listed(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[int], int]]:
    """Digests, lengths and conv_id of each row."""
    path = batch["path"]
    steps, offsets = path.flatten(), path.offsets
    digests, chars = (steps.field(i).to_pylist() for i in range(2))
    ends = [o - offsets[0].as_py() for o in offsets.to_pylist()]
    for a, b, i in zip(ends, ends[1:], batch["conv_id"].to_pylist()):
        yield digests[a:b], chars[a:b], i


def _ends(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each node's list of conversations, read piece by piece in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        done = lambda: pa.RecordBatch.from_pylist([{"splitter": current[0], "depth": current[1], "ends_sha256": digest.hexdigest()}], schema)
        schema = pa.schema([("splitter", pa.int32()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            for splitter, depth, ids in zip(*(batch[c].to_pylist() for c in ("splitter", "depth", "ends"))):
                if (splitter, depth) != current:
                    if current:
                        yield done()
                    current, digest = (splitter, depth), hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
        if current:
            yield done()

    ordered = pieces.repartition("splitter", "depth").sortWithinPartitions("splitter", "depth", "conv_id")
    return ordered.select("splitter", "depth", "ends").mapInArrow(run, "splitter int, depth long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, members: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations, the empty one included.

    `turns` has one row per turn; `members` may add ids of conversations without turns. A conversation's turns are ordered by
    `turn`, null first; those that tie come in an order that their content decides. A null role or text counts as empty.
    Rows without conv_id are left out, other columns are ignored, and an empty table gives no rows.

    A node is told by `conv_id`, the smallest conversation that starts with it, and `depth`. `parent_conv_id` is that of the node
    above (null for the root), `n_convs` counts the conversations, `n_children` the nodes right below, `n_leaves` the nodes of its
    subtree that have none. `saved_tokens` adds up over the subtree what sharing saves: the length of a node's last text for every
    conversation but one. `ends_sha256` is the digest of the ascending, comma-joined ids of the conversations that end there.

    Conversations are sorted by path and cut into shards at sampled splitters. Only prefixes of the splitters can have members
    in several shards: their partial sums are added up, all other nodes are finished inside their shard. A path of digests,
    16 bytes a turn, is the largest thing held at once.
    """
    paths = materialize(_paths(turns, members, conv_id, turn, role, text))
    skeleton = Skeleton(_splitters(paths))
    n = len(skeleton.keys) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = [skeleton.shard(path, i) for path, _, i in _listed(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32())], [*batch.schema.names, "shard"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            if not len(batch):
                continue
            shard = shard or _Shard(batch["shard"][0].as_py(), skeleton)
            for path, chars, i in _listed(batch):
                shard.add(path, chars, i)
                if len(shard.found) > 10_000:
                    yield _batch(shard.found)
                    shard.found = []
        if shard:
            shard.close(0)
            for a in range(0, len(shard.found), 10_000):
                yield _batch(shard.found[a : a + 10_000])

    dealt = paths.mapInArrow(deal, "conv_id long, path array<struct<digest:binary,chars:int>>, shard int")
    found = materialize(dealt.repartitionById(n, F.col("shard")).sortWithinPartitions("path", "conv_id").mapInArrow(finish, _FOUND))
    node = ["splitter", "depth"]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spanning = found.where("splitter is not null and ends is null").groupBy(*node).agg(F.min("conv_id").alias("conv_id"), F.max("parent_splitter").alias("parent_splitter"), *sums)
    none = F.lit(hashlib.sha256().hexdigest())
    spanning = materialize(spanning.join(_ends(found.where("ends is not null")), node, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)))
    above = spanning.select(F.col("splitter").alias("parent_splitter"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    nodes = found.where("splitter is null").drop("ends", "splitter").unionByName(spanning.drop("splitter"), allowMissingColumns=True)
    # at most one row for each 16 bytes of splitters
    return nodes.join(F.broadcast(above), ["parent_splitter", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
