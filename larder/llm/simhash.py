"""Near-duplicate documents by 64-bit SimHash fingerprints and a pigeonring candidate filter."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from larder.llm.cells import GROUP, cells_of, link_cell, spread
from larder.llm.components import connected_components, look_up
from larder.sources.tables import materialize

SEED = 42
BLOCK = 4096
#: Most segments that a pair has to agree in.
MOST_EQUAL = 4
#: Room in a cell's number for the choice of segments.
CHOICE_BITS = 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased (A-Z) words' shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts, ends[size - 1 :].tolist())])
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8 << 15):
        bits = np.unpackbits(np.frombuffer(hashes[i : i + (8 << 15)], np.uint8)).reshape(-1, 64)
        whole = len(bits) // 255 * 255
        # sums of 255 bits fit the bytes they are added in
        counts += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def fingerprints(shingle: int):
    """Column function: fingerprint of a text column as a signed long."""

    @F.arrow_udf(LongType())
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return column


def segment_masks(segments: int) -> list[tuple[int, int]]:
    """(shift, mask) of 64 bits cut into a ring of nearly equal segments."""
    edges = [64 * i // segments for i in range(segments + 1)]
    return [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]


def equal_choices(segments: int, max_bits: int) -> list[tuple[int, ...]]:
    """The segments that may be equal in a pair: at most max_bits of them differ, so at least the others agree."""
    return list(combinations(range(segments), segments - max_bits))


def enough_segments(rows: int, max_bits: int, cell_rows: int) -> int:
    """How many segments keep cells at about `cell_rows` rows. More of them agree in more bits, but in more choices."""
    segments = max_bits + 1
    while segments < max_bits + MOST_EQUAL and rows >> (64 * (segments - max_bits) // segments) > cell_rows:
        segments += 1
    return segments


def ring_links(prints: np.ndarray, others: np.ndarray, starts: tuple[int, ...], segments: int, max_bits: int) -> np.ndarray:
    """Which pairs pass the pigeonring chain from one of the `starts` and differ in at most `max_bits` bits.

    If two fingerprints differ in at most k bits, then on a ring of m segments there is a start from
    which every chain of l segments has at most l * k / m differing bits. With m > k, that is a segment in which
    they agree, as all rows given here do in `starts`; longer chains thin the pairs out before the full comparison.
    """
    ring = segment_masks(segments)
    differ = prints[:, None] ^ others[None, :]
    out = np.zeros(differ.size, bool)
    for start in starts:
        shift, mask = ring[(start + 1) % segments]
        spent = np.bitwise_count(differ & np.uint64(mask << shift))
        passed = np.flatnonzero((spent <= 2 * max_bits // segments).ravel())
        flat, spent = differ.ravel()[passed], spent.ravel()[passed]
        for length in range(3, segments + 1):
            shift, mask = ring[(start + length - 1) % segments]
            spent = spent + np.bitwise_count(flat & np.uint64(mask << shift))
            keep = spent <= length * max_bits // segments
            passed, flat, spent = passed[keep], flat[keep], spent[keep]
        out[passed[np.bitwise_count(flat) <= max_bits]] = True
    return out.reshape(differ.shape)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4, cell_rows: int = BLOCK
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most `max_bits` differing bits.

    Returns (doc_id, fingerprint long, component_id): one row per row of `docs`; component_id is the
    smallest doc_id reachable by links. Null and blank texts have fingerprint 0 and link like any
    other. Rows with equal texts always share a group; a null doc_id is grouped but never names
    a group unless the whole group has none. Other columns are ignored.

    Documents become fingerprints before anything is shuffled, equal fingerprints become one, and
    only those that agree in one of max_bits + 1 segments meet, in blocks of bounded size. Where these cells would hold more
    than about `cell_rows` fingerprints, there are more segments, and pairs meet that agree in several. No link is lost.
    """
    prints = materialize(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(shingle)(F.col(text)).alias("fingerprint")))
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    total, different = prints.agg(F.count("*"), F.approx_count_distinct("fingerprint")).first()
    segments = enough_segments(different, max_bits, cell_rows)
    ring, choices = segment_masks(segments), equal_choices(segments, max_bits)
    masks = np.array([sum(ring[i][1] << ring[i][0] for i in chosen) for chosen in choices], np.uint64).view(np.int64).tolist()
    # the number of the choice, then a hash of what agrees
    cell = [
        F.shiftrightunsigned(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(m))), CHOICE_BITS).bitwiseOR(F.lit(i << 64 - CHOICE_BITS))
        for i, m in enumerate(masks)
    ]
    cells = groups.select("fingerprint", F.explode(F.array(*cell)).alias("cell"))

    def link(group: pa.Table) -> pa.Table:
        prints = group["fingerprint"].to_numpy()
        bits, cell = prints.view(np.uint64), group["cell"].to_numpy()
        found = [(np.zeros(0, np.int64),) * 2]
        for left, right in cells_of(group, "cell"):
            starts = choices[int(cell[left[0]]) >> 64 - CHOICE_BITS]
            found.append(link_cell(left, right, lambda a, b: ring_links(bits[a], bits[b], starts, segments, max_bits)))
        return pa.table({"a": prints[np.concatenate([x for x, _ in found])], "b": prints[np.concatenate([y for _, y in found])]})

    links = spread(materialize(cells), "cell", "fingerprint", BLOCK).groupBy(*GROUP).applyInArrow(link, "a long, b long")
    parts = connected_components(links)
    named = materialize(
        groups.join(parts, groups.fingerprint == parts.node, "left")
        .select("fingerprint", "first_id", "copies", F.coalesce("component", "fingerprint").alias("part"))
    )
    smallest = named.groupBy("part").agg(F.min("first_id").alias("component_id"), F.count("*").alias("with_key"))
    by_print = look_up(named, smallest, ["part"], different).select("fingerprint", "component_id", F.col("copies").alias("with_key"))
    return look_up(prints, by_print, ["fingerprint"], total).select("doc_id", "fingerprint", "component_id")
