"""Packing token sequences of fixed capacity by balanced attention cost."""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Tokens that are packed together; only the last few sequences of such a group are short.
GROUP_TOKENS = 1 << 21
#: How the pretokenizer of byte-level vocabularies splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def byte_alphabet() -> dict[str, int]:
    """Printable stand-ins of the 256 bytes in byte-level vocabulary files, to the bytes they stand for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file whose ids ascend in merge order."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoder(path: str) -> Callable[[str], list[int]]:
    """Function giving the token ids of a text by a byte-level tokenizer file.

    tiktoken's pattern runs out of stack in a run of a million blanks. The tokenizers library takes
    such texts; it is slower and gives the same ids.
    """
    encoding = load_encoding(path)
    library: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            if not library:
                library.append(Tokenizer.from_file(path))
            return library[0].encode(text, add_special_tokens=False).ids

    return encode


def attention_cost(length: int, linear: float, quadratic: float) -> float:
    """Estimated cost of one document piece in a sequence: its tokens attend to one another only."""
    return linear * length + quadratic * length * length


def balanced(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 512) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to sequences: (document, start, length, sequence, offset) for each piece.

    Documents go in descending length to the sequence of lowest cost that has room for them. There
    are as many sequences as the tokens fill, so when no sequence has room, a document is cut to
    fill the one with most room. What is left over in the end fills sequences whose sizes are
    powers of two, so nothing needs padding.
    """
    total = int(lengths.sum())
    sizes = [capacity] * (total // capacity) + [1 << b for b in reversed(range(capacity.bit_length())) if total % capacity >> b & 1]
    pieces, used, cost = [], [0] * len(sizes), [0.0] * len(sizes)
    open_: list[tuple[float, int]] = [(0.0, s) for s in range(len(sizes))]
    roomiest = [(-size, s) for s, size in enumerate(sizes)]
    heapq.heapify(roomiest)

    def put(doc: int, start: int, length: int, s: int) -> None:
        pieces.append((doc, start, length, s, used[s]))
        used[s] += length
        cost[s] += attention_cost(length, linear, quadratic)
        if used[s] < sizes[s]:
            heapq.heappush(open_, (cost[s], s))
            heapq.heappush(roomiest, (used[s] - sizes[s], s))

    # a document longer than a sequence is cut before it takes its place in the order
    whole = [(doc, start, min(capacity, n - start)) for doc, n in enumerate(lengths.tolist()) for start in range(0, n, capacity)]
    for doc, start, left in sorted(whole, key=lambda piece: -piece[2]):
        while left:
            while used[roomiest[0][1]] - sizes[roomiest[0][1]] != roomiest[0][0]:
                heapq.heappop(roomiest)
            room, s = -roomiest[0][0], roomiest[0][1]
            if room <= left:
                heapq.heappop(roomiest)
                put(doc, start, room, s)
                start, left = start + room, left - room
                continue
            # the cheapest sequence with room; dearer entries of the same sequence are out of date
            full = []
            while True:
                price, s = heapq.heappop(open_)
                if price != cost[s] or used[s] == sizes[s]:
                    continue
                if sizes[s] - used[s] >= left:
                    break
                full.append((price, s))
            for entry in full:
                heapq.heappush(open_, entry)
            put(doc, start, left, s)
            left = 0
    return pieces


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` (a power of two) tokens.

    Each document is its ids by the byte-level tokenizer file `tokenizer` and then `end_id`; a null text is
    empty, so it is `end_id` alone. Returns one row per piece of a document: (doc_id, start, length,
    doc_tokens, sequence_id, offset, ids), where start counts the document's ids before the piece,
    offset those before it in the sequence, and ids holds the piece's ids as little-endian
    unsigned 32-bit integers. Every id lies in exactly one piece. Repeated rows are documents of
    their own. Other columns are ignored.

    Documents are packed where they are read, a group of about GROUP_TOKENS tokens at a time, so no
    text or token is shuffled, and sequence ids are the same if a task runs again.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 36
        names: list[int | None] = []
        ids: list[bytes] = []
        tokens = 0

        def group() -> pa.RecordBatch:
            pieces = balanced(np.array([len(x) // 4 for x in ids], np.int64), capacity)
            doc, start, length, of, offset = (np.array(c, np.int64) for c in zip(*pieces))
            return pa.RecordBatch.from_arrays([
                pa.array([names[d] for d in doc], pa.int64()), pa.array(start), pa.array(length),
                pa.array([len(ids[d]) // 4 for d in doc], pa.int64()), pa.array(of + sequence), pa.array(offset),
                pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
            ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for name, body in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = encode(body.as_py() or "")
                ids.append(np.array(found, "<u4").tobytes() + end)
                names.append(name)
                tokens += len(found) + 1
                if tokens >= GROUP_TOKENS:
                    yield group()
                    sequence += tokens // capacity + capacity.bit_length()
                    names, ids, tokens = [], [], 0
        if ids:
            yield group()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(packed, SCHEMA)
