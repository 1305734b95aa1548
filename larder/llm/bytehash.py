"""Words of a whole Arrow text column as arrays: spans in the UTF-8 bytes and 64-bit hashes.

Everything here is vectorised over a batch of documents, so the cost per word is a few dozen
nanoseconds and no Python string is made. A word is a maximal run of bytes that the given table
marks; a document's end always ends a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space and the five ASCII control blanks.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Bytes of letters and digits; every byte of a non-ASCII character counts as one.
LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_SPAN = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two adjacent pieces from the hashes of both; order matters."""
    return mix(a * np.uint64(_BASE) + b)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(_SPAN, base, np.uint64)]), dtype=np.uint64)


_tables: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _tables:
        _tables.extend([_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))])
    return _tables


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows in them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def spans(raw: np.ndarray, rows: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row the index of its first word (one more at the end)."""
    word = np.zeros(len(raw) + 2, dtype=bool)
    word[1:-1] = inside[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[rows] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    return starts, ends, np.searchsorted(starts, rows)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; starts and ends ascend."""
    power, inverse = _power_tables()
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        low = starts[a]
        b = int(np.searchsorted(ends, low + _SPAN, side="right"))
        if b <= a:  # one word longer than the tables: piece by piece
            total = 0
            for i in range(low, ends[a], _SPAN):
                piece = raw[i : min(i + _SPAN, ends[a])]
                part = int((_BYTE[piece] * power[: len(piece)]).sum(dtype=np.uint64))
                total = (total + part * pow(_BASE, int(i - low), 1 << 64)) & _MASK
            out[a] = total
            a += 1
            continue
        piece = raw[low : ends[b - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * power[: len(piece)], out=sums[1:])
        s = starts[a:b] - low
        out[a:b] = (sums[ends[a:b] - low] - sums[s]) * inverse[s]
        a = b
    return mix(out)


def row_slices(column: pa.Array, size: int = 1 << 20):
    """Cut a text column into runs of rows of about `size` bytes, so that temporaries stay small."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    a = 0
    while a < len(column):
        b = int(np.searchsorted(ends, (ends[a - 1] if a else 0) + size, side="right"))
        b = max(b, a + 1)
        yield a, b
        a = b
