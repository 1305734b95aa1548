"""Removing word sequences that occur earlier in the corpus, found by level-wise doubling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.bytehash import BLANKS, combine, hash_spans, mix, row_slices, spans, text_bytes

#: UTF-8 bytes of text that one task holds at once.
BUNDLE = 4 << 20
#: Shortest length whose repeats are counted.
SHORTEST = 10


def levels(window: int, shortest: int = SHORTEST) -> list[int]:
    """Lengths from about `shortest` to `window`, each at most twice the one before."""
    lengths = [window]
    while lengths[0] >= 2 * shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` words, built by doubling from those of half the length."""
    runs, size = words, 1
    while size < length:
        step = min(size, length - size)
        runs = combine(runs[: len(runs) - step], runs[step:])
        size += step
    return runs


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[: len(values) - step], values[step:])
        size += step
    return values


class _Slice:
    """Word hashes of a few documents, and which word starts a whole window of one document."""

    def __init__(self, texts: pa.Array, window: int):
        self.raw, self.rows = text_bytes(texts)
        self.starts, self.ends, self.first = spans(self.raw, self.rows, ~BLANKS)
        self.words = hash_spans(self.raw, self.starts, self.ends)
        self.window = window
        n = np.diff(self.first)
        self.left = np.repeat(self.first[1:], n) - np.arange(len(self.words))
        self.whole = np.flatnonzero(self.left >= window)

    def anchors(self, length: int) -> np.ndarray:
        """Per whole window, the lowest hash among its runs of `length` words: equal windows have equal ones."""
        return lowest(sequence_hashes(self.words, length), self.window - length + 1)[self.whole]


def _slices(texts: pa.ChunkedArray, window: int):
    column = pa.concat_arrays(texts.chunks)
    for a, b in row_slices(column):
        piece = _Slice(column.slice(a, b - a), window)
        if len(piece.whole):
            yield a, piece


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop the words of every window of `window` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one; all windows are
    judged on the input. Words are separated by ASCII blanks and compared byte by byte. Returns
    (doc_id, text, n_words, n_removed), one row per row of `docs`. Each run of removed words is cut
    out with the blanks inside it; the rest of the text stays as it is, with its line breaks and
    indentation. A null text has no words and stays null. Rows that repeat a doc_id count as one
    place, so they don't remove one another's words at equal positions; rows with a null doc_id
    stay as they are.
    Columns named in `carry` come back as the fields of `carried`; others are ignored.

    Only windows whose lowest run of half the length occurs twice are looked at in full length, and
    runs that are unique at one length never reach the next. Documents are handled in bundles of
    bounded size, each of which reports a run once, so a passage in very many documents
    doesn't gather in one task.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *([F.struct(*carry).alias("carried")] if carry else []))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # both sides of every later join read this one exchange
    bundles = rows.select(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(max(1, -(-size // BUNDLE)))).alias("bundle"), "*")
    known = None
    steps = levels(window)
    for i, length in enumerate(steps[:-1]):
        known = _repeated(bundles, window, length, steps[i - 1] if i else None, known)
    later = _seen_earlier(bundles, window, steps[-2] if len(steps) > 1 else None, known)

    def strip(texts: pa.Table, seen: pa.Table) -> pa.Table:
        return _strip(texts, seen, window)

    schema = rows.schema.add("n_words", "long").add("n_removed", "long")
    return bundles.groupBy("bundle").cogroup(later.groupBy("bundle")).applyInArrow(strip, schema)


def _candidates(piece: _Slice, length: int | None, known: np.ndarray | None) -> np.ndarray:
    """Which whole windows may repeat, by the repeated runs of the level before."""
    if length is None:
        return np.ones(len(piece.whole), bool)
    return np.isin(piece.anchors(length), known)


def _by_bundle(bundles: DataFrame, known: DataFrame | None, function, schema: str) -> DataFrame:
    if known is None:
        return bundles.groupBy("bundle").applyInArrow(lambda texts: function(texts, None), schema)
    return bundles.groupBy("bundle").cogroup(known.groupBy("bundle")).applyInArrow(function, schema)


def _repeated(bundles: DataFrame, window: int, length: int, before: int | None, known: DataFrame | None) -> DataFrame:
    """(bundle, run): the runs of `length` words that occur at least twice, for each bundle with one."""

    def runs(texts: pa.Table, known: pa.Table | None) -> pa.Table:
        seen = [np.zeros(0, np.uint64)]
        old = known["run"].to_numpy().view(np.uint64) if known is not None else None
        for _, piece in _slices(texts["text"], window) if len(texts) else ():
            lows = np.where(_candidates(piece, before, old), piece.anchors(length), np.uint64(0))
            # neighbouring windows share their lowest run; each place of one counts once
            places = sequence_hashes(piece.words, length)
            span = window - length + 1
            reach = np.zeros(len(piece.words) + span, np.uint64)
            reach[piece.whole + span - 1] = lows
            top = ~lowest(~reach, span)[: len(places)]
            seen.append(places[top == places])
        values, counts = np.unique(np.concatenate(seen), return_counts=True)
        bundle = texts["bundle"][0].as_py() if len(texts) else 0
        return pa.table({"bundle": np.full(len(values), bundle, np.int64), "run": _signed(values), "twice": counts > 1})

    found = _by_bundle(bundles, known, runs, "bundle long, run long, twice boolean")
    others = F.count("*").over(Window.partitionBy("run"))
    return found.withColumn("bundles", others).where("twice or bundles > 1").select("bundle", "run")


def _seen_earlier(bundles: DataFrame, window: int, before: int | None, known: DataFrame | None) -> DataFrame:
    """(bundle, run): windows of a bundle whose first occurrence lies in another bundle."""

    def windows(texts: pa.Table, known: pa.Table | None) -> pa.Table:
        old = known["run"].to_numpy().view(np.uint64) if known is not None else None
        found = _Windows()
        for a, piece in _slices(texts["text"], window) if len(texts) else ():
            found.add(piece, np.flatnonzero(_candidates(piece, before, old)), texts["doc_id"], a)
        order, leader = found.grouped()
        first = np.sort(order[leader == np.arange(len(order))])  # in document order the rows compress better
        bundle = texts["bundle"][0].as_py() if len(texts) else 0
        return pa.table({
            "bundle": np.full(len(first), bundle, np.int64), "run": found.run[first], "check": found.check[first].astype(np.int32),
            "doc": found.doc[first], "place": found.place[first].astype(np.int32)})

    found = _by_bundle(bundles, known, windows, "bundle long, run long, check int, doc long, place int")
    first = F.min(F.struct("doc", "place")).over(Window.partitionBy("run", "check"))
    return found.withColumn("first", first).where("first.doc != doc or first.place != place").select("bundle", "run")


class _Windows:
    """Windows of several slices: two independent hashes, document, place in it, and first word in its slice.

    Documents without an id have none.
    """

    def __init__(self):
        self.parts: list[tuple[np.ndarray, ...]] = [tuple(np.zeros(0, np.int64) for _ in range(6))]

    def add(self, piece: _Slice, at: np.ndarray, ids: pa.ChunkedArray, offset: int) -> None:
        start = piece.whole[at]
        row = np.searchsorted(piece.first, start, side="right") - 1
        doc = ids.slice(offset, len(piece.first) - 1)
        named = doc.is_valid().to_numpy()[row]
        start, row = start[named], row[named]
        run = sequence_hashes(piece.words, piece.window)[start]
        check = sequence_hashes(mix(piece.words ^ np.uint64(0x5DEECE66D)), piece.window)[start] >> np.uint64(33)
        docs = doc.fill_null(0).to_numpy()[row].astype(np.int64)
        self.parts.append((_signed(run), check.astype(np.int64), docs, start - piece.first[row], start, np.full(len(start), offset)))

    def __getattr__(self, name: str) -> np.ndarray:
        i = ("run", "check", "doc", "place", "start", "offset").index(name)
        return np.concatenate([p[i] for p in self.parts])

    def grouped(self) -> tuple[np.ndarray, np.ndarray]:
        """Order by window, document and place, and for each position in it that of its window's first occurrence."""
        run, check = self.run, self.check
        order = np.lexsort((self.place, self.doc, check, run))
        run, check = run[order], check[order]
        new = np.ones(len(order), bool)
        new[1:] = (run[1:] != run[:-1]) | (check[1:] != check[:-1])
        return order, np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))


def _without(data: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray, low: int, high: int) -> bytes:
    """The bytes from `low` to `high` without each run of `gone` words, whose spans are given."""
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    cuts = zip(starts[edges[::2]].tolist(), ends[edges[1::2] - 1].tolist())
    kept = []
    for start, end in cuts:
        kept.append(data[low:start])
        low = end
    return b"".join([*kept, data[low:high]])


def _strip(texts: pa.Table, seen: pa.Table, window: int) -> pa.Table:
    """The bundle's texts without the words of windows that start earlier, here or in another bundle."""
    out: list[bytes | None] = []
    n_words, n_removed = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    if len(texts):
        column = pa.concat_arrays(texts["text"].chunks)
        slices = [(a, _Slice(column.slice(a, b - a), window)) for a, b in row_slices(column)]
        found = _Windows()
        for a, piece in slices:
            found.add(piece, np.arange(len(piece.whole)), texts["doc_id"], a)
        removed = np.isin(found.run, seen["run"].to_numpy())
        order, leader = found.grouped()
        doc, place = found.doc[order], found.place[order]
        removed[order] |= (doc != doc[leader]) | (place != place[leader])
        start, offset = found.start[removed], found.offset[removed]
        for a, piece in slices:
            change = np.zeros(len(piece.words) + 1, np.int64)
            np.add.at(change, start[offset == a], 1)
            np.add.at(change, start[offset == a] + window, -1)
            gone = np.cumsum(change)[:-1] > 0
            data = piece.raw.tobytes()
            for i, (low, high) in enumerate(zip(piece.first[:-1], piece.first[1:]), a):
                own = slice(low, high)
                body = _without(data, piece.starts[own], piece.ends[own], gone[own], *piece.rows[i - a : i - a + 2])
                out.append(body if column[i].is_valid else None)
                n_words[i], n_removed[i] = high - low, gone[own].sum()
    stripped = texts.drop_columns("bundle").set_column(1, "text", pa.array(out, pa.binary()).cast(pa.string()))
    return stripped.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(n_removed))

