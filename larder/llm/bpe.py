"""Byte-pair encoding and decoding with a vocabulary of word ends, word by word."""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from larder.llm.bytehash import row_slices
from larder.llm.packing import byte_alphabet

#: Words of at most so many symbols are scanned; longer ones use a queue.
SHORT = 64
#: Short words that are merged together.
ROWS = 4096
#: Runs of text that a task remembers.
REMEMBERED = 400_000
_NEVER = 1 << 60
#: White space as Unicode defines it, without the four separators that Python adds.
_BLANKS = re.compile("[^\\S\x1c-\x1f]+")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordBpe:
    """A lower-casing BPE tokenizer whose words end in a suffix, read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_string())
        # rank of each pair that merges, and the id that each rank makes
        self.merges = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = np.array([self.ids[a + b] for a, b in model["merges"]])
        # the same pairs as ascending numbers; the last number below `stride` stands for no part
        self.stride = max(tokens) + 2
        pairs = np.array([a * self.stride + b for a, b in self.merges])
        order = pairs.argsort()
        self.pairs, self.ranks = pairs[order], np.array(list(self.merges.values()))[order]
        letters = [c for c, _ in sorted(byte_alphabet().items(), key=lambda x: x[1])]
        self.inner, self.final = np.array([self.ids[c] for c in letters]), np.array([self.ids[c + self.suffix] for c in letters])
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # ids of known runs of text as 32-bit integers: bytes cost the garbage collector nothing
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair of parts, _NEVER for those that don't merge."""
        pairs = left * self.stride + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NEVER)

    def _short_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words of similar length, one row of `parts` and adjacent `ranks` each.

        In each round every row that still merges loses the boundary of its lowest rank, so both arrays
        stay contiguous and get one column narrower; only the ranks beside that boundary are looked up anew.
        """
        size = np.array([len(w) for w in words])
        parts = np.full((len(words), int(size.max())), self.stride - 1)
        raw = np.frombuffer(b"".join(words), np.uint8)
        parts[np.arange(parts.shape[1]) < size[:, None]] = self.inner[raw]
        parts[np.arange(len(words)), size - 1] = self.final[raw[np.cumsum(size) - 1]]
        ranks, row = self._rank(parts[:, :-1], parts[:, 1:]), np.arange(len(words))
        found: dict[bytes, bytes] = {}

        def finish(row: np.ndarray, parts: np.ndarray) -> None:
            real = parts < self.stride - 1
            ids, ends = parts[real].astype(np.int32).tobytes(), (4 * np.cumsum(real.sum(axis=1))).tolist()
            for r, low, high in zip(row.tolist(), [0, *ends], ends):
                found[words[r]] = ids[low:high]

        while len(row) and ranks.shape[1]:
            place = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(row)), place]
            on = lowest < _NEVER
            finish(row[~on], parts[~on])
            row, parts, ranks, place, lowest = row[on], parts[on], ranks[on], place[on], lowest[on]
            every = np.arange(len(row))
            parts[every, place] = self.merged[lowest]
            width = ranks.shape[1]
            parts = parts[np.arange(width + 1) != place[:, None] + 1].reshape(len(row), width)
            ranks = ranks[np.arange(width) != place[:, None]].reshape(len(row), width - 1)
            for rows, i in ((every[place > 0], place[place > 0] - 1), (every[place < width - 1], place[place < width - 1])):
                ranks[rows, i] = self._rank(parts[rows, i], parts[rows, i + 1])
        finish(row, parts)
        return found

    def _merge(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word as 32-bit integers."""
        raw = {w: w.encode("utf-8", "surrogatepass") for w in words}
        found: dict[bytes, bytes] = {}
        by_size = sorted((r for r in raw.values() if len(r) <= SHORT), key=len)
        for a in range(0, len(by_size), ROWS):
            found |= self._short_words(by_size[a : a + ROWS])
        return {w: found[r] if len(r) <= SHORT else self._long_word(r) for w, r in raw.items()}

    def _long_word(self, word: bytes) -> bytes:
        """The same merges in the same order for a word too long to be scanned again and again."""
        n = len(word)
        parts = [*self.inner[np.frombuffer(word[:-1], np.uint8)].tolist(), int(self.final[word[-1]])]
        after, ahead = [*range(1, n), -1], [*range(-1, n - 1)]
        queue = [(self.merges[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merges]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                ahead[after[j]] = i
            for left, right in ((ahead[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (parts[left], parts[right]) in self.merges:
                    pair = parts[left], parts[right]
                    heapq.heappush(queue, (self.merges[pair], left, *pair))
        return array("i", [p for p in parts if p >= 0]).tobytes()

    def _chunks(self, text: str) -> list[str]:
        """Runs of text without white space; a special token comes with a blank before it."""
        if self.cut and any(s in text for s in self.special):
            parts = self.cut.split(text)
            return [c for k, part in enumerate(parts) for c in ([" " + part] if k % 2 else self._chunks(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower case letter by letter, whatever follows
        text = text.lower()
        return [c for c in _BLANKS.split(text) if c] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; a special token in it counts as that token.

        Words that no text had before are merged together. What is remembered stays bounded by
        REMEMBERED and the words of one call.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        texts = [self._chunks(t) for t in texts]
        new = set(chain.from_iterable(texts)).difference(self.known)
        words = {c: [c] if c.isalpha() else _WORDS.findall(c) for c in new if c[0] != " "}
        ids = self._merge(set(chain.from_iterable(words.values())))
        self.known |= {c: b"".join([ids[w] for w in found]) for c, found in words.items()}
        self.known |= {c: array("i", [self.special[c[1:]]]).tobytes() for c in new if c[0] == " "}
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, t)), np.int32) for t in texts]
        for c in new:
            if len(c) > SHORT:
                del self.known[c]
        return found

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list of ids, joined by spaces: these vocabularies carry no other decoder."""
        return pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.tokens.take(ids.values)), pa.scalar(" ", pa.large_string()))


_loaded: dict[str, WordBpe] = {}


def load(path: str) -> WordBpe:
    """The tokenizer of a file, read once per Python worker."""
    if path not in _loaded:
        _loaded[path] = WordBpe(path)
    return _loaded[path]


def encode(text: Column | str, tokenizer: str) -> Column:
    """Token ids of a text column by the tokenizer file `tokenizer`; a null text has none."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        found = [ids for a, b in row_slices(texts) for ids in bpe.encode(texts.slice(a, b - a).fill_null("").to_pylist())]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return ids(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """Text of a column of token ids, special tokens included; null ids give an empty text."""

    @F.arrow_udf(StringType())
    def text(ids: pa.Array) -> pa.Array:
        return load(tokenizer).decode(ids).cast(pa.string())

    # the coalesce also keeps Spark from encoding again where `ids` comes from `encode`
    return text(F.coalesce(ids, F.array().cast("array<int>")))


_DIGESTS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


def round_trip_digests(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens, and digests of the ids (decimal, joined by blanks) and of the text they decode to.

    Each slice of texts is encoded, decoded and digested before the next one, so a task never holds the ids of a whole batch.
    A null text counts as empty.
    """

    def digest(texts: pa.Array) -> list[str]:
        return [hashlib.sha256(t).hexdigest() for t in texts.cast(pa.large_binary()).to_pylist()]

    @F.arrow_udf(_DIGESTS)
    def digests(texts: pa.Array) -> pa.Array:
        bpe, out = load(tokenizer), []
        for a, b in row_slices(texts):
            found = bpe.encode(texts.slice(a, b - a).fill_null("").to_pylist())
            ends = pa.array(np.cumsum([0, *map(len, found)], dtype=np.int64))
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *found]))
            decimal = pc.binary_join(pa.LargeListArray.from_arrays(ends, values.cast(pa.large_string())), pa.scalar(" ", pa.large_string()))
            columns = pa.array([len(f) for f in found], pa.int64()), pa.array(digest(decimal)), pa.array(digest(bpe.decode(pa.LargeListArray.from_arrays(ends, values))))
            out.append(pa.StructArray.from_arrays(columns, [f.name for f in _DIGESTS]))
        return pa.concat_arrays(out)

    return digests(text)
