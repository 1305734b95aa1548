"""Plain versions of the corpus operators for small inputs."""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, links) -> dict:
    """Smallest node reachable from each."""
    label = {n: n for n in nodes}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        label[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def repeats(docs: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    """(words, removed words, kept text as it stands) of each document, ids being unique."""
    first: dict[tuple, tuple[int, int]] = {}
    texts = dict(docs)
    words = {d: WORD.findall(t or "") for d, t in docs}
    for d, w in words.items():
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            first[key] = min(first.get(key, (d, i)), (d, i))
    out = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i : i + window])] < (d, i) for j in range(i, i + window)}
        parts = re.split(f"({WORD.pattern})", texts[d] or "")  # word i stands at 2 * i + 1, between blanks
        kept = "".join(x for j, x in enumerate(parts) if not (j // 2 in gone if j % 2 else {j // 2 - 1, j // 2} <= gone))
        out[d] = len(w), len(gone), None if texts[d] is None else kept
    return out


def fingerprint(text: str | None, shingle: int = 4) -> int:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(docs, max_bits: int = 4) -> dict[int, tuple[int, int]]:
    prints = {d: fingerprint(t) for d, t in docs}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    group = components(prints, links)
    return {d: (prints[d], group[d]) for d in prints}


def usable(v) -> bool:
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def vector_links(rows, cosine: float = 0.98) -> dict[int, tuple[int, int]]:
    """(links, component) of each (vec_id, label, vector)."""
    unit = {i: (lab, np.array(v, float) / np.linalg.norm(v)) for i, lab, v in rows if lab is not None and usable(v) and any(v)}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if unit[a][0] == unit[b][0] and len(unit[a][1]) == len(unit[b][1]) and unit[a][1] @ unit[b][1] >= cosine]
    group = components([r[0] for r in rows], links)
    count = dict.fromkeys(group, 0)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    return {i: (count[i], group[i]) for i in group}


def top_products(rows, every: int, k: int, scale: int = 64) -> list[tuple[int, int, int, int]]:
    """(query, rank, vector, score) of (vec_id, vector) rows whose ids are unique."""
    whole = {i: [math.floor(scale * float(x)) for x in v] for i, v in rows if i is not None and v and usable(v)}
    out = []
    for q, a in whole.items():
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q and len(a) == len(b))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)
