"""Plain-Python versions of the jobs, written for clarity rather than speed, used as oracles.

They read the same Parquet tables with pandas and follow the definitions literally:
every pair is scored, every list is parsed with Python's own literal rules.
"""

from __future__ import annotations

import ast
import json
import math
import os
import re
import warnings
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

_STR = r"""'(?:[^'\\\n\r]|\\.)*'|"(?:[^"\\\n\r]|\\.)*\""""
_ELEM = rf"(?:{_STR}|None|null)"
_LIST = re.compile(rf"\[ *(?:{_ELEM}(?: *, *{_ELEM})*)? *\]", re.S)
_TOKEN = re.compile(_ELEM, re.S)


def table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def parse_list(text):
    if text is None or not _LIST.fullmatch(text):
        return None
    out = []
    for tok in _TOKEN.findall(text):
        if tok in ("None", "null"):
            out.append(None)
            continue
        try:
            with warnings.catch_warnings():
                warnings.simplefilter("ignore")
                out.append(ast.literal_eval(tok))
        except (ValueError, SyntaxError):
            return None
    return out


def clean_records(root: str) -> dict[int, tuple[int, str, list[str]]]:
    """record_id -> (batch_id, title, items)."""
    out = {}
    for row in table(root, "recipe_batches").itertuples(index=False):
        if row.title is None:
            continue
        items = parse_list(row.cleaned_ingredients)
        if not items or items[0] is None:
            continue
        out[int(row.record_id)] = (int(row.batch_id), row.title, [x for x in items if x is not None])
    return out


def vocabulary(records: dict, min_df: int = 2) -> dict[str, tuple[int, int, int]]:
    """term -> (term_id, tf, df)."""
    tf, df = Counter(), Counter()
    for _, _, items in records.values():
        tf.update(items)
        df.update(set(items))
    kept = sorted((t for t in df if df[t] >= min_df), key=lambda t: (-tf[t], [ord(c) for c in t]))
    return {t: (i, tf[t], df[t]) for i, t in enumerate(kept)}


def recommend(records: dict, vocab: dict, queries: pd.DataFrame, k: int = 5):
    """(query_id, rank) -> (record_id, score), every record scored."""
    ids = sorted(records)
    counts = [Counter(t for t in records[r][2] if t in vocab) for r in ids]
    norms = [sum(v * v for v in c.values()) for c in counts]
    out = {}
    for q in queries.itertuples(index=False):
        if q.ingredients is None:
            continue
        known = {t for t in q.ingredients if t is not None and t in vocab}
        if not known:
            continue
        scored = []
        for rid, c, n2 in zip(ids, counts, norms):
            dot = sum(c.get(t, 0) for t in known)
            s = dot / math.sqrt(len(known) * n2) if n2 else 0.0
            scored.append((-round(s, 6), rid, s))
        scored.sort()
        for rank, (_, rid, s) in enumerate(scored[:k], 1):
            out[(int(q.query_id), rank)] = (rid, s)
    return out


def record_neighbours(records: dict, vocab: dict, k: int = 5):
    """(record_id, rank) -> (neighbor_id, score): every pair of records scored."""
    ids = np.array(sorted(records), dtype=np.int64)
    counts = np.zeros((len(ids), len(vocab)))
    for row, rid in enumerate(ids):
        for t in records[int(rid)][2]:
            if t in vocab:
                counts[row, vocab[t][0]] += 1
    norms = np.sqrt((counts * counts).sum(axis=1))
    dots = counts @ counts.T
    out = {}
    for a in range(len(ids)):
        if norms[a] == 0:
            continue
        cands = [
            (-round(dots[a, b] / (norms[a] * norms[b]), 6), int(ids[b]), dots[a, b] / (norms[a] * norms[b]))
            for b in np.flatnonzero(dots[a] > 0)
            if b != a
        ]
        cands.sort()
        for rank, (_, rid, s) in enumerate(cands[:k], 1):
            out[(int(ids[a]), rank)] = (rid, s)
    return out


def sources(features: pd.DataFrame) -> dict[str, int]:
    """title -> lowest record id."""
    return features.groupby("title")["record_id"].min().to_dict()


def bucket_neighbours(features: pd.DataFrame, source_id: int, k: int = 6):
    rows = features.set_index("record_id")
    src = rows.loc[source_id]
    sv = np.asarray(src["vector"], dtype=float)
    sb = list(src["buckets"])
    cands = []
    for rid, row in rows.iterrows():
        if any(a == b for a, b in zip(sb, row["buckets"])):
            d = float(np.sqrt(((np.asarray(row["vector"], dtype=float) - sv) ** 2).sum()))
            cands.append((round(d, 6), rid, d, row["title"]))
    cands.sort()
    return [(rid, d, title) for _, rid, d, title in cands[:k]]


def exact_neighbours(features: pd.DataFrame, source_id: int, k: int = 5):
    rows = features.set_index("record_id")
    src = rows.loc[source_id]
    sv = np.asarray(src["vector"], dtype=float)
    cands = []
    for rid, row in rows.iterrows():
        if row["title"] == src["title"]:
            continue
        d = float(np.sqrt(((np.asarray(row["vector"], dtype=float) - sv) ** 2).sum()))
        cands.append((round(d, 6), rid, d, row["title"]))
    cands.sort()
    return [(rid, d, title) for _, rid, d, title in cands[:k]]


def cluster_peers(features: pd.DataFrame, source_id: int, k: int = 5):
    rows = features.sort_values("record_id")
    src = rows[rows.record_id == source_id].iloc[0]
    peers = rows[(rows.cluster_id == src.cluster_id) & (rows.title != src.title)]
    return [(int(r.record_id), r.title) for r in peers.head(k).itertuples()]


def decode(value: bytes | None):
    """(decodable, title, items) of a message payload."""
    if value is None:
        return False, None, None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return False, None, None
    if not isinstance(obj, dict):
        return False, None, None
    title = obj.get("Title")
    items = obj.get("Cleaned_Ingredients")
    title = title if isinstance(title, str) else None
    ok = isinstance(items, list) and all(x is None or isinstance(x, str) for x in items)
    return True, title, items if ok else None


def batch_numbers(root: str, size: int = 10_000):
    """(partition, offset) -> batch_id of decodable messages."""
    msgs = table(root, "recipe_messages").sort_values(["partition", "offset"])
    out, n = {}, 0
    for row in msgs.itertuples(index=False):
        if decode(row.value)[0]:
            out[(int(row.partition), int(row.offset))] = n // size
            n += 1
    return out


def versions(records: dict, count: int = 3):
    return {v: {r: rec for r, rec in records.items() if rec[0] < v} for v in range(1, count + 1)}


def group_sizes(values) -> dict:
    out = defaultdict(int)
    for v in values:
        out[v] += 1
    return dict(out)
