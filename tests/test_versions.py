"""Stored versions in use, and items that go together, against plain Python."""

from __future__ import annotations

import math
from collections import Counter
from itertools import permutations

import pytest

from larder.operators import cooccurrence
from larder.plans import corpus
from tests import brute


@pytest.fixture(scope="module")
def records(medium):
    return brute.clean_records(medium)


def test_items_used_together(spark, medium, records):
    df, both = Counter(), Counter()
    for _, _, items in records.values():
        df.update(set(items))
        both.update(permutations(set(items), 2))
    partners = {}
    for (a, b), n in both.items():
        if df[a] > 1 and df[b] > 1:
            score = n / math.sqrt(df[a] * df[b])
            partners.setdefault(a, []).append((-round(score, 6), b, n))
    expected = {(a, i): (b, n) for a, rows in partners.items() for i, (_, b, n) in enumerate(sorted(rows)[:5], 1)}
    got = {(r.term, r.rank): (r.other_term, r.together) for r in corpus.items_used_together(spark, medium).collect()}
    assert got == expected


def test_cluster_profiles(spark):
    rows = [(["salt", "egg"], 0), (["salt", "egg", "egg"], 0), (["salt", "leek"], 1), (["salt"], 1), (["leek", "rye"], 1)]
    got = cooccurrence.cluster_profiles(spark.createDataFrame(rows, "items array<string>, cluster_id int"), k=2)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 2, "egg", 2, 2), (0, 2, 2, "salt", 2, 4), (1, 1, 3, "leek", 2, 2), (1, 2, 3, "salt", 2, 4)]
