"""Message decoding and count batching against Python's json module and a plain loop."""

from __future__ import annotations

import os

import pytest
from larder.plans import ingest, messages
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_messages(spark, root):
    table = brute.table(root, "recipe_messages")
    got = {(r.partition, r.offset): (r.decodable, r.title, r.items) for r in messages.decode_messages(spark, root).collect()}
    assert len(got) == len(table)
    for row in table.itertuples(index=False):
        ok, title, items = brute.decode(row.value)
        assert got[(row.partition, row.offset)] == (ok, title if ok else None, items if ok else None)


@pytest.mark.parametrize("size", [10_000, 97])
def test_batch_by_count(spark, root, size):
    expected = brute.batch_numbers(root, size)
    df = messages.batch_by_count(spark, root, size)
    got = {(r.partition, r.offset): r.batch_id for r in df.collect()}
    assert got == expected


def test_cap_and_flush(spark, root):
    numbers = brute.batch_numbers(root, 97)
    capped = {(r.partition, r.offset) for r in messages.cap_batches(spark, root, 97, 3).collect()}
    assert capped == {k for k, b in numbers.items() if b < 3}
    report = {r.batch_id: (r.rows, r.full) for r in messages.flush_tail(spark, root, 97).collect()}
    sizes = brute.group_sizes(numbers.values())
    assert report == {b: (n, n == 97) for b, n in sizes.items()}
    dropped = {r.batch_id for r in messages.flush_tail(spark, root, 97, keep_partial=False).collect()}
    assert dropped == {b for b, n in sizes.items() if n == 97}


def test_strict_parse_covers_complete_rows(spark, root):
    source = brute.table(root, "recipe_source")
    complete = source[source.title.notna() & source.ner.notna()]
    parsed = {r.row_no: r.items for r in ingest.parse_lists_strict(spark, root).collect()}
    rejected = {r.row_no for r in ingest.rejected_list_report(spark, root).collect()}
    assert set(parsed) | rejected == set(complete.row_no) and not (set(parsed) & rejected)
    for row in complete.itertuples(index=False):
        assert parsed.get(row.row_no) == brute.parse_list(row.ner)


def test_ingest_counts(spark, root):
    source = brute.table(root, "recipe_source").sort_values("row_no").head(30_005)
    complete = source[source.title.notna() & source.ner.notna()]
    published = sum(1 for t in complete.ner if brute.parse_list(t) is not None)
    row = ingest.ingest_counts(spark, root).first()
    assert (row.read_rows, row.complete_rows, row.published_rows, row.rejected_rows) == (
        len(source), len(complete), published, len(complete) - published
    )
