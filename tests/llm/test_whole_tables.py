"""Archives and packed sequences of whole tables with nulls and repeated texts, against plain versions."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from larder.llm import queries


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_archives_of_a_whole_table(spark, odd):
    pages = pd.read_parquet(f"{odd}/pages.parquet")
    payloads = {int(p.page_id): (p.html or "").encode() for p in pages.itertuples(index=False)}
    first: dict[bytes, int] = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    expected = {}
    for page, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[payload] == page
        expected[page] = (len(payload), digest, "response" if original else "revisit", None if original else first[payload])
    rows = queries.archive_round_trip(spark, odd).collect()
    assert len(rows) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected


def test_sequences_of_a_whole_table(spark, odd):
    """Every id lies in one piece, no sequence overflows, and hardly more room is taken than the ids need."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = queries.pack_documents(spark, odd).toPandas().sort_values(["doc_id", "start"])
    documents = pd.read_parquet(f"{odd}/documents.parquet")
    assert set(pieces.doc_id) == set(documents.doc_id)
    by_doc = dict(list(pieces.groupby("doc_id")))
    for doc in documents.itertuples(index=False):
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        own = by_doc[doc.doc_id]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert set(own.doc_tokens) == {len(ids)}
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)]
    laid_out = pieces.sort_values(["sequence_id", "offset"])
    sequences = laid_out.groupby("sequence_id")
    assert (sequences.length.cumsum() - laid_out.length == laid_out.offset).all()
    used = sequences.length.sum()
    room = [n if n & (n - 1) == 0 else 2048 for n in used.tolist()]
    assert used.max() <= 2048 and used.sum() >= 0.98 * sum(room)


def test_archive_round_trip_shuffles_no_bodies_read_back(spark, tmp_path, capsys):
    spark.createDataFrame([(1, "http://a", "<p>one</p>"), (2, "http://b", "<p>one</p>")], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    pages = queries.archive_round_trip(spark, str(tmp_path))
    pages.explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert " AS body_sha1#" in optimized and " AS body#" not in optimized
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in pages.collect()} == {(1, 10, "response", None), (2, 10, "revisit", 1)}
