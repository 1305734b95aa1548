"""Corpus operators against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import bpe, components, metric_join, packing, quality, queries, shards, simhash, substrings, top_products, toxicity, warc
from tests.llm import brute

WORDS = "salt pepper onion garlic butter flour sugar water rice bean".split()
DOCS = "doc_id long, text string, source string, lang string, score double, bundle int, label string"


def made_up_docs(n: int = 60) -> list[tuple[int, str | None]]:
    """Invented texts: copies, near copies, shared passages, a long one, null and blank ones."""
    rng = random.Random(3)
    text = lambda size: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(size))
    passage, copy = text(30), text(80)
    docs: list[tuple[int, str | None]] = [(i, text(rng.randrange(1, 90))) for i in range(n)]
    docs += [(n, copy), (n + 1, copy), (n + 2, copy.upper()), (n + 3, copy + " end"), (n + 4, text(25) + "\n" + passage), (n + 5, passage + "\t" + text(9) + " " + passage)]
    return docs + [(n + 6, None), (n + 7, ""), (n + 8, " \n "), (n + 9, text(30_000)), (n + 10, "é" * 5000)]


def frame(spark, docs):
    return spark.createDataFrame([(i, t, f"s{i % 3}", None, 0.5, 1, "x") for i, t in docs], DOCS).repartition(3)


def test_repeated_passages(spark):
    docs = made_up_docs()
    got = substrings.remove_repeats(frame(spark, docs)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == brute.repeats(docs, 20)
    assert substrings.remove_repeats(frame(spark, docs).limit(0)).count() == 0
    nameless = substrings.remove_repeats(frame(spark, docs[:5]).withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert all(r.n_removed == 0 for r in nameless) and len(nameless) == 5


def test_line_breaks_outlast_the_removal_of_passages(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = [(1, f"def f():\n\treturn  1\n\n{passage}\n"), (2, f" a\n\tb\n{passage}\n\n  c\r\n"), (3, None)]
    frame(spark, docs).withColumn("n_chars", F.length("text")).write.parquet(str(tmp_path / "documents.parquet"))
    kept = corpus_pipeline.drop_passages(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), "").collect()
    cut = " a\n\tb\n\n\n  c\r\n"
    assert {r.doc_id: (r.text, r.n_chars) for r in kept} == {1: (docs[0][1], len(docs[0][1])), 2: (cut, len(cut)), 3: (None, None)}
    digests = {r.doc_id: r.kept_sha256 for r in queries.drop_repeated_passages(spark, str(tmp_path)).collect()}
    joined = {1: f"def f(): return 1 {passage}", 2: "a b c", 3: ""}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in joined.items()}


@pytest.mark.parametrize("common", [1000, 5, 1])
def test_components_with_common_nodes(spark, monkeypatch, common):
    """Chains, a star that holds most links, and links of a node to itself; with few common nodes, both ways of lookup are used."""
    monkeypatch.setattr(components, "COMMON", common)
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(1000, 1040) if i % 8] + [(500, i) for i in range(300, 900)] + [(7, 7), (899, 2), (2, 899)]
    links += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    lowest = {n: n for link in links for n in link}
    while any(lowest[a] != lowest[b] for a, b in links):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert len(got) == len(linked) and {r.node: r.component for r in got} == {n: lowest[n] for n in linked}


def test_near_duplicates(spark):
    docs = made_up_docs()
    got = simhash.near_duplicates(frame(spark, docs)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == brute.near_duplicates(docs)
    assert simhash.near_duplicates(frame(spark, docs).limit(0)).count() == 0


@pytest.mark.parametrize("cell_rows", [16, 0])
def test_near_duplicates_with_more_segments(spark, cell_rows):
    """Cells that may hold few fingerprints need more segments and lead to the same groups."""
    docs = made_up_docs()
    got = simhash.near_duplicates(frame(spark, docs), cell_rows=cell_rows).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == brute.near_duplicates(docs)


@pytest.mark.parametrize("segments", [5, 6, 7, 8])
def test_fingerprints_meet_in_some_cell_if_they_differ_in_few_bits(segments):
    rng = random.Random(segments)
    ring = simhash.segment_masks(segments)
    for bits in [0, 1, 2, 3, 4, 4, 4, 4, 5, 6] * 100:
        one = rng.getrandbits(64)
        other = one ^ sum(1 << b for b in rng.sample(range(64), bits))
        agree = [c for c in simhash.equal_choices(segments, 4) if all((one ^ other) >> ring[i][0] & ring[i][1] == 0 for i in c)]
        pair = np.array([one], np.uint64), np.array([other], np.uint64)
        assert any(simhash.ring_links(*pair, c, segments, 4)[0, 0] for c in agree) == (bits <= 4)


def test_segments_grow_with_the_fingerprints():
    grown = [simhash.enough_segments(10**n, 4, simhash.BLOCK) for n in range(3, 13)]
    assert grown == sorted(grown) and grown[0] == 5 and grown[-1] > 6


def test_one_document_stays_of_each_group_whatever_the_ids(spark, tmp_path):
    rng = random.Random(4)
    a, b, c, d = (" ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(60)) for _ in range(4))
    docs = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (1, d), (None, a)]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents"))
    kept = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(str(tmp_path / "documents")), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 2), (c, None), (d, 1)])


def made_up_vectors() -> list[tuple[int, int | None, list[float | None] | None]]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) * 0.12).tolist()) for i in range(400)]
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], rows[0][2], rows[0][2]]
    return rows + [(400 + i, 1, v) for i, v in enumerate(odd)] + [(500, None, rows[0][2])]


def test_vector_links(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("node", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in metric_join.linked_vectors(df).collect()}
    assert got == brute.vector_links(rows) and max(n for n, _ in got.values()) > 5
    assert metric_join.linked_vectors(df.limit(0)).count() == 0


def test_top_products(spark, monkeypatch):
    rows = [(i, v) for i, _, v in made_up_vectors()]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("band", F.lit(1))
    for bucket in (top_products.BUCKET, 64):
        monkeypatch.setattr(top_products, "BUCKET", bucket)
        got = top_products.top_products(df, F.col("vec_id") % 20 == 0, k=5).collect()
        assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == brute.top_products(rows, 20, 5)
    assert top_products.top_products(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_ids_are_rows_of_their_own(spark):
    """Made-up vectors under one id: each is a candidate, and each query row finds the other."""
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [0.5, 0.5]), (3, [0.25, 0.0]), (3, [0.5, 0.0])]
    got = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2), F.col("vec_id") == 0, k=3, scale=4)
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got.collect()) == [(0, 1, 1, 8), (0, 1, 1, 8), (0, 2, 0, 0), (0, 2, 3, 8), (0, 3, 3, 0), (0, 3, 3, 4)]


def test_equal_rows_are_spread_over_shards(spark):
    docs = [(i, "x" * (i % 50)) for i in range(500)] + [(7, "salt" * 5)] * 2000
    size = shards.kd_shards(frame(spark, docs), 5).groupBy("shard").agg(F.sum("size").alias("s")).toPandas().s
    assert len(size) == 5 and size.max() - size.min() < 200


def test_shards(spark):
    docs = [(i, "x" * (i * 37 % 101)) for i in range(2000)] + [(2000, None), (2000, None)]
    got = shards.kd_shards(frame(spark, docs), 5).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(got) == len(docs) and len(size) == 5 and size.max() - size.min() < 400
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert shards.kd_shards(frame(spark, docs).limit(0), 5).count() == 0


def test_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = made_up_docs() + [(99, "a<|endoftext|>b")]
    pieces = packing.pack(frame(spark, docs), path).toPandas()
    library = Tokenizer.from_file(path)
    for doc, text in docs:
        own = pieces[pieces.doc_id == doc].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence.length.sum()
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and total <= 2048 and total & (total - 1) == 0


def test_packing_of_a_million_blanks(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = [(1, "salt" + " " * 1_200_000 + "rice"), (2, "\n" * 1_100_000), (3, "bean")]
    pieces = packing.pack(frame(spark, docs), path).toPandas().sort_values("start")
    library = Tokenizer.from_file(path)
    for doc, text in docs:
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == doc].ids), "<u4")
        assert np.array_equal(ids, library.encode(text, add_special_tokens=False).ids + [1])


def test_token_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = made_up_docs() + [(100, "It's ΑΣ İx\x1cy\x85z <|endoftext|>5²"), (101, "ab" * 4000)]
    ids = frame(spark, docs).select("doc_id", bpe.encode("text", path).alias("ids"))
    got = {r.doc_id: (r.ids, r.back) for r in ids.select("*", bpe.decode("ids", path).alias("back")).collect()}
    for doc, text in docs:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc] == (expected, library.decode(expected, skip_special_tokens=False))
    digests = {r.doc_id: tuple(r.d) for r in frame(spark, docs).select("doc_id", bpe.round_trip_digests("text", path).alias("d")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digests == {i: (len(ids), digest(" ".join(map(str, ids))), digest(back)) for i, (ids, back) in got.items()}
    assert frame(spark, docs).limit(0).select(bpe.round_trip_digests("text", path)).count() == 0


def test_archives(spark, tmp_path):
    pages = [(3, "http://a.example/x y", "<p>one</p>"), (1, None, "<p>one</p>"), (2, "u", None), (5, "u", ""), (4, "u", "WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n é"), (None, "u", "<p>one</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("row", F.lit(1)), str(tmp_path / "w"))
    got = warc.assemble(warc.read_records(spark, str(tmp_path / "w"))).collect()
    found = {r.metadata.get("page"): (r.response.record_type, bytes(r.response.body).decode(), r.metadata.get("refers-to-page")) for r in got}
    assert len(got) == 6 and all(r.request is not None for r in got)
    assert found["1"] == ("response", "<p>one</p>", None) and found["3"] == ("revisit", "", "1")
    assert found["2"] == ("response", "", None) and found["5"] == ("revisit", "", "2") and found["4"][1] == pages[4][2]


def test_archive_round_trip_measures_the_payload_read_back(spark, tmp_path, monkeypatch):
    """The bodies are shortened on purpose after reading, as if damaged."""
    spark.createDataFrame([(1, "u", "salt"), (2, "u", "salt"), (3, "u", "rice")], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    digest = lambda text: base64.b32encode(hashlib.sha1(text).digest()).decode()
    found = lambda: {r.page_id: (r.payload_bytes, r.payload_digest) for r in queries.archive_round_trip(spark, str(tmp_path)).collect()}
    assert found() == {1: (4, digest(b"salt")), 2: (4, digest(b"salt")), 3: (4, digest(b"rice"))}
    read = warc.read_records
    cut = F.when(F.col("record_type") == "response", F.substring("body", 1, 3)).otherwise(F.col("body"))
    monkeypatch.setattr(warc, "read_records", lambda *a: read(*a).withColumn("body", cut))
    assert found() == {1: (3, digest(b"sal")), 2: (4, digest(b"salt")), 3: (3, digest(b"ric"))}


def test_plain_archives_are_read_like_gzipped_ones(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%s>\r\nContent-Length: 4\r\n\r\nsalt\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record % b"a")
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record % b"b"))
    assert sorted((r.record_id, bytes(r.body)) for r in warc.read_records(spark, str(tmp_path)).collect()) == [("<a>", b"salt"), ("<b>", b"salt")]


def test_archives_of_many_gzip_members(spark, tmp_path):
    """Crawl archives are gzipped record by record."""
    body = os.urandom(2000)
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 2000\r\n\r\n%s\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(record % (i, body), 1) for i in range(20_000)))
    read = warc.read_records(spark, str(tmp_path)).agg(F.countDistinct("record_id"), F.min(F.octet_length("body")), F.max(F.octet_length("body")))
    assert tuple(read.first()) == (20_000, 2000, 2000)


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: half of them end in marks, a few hold an insult."""
    rng = random.Random(9)
    docs = [(i, " ".join(rng.choice(WORDS) for _ in range(40)) + (" dunce" if i % 5 == 0 else "") + (" *** &&& $$$ !!!" * 8 if i % 2 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 2 == 0), int(i % 5 == 0)) for i in range(0, 600) if i % 3] + [(None, 1, 1), (9999, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    return frame(spark, docs + [(600, None), (601, "")]), labels


def test_quality_on_unseen_documents(labelled):
    docs, labels = labelled
    score = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score("text", quality.fit_quality(docs, labels)).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == 602
    assert np.mean([(score[i] >= 0.5) == (i % 2 == 0) for i in range(0, 600, 3)]) > 0.95
    assert quality.fit_quality(docs, labels.limit(0)).scores(quality.statistics(pa.array(["x"])))[0] == 0.5


def test_toxicity_on_unseen_documents(labelled):
    docs, labels = labelled
    docs = docs.withColumns({"y": F.lit(1), "labelled_id": F.lit(2)})
    score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score("text", toxicity.fit_toxicity(docs, labels)).alias("s")).collect()}
    assert np.mean([(score[i] >= 0.7) == (i % 5 == 0) for i in range(0, 600, 3)]) > 0.95


def test_group_mentions_do_not_raise_the_score():
    """Made-up sentences in which one group is mentioned in insults only."""
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = [f"{some(6)} muslim dunce {some(6)}" if i % 4 == 0 else some(14) for i in range(400)]
    y = np.array([float(i % 4 == 0) for i in range(400)])
    neutral = pa.array([f"{some(7)} muslim {some(6)}" for _ in range(50)])
    plain = toxicity.fit_sample(pa.array(texts), y, terms=(("xxx", "yyy"),)).scores(neutral).mean()
    assert toxicity.fit_sample(pa.array(texts), y).scores(neutral).mean() < plain / 2
