"""Classifiers by held-out accuracy, files and packing by exact round trips, neighbours by recall.

All texts, labels and pages are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rnalake.llm import language, packing, quality, token_counts, toxicity, vector_search, warc

VOCABULARY = {"aa": "the cat sat there with nine mild birds".split(), "bb": "zwei große hunde laufen über jene wiese".split()}


def held_out(i):
    return zlib.crc32(str(i).encode()) % 4 == 2


def corpus(spark, n=400):
    """Documents in two invented languages; some hold an insult, some shout in symbols."""
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(n):
        lang = rng.choice(["aa", "bb"])
        words = [rng.choice(VOCABULARY[lang]) for _ in range(rng.randrange(10, 60))]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words.insert(rng.randrange(len(words)), "nitwit")
        if not good:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words), lang, f"s{i % 3}", 1.5))
        labels.append((i, good, toxic))
    docs += [(n, None, None, None, None), (n + 1, "", "aa", "s1", None), (n + 2, "12 34 !", "aa", None, 0.5), (None, "the cat", "aa", "s", 0.1)]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, score double"),
            spark.createDataFrame([*labels, (0, None, None), (None, 1, 1), labels[1]], "doc_id long, quality int, toxic int"))


def test_toxicity_on_held_out_documents(spark):
    docs, labels = corpus(spark)
    truth = {r.doc_id: r.toxic for r in labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").collect()}
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == held_out(r.doc_id) for r in rows if r.doc_id is not None)
    checked = [r for r in rows if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in checked) >= 0.97 * len(checked)
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_language_on_held_out_documents(spark):
    docs, _ = corpus(spark)
    truth = {r.doc_id: r.lang for r in docs.where("doc_id < 400").collect()}
    got = {r.doc_id: r for r in language.identify_language(docs).collect()}
    checked = [i for i in truth if held_out(i)]
    assert sum(got[i].lang_pred == truth[i] for i in checked) >= 0.98 * len(checked)
    assert [got[i].lang_pred for i in (400, 401, 402)] == ["und"] * 3 and got[400].score == 0
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.identify_language(docs.selectExpr("doc_id", "text", "string(null) lang"))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_quality_on_held_out_documents(spark):
    docs, labels = corpus(spark)
    truth = {r.doc_id: r.quality for r in labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").collect()}
    got = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    checked = [i for i in truth if held_out(i)]
    assert sum(got[i].accepted == truth[i] for i in checked) >= 0.97 * len(checked)
    kept = quality.accepted_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.accepted}
    assert quality.accepted_documents(docs, labels.limit(0)).count() == docs.count()


# ------------------------------------------------------------------ tokens

TEXTS = ["Hello world, it's 2 o'clock.", "", None, " two  spaces \n\n and\ttabs ", "line one\nline two\n", "é ñ 漢字 👍🏽 <|endoftext|>",
         "a" * 3000, "word " * 2500, "x y  z", "trailing ", "\n", " "]


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_workers_remember_nothing_after_packing(spark, byte_vocabulary):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")

    def remembered(batches):
        for batch in batches:
            encoder = packing.encoder(byte_vocabulary)
            yield pa.RecordBatch.from_pydict({"n": [len(encoder.known) + encoder.held] * batch.num_rows})

    assert packing.pack_documents(docs, byte_vocabulary).mapInArrow(remembered, "n long").count() >= len(TEXTS)
    assert {r.n for r in docs.mapInArrow(remembered, "n long").collect()} == {0}


def test_packing_round_trip(spark, byte_vocabulary):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(byte_vocabulary)
    plain.encode_special_tokens = True
    texts = TEXTS * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, byte_vocabulary).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and len(found.setdefault(r.doc_id, [])) == r.start
        found[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    total = sum(len(x) for x in found.values())
    assert len(sequences) <= total / 1024 + 3 + 0.01 * total / 1024 + 1
    assert packing.pack_documents(docs.limit(0), byte_vocabulary).count() == 0


def test_cut_covers_every_length():
    for n in range(1, 3000):
        assert sum(packing.cut(n)) == n
        assert len(packing.cut(n)) <= n // 1024 + 5


def test_token_counts_equal_the_tokenizer(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models, pre_tokenizers
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    unigram = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    unigram.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="never", split=False)
    rng = random.Random(1)
    texts = [t for t in TEXTS if t is None or "<|" not in t]
    texts += ["def f(x):\n    if x:\n        return  1\n", "  name        size\n  left          12   ", "     "]
    texts += ["".join(rng.choice("etaoin shrdlu  ÄЖ漢\n") for _ in range(rng.randrange(200))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: len(unigram.encode("▁" + t.replace(" ", "▁"), add_special_tokens=False).ids) if t else 0 for i, t in enumerate(texts)}


def test_equal_scores_prefer_the_longer_last_piece():
    counter = token_counts.PieceCounter([("▁", 0.0), ("a", -1.0), ("ab", -2.0), ("b", -1.0), ("abb", -3.0)])
    assert counter.best_count("ab") == 1 and counter.best_count("abb") == 1 and counter.best_count("é") == 2


# ------------------------------------------------------------------ web archives

def test_archives_round_trip(spark):
    pages = [(1, "http://x/1", "<p>é</p>"), (2, None, "same"), (3, "u", "same"), (5, "u", "same"), (4, "u\r\nX: y", None), (6, "u", ""),
             (7, "u", "a\r\n\r\nb" * 100_000), (None, "u", "no id")]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(got) == len(pages) and all(r.verified for r in got.values())
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert got[page_id].payload_bytes == len(data)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 5, 3: 5, 4: 6}


def test_reader_marks_damaged_records(spark, tmp_path):
    good = [warc.record(i, "http://x", f"page {i}".encode(), None) for i in range(3)]
    members = [gzip.compress(x) for x in (good[0], good[1].replace(b"page 1", b"page X"), good[2])]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members)[:-30])
    archives = spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz",)], "path string")
    rows = warc.read_archives(archives).collect()
    assert [r.verified for r in rows] == [True, False, False]
    assert rows[0].payload == b"page 0" and rows[0].target_uri == "http://x"


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    for i in range(6):
        (tmp_path / f"{i}.warc.gz").write_bytes(gzip.compress(warc.record(i, "http://x", b"page", None)))
    archives = spark.createDataFrame([(f"file://{tmp_path}/{i}.warc.gz",) for i in range(6)], "path string")
    tasks = warc.read_archives(archives).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 6 and len(tasks) > 1


# ------------------------------------------------------------------ neighbours

def test_neighbour_recall_and_exact_distances(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    data = (centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    data[500:1500] = data[500]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, []), (None, [1.0] * 16), (3005, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    usable = vector_search.usable(df, "vec_id", "embedding")
    index = vector_search.build_index(usable, shard_rows=700)
    assert index.count() > 4
    found: dict = {}
    for r in vector_search.nearest(index, usable.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    right = 0
    for q in range(0, 3000, 50):
        d = np.sqrt(((data.astype(float) - data[q].astype(float)) ** 2).sum(1))
        d[q] = np.inf
        assert len(found[q]) == 10
        assert all(score == pytest.approx(d[i], abs=1e-12) for i, score in found[q])
        right += len({i for i, _ in found[q]} & set(np.lexsort((np.arange(3000), d))[:10]))
    assert right >= 0.95 * 600


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    usable = vector_search.usable(df, "vec_id", "embedding")
    got = vector_search.nearest(vector_search.build_index(usable), usable.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 1), (2, 2)]
    assert vector_search.nearest(vector_search.build_index(usable.limit(0)), usable.limit(0)).count() == 0
