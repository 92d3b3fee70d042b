"""The corpus pipeline on documents that repeat an id or have none.

All texts are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_rows_without_an_id_and_repeated_rows(spark, tmp_path):
    rng = random.Random(5)
    a, b, c, d, e, f, g, h, item = (" ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(40)) for _ in range(9))
    line = "\nread more of this on our page"
    rows = [(1, a), (1, a), (None, a + " end"), (None, b), (None, b), (7, c), (7, d), (None, e + " " + item),
            (None, f + line), (None, g + line), (None, h + line)]
    folder = str(tmp_path)
    rows = [(*row, "en", "s") for row in rows]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.checkpointed(stage(spark, docs, folder))
    got = Counter((r.doc_id, r.text.removesuffix(line)) for r in docs.collect())
    assert got == Counter([(1, a), (None, b), (7, c), (7, d), (None, f), (None, g), (None, h)])
    assert docs.where(docs.text.endswith(line)).count() == 1
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.where("start = 0").count() == 7
