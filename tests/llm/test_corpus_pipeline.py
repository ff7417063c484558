"""The stages of the corpus pipeline together. All texts here are made up for the test."""

import random
from collections import Counter

import corpus_pipeline


def test_rows_without_id_and_repeated_rows_come_out_once(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), *[(1, texts[2])] * 3, (2, texts[3]), (2, texts[4])]
    spark.createDataFrame([(i, t, "en", "src0", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", "an item that no document quotes in any of its many words")], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    # one source only, so the mix takes each of its documents once
    got = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert got == Counter(set(rows))
