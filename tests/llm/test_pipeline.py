"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_most_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == ["doc_id", "n_tokens", "tokens", "n_bytes"]
    kept = out.join(docs, "doc_id").selectExpr("count(*) AS n", "sum(int(n_bytes = octet_length(text))) AS whole").first()
    assert kept["n"] == kept["whole"] == out.select("doc_id").distinct().count()
    assert kept["n"] > 0.5 * docs.count()


def test_contaminated_rows_are_judged_by_their_own_text(spark, tmp_path):
    """Texts are made up for the test."""
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, passage), (1, "clean"), (None, "x " + passage), (None, "clean too"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == ["doc_id", "text"]
    assert {tuple(r) for r in kept.collect()} == {(1, "clean"), (None, "clean too"), (3, None)}


def test_near_duplicates_with_repeated_and_missing_ids(spark, tmp_path):
    """Different texts stay, whatever ids they share; of copies one stays. Texts are made up for the test."""
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(7, a, "x"), (7, b, "x"), (7, b, "y"), (9, b, "x"), (None, c, "x"), (None, c, "x"), (None, a, "x"), (None, "d e f g", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(7, a), (7, b), (None, c), (None, "d e f g")], key=str)
