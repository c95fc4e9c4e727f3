import os

from corpus_pipeline import STAGES, run
from pyspark.sql import functions as F


def test_stages_and_their_columns(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
    out = run(spark, sf0001)
    ids = [r.doc_id for r in out.collect()]
    assert len(ids) == len(set(ids)) and len(before) / 2 < len(ids) < len(before) and set(ids) <= before
    assert out.where(~F.col("decodes") | (F.col("n_tokens") == 0)).count() == 0


def test_odd_rows(spark, tmp_path, odd_texts):
    rows = [(i, t, None, None, None) for i, t in enumerate(odd_texts)] + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
    for _, stage in STAGES[1:]:
        assert stage(spark, docs, str(tmp_path)).count() >= len(rows) - 2
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
