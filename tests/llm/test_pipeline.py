"""The whole pipeline on a small corpus whose columns carry names that the operators use themselves."""

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

CLASHING = ["size", "target", "left", "_source", "_copy", "taken"]


def test_stages_keep_clean_documents_and_all_their_columns(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(90_001, None, "en", None, 0), (90_002, "", None, "web", 0)], docs.schema)
    docs = docs.unionByName(odd).withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")) for c in CLASHING})
    counts = [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(i)))
        assert docs.columns[:len(before.columns)] == before.columns, name
        assert docs.where(" or ".join(f"not `{c}` <=> concat('{c} ', doc_id)" for c in CLASHING)).count() == 0, name
        counts.append(docs.count())
    total, clean, single, unleaked, mixed, sharded = counts
    assert total > clean > single >= unleaked > 0.5 * total and mixed == sharded > 0
    assert docs.agg(F.max("slot")).first()[0] == (sharded - 1) // 16


def test_no_documents_give_no_shards(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
