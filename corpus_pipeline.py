"""From raw documents to shuffled training shards, in five stages.

Each stage takes the documents that the one before it kept, and the folder with the
other tables. Its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import toxicity
from shelfwise.llm.decontamination import without_leaks
from shelfwise.llm.frames import durable
from shelfwise.llm.jobs import by_rank
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import keep_one_of_each_group
from shelfwise.llm.sharding import shuffled_shards


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the toxicity model scores 0.5 or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(docs, labels, F.crc32(F.col("doc_id").cast("string")) % 5 > 0)
    return toxicity.score(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold an item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights.

    A document's columns travel as one, whatever their names.
    """
    rows = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    mixed = mix_sources(rows, by_rank()).where("taken > 0")
    copies = F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))).alias("copy")
    return mixed.select("document", copies).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffles the documents into 16 shards; adds ``shard`` and ``slot``."""
    return shuffled_shards(docs, 16)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_leaked_benchmarks),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = durable(stage(spark, docs, sf_dir))
    return docs
