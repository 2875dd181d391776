"""The corpus operators applied to a folder of tables: documents, labels, pages, benchmark.

Each job takes a Spark session and the folder and returns one row per document, page,
line or leak, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import language_id, quality_model, toxicity
from .decontamination import benchmark_leaks
from .frames import shared_path
from .fuzzy_lines import repeated_lines
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .quality_rules import apply_quality_rules
from .sharding import shuffled_shards
from .substrings import cut_repeated_passages
from .warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffles all documents into 16 shards whose row counts differ by one at most."""
    shards = shuffled_shards(_table(spark, folder, "documents"), 16)
    return shards.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity; a fifth of the labels is held out for testing."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"), _fold(5) > 0)
    return (toxicity.score(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives that store repeated payloads once, and reads them back."""
    path = shared_path(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups near-duplicate documents and marks the one of each group that stays."""
    groups = near_duplicates(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lists every line that repeats an earlier one, exactly or nearly, and the line that stays."""
    return (repeated_lines(_table(spark, folder, "documents"))
            .select(F.col("id").alias("doc_id"), "line_no", F.col("kept_id").alias("kept_doc_id"), "kept_line_no"))


def by_rank(rank: str = "rank") -> Column:
    """Weights 5, 2, 1, 5, 2, 1, ... for sources in order."""
    place = F.pmod(F.col(rank) - 1, F.lit(3))
    return F.when(place == 0, 5).when(place == 1, 2).otherwise(1)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes the sources by weight to one and a half times the corpus."""
    return (mix_sources(_table(spark, folder, "documents"), by_rank())
            .select("doc_id", "size", "source_size", "target", "taken"))


def check_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans every document line by line and judges what is left."""
    return apply_quality_rules(_table(spark, folder, "documents")).drop("clean_text").withColumnRenamed("id", "doc_id")


def cut_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur more than once."""
    return (cut_repeated_passages(_table(spark, folder, "documents"))
            .select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the benchmark items that documents hold."""
    return (benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
            .select(F.col("id").alias("doc_id"), "item_id", "first_word", "similarity"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for quality; a quarter of the labels is held out for testing."""
    docs = _table(spark, folder, "documents")
    use = (_fold(4) >= 0) & (_fold(4) != 2)
    scored = quality_model.score(docs, quality_model.train(docs, _table(spark, folder, "labels"), use))
    return (scored.withColumnRenamed("id", "doc_id")
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Names the language of every document; a third of the labelled ones is held out for testing."""
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs, (_fold(3) >= 0) & (_fold(3) != 1))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score"))
