"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: What separates words: a space, tab, newline, vertical tab, form feed or carriage return.
BLANKS = r"[\x20\x09-\x0D]+"

#: Else Spark keeps shuffle files until the driver happens to collect its garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: Column) -> Column:
    """The words of a text as an array; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below the session's checkpoint folder, which all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4()}"


def durable(df: DataFrame) -> DataFrame:
    """Writes the rows as Parquet below the session's checkpoint folder and reads them back.

    The files outlive any executor and are deleted when the application ends, or by :func:`discard`. What was
    shuffled for them is deleted as soon as they are written.
    """
    spark = df.sparkSession
    path = shared_path(spark, "rows")
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")  # texts take less room than with the default
    finally:
        spark.conf.set(_CLEANUP, before)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(place)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._written_to = place
    return stored


def discard(*stored: DataFrame) -> None:
    """Deletes the files that :func:`durable` wrote for rows that no later step reads."""
    for rows in stored:
        rows._written_to.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(rows._written_to, True)


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Two numbers, ``k1`` and ``k2``, that name a document by its id and its text.

    Ids may be NULL or repeated; rows that share both numbers are copies of one
    row, and whatever holds for one of them holds for all.
    """
    return [F.xxhash64(F.col(id_col)).alias("k1"), F.xxhash64(F.col(text_col)).alias("k2")]


def join_facts(rows: DataFrame, facts: DataFrame, key: str, spread: int = 2) -> DataFrame:
    """Inner join with ``facts``, which hold one row per key.

    The rows of one key are dealt to ``spread`` parts, each with its own copy of the fact. As both
    sides are dealt anew for it, adaptive execution can split a part further when a key holds
    a large share of the rows.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    copies = facts.withColumn("_salt", F.explode(F.lit(list(range(spread)))))
    return salted.join(copies, [key, "_salt"]).drop("_salt")
