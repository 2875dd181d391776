"""Keep the cleaned sales table current from a stream of landed sale records.

Each micro-batch is cleaned like the batch job and split into valid records and
records that break a fail rule (quarantined with the rule names). The winning
record of each sale id goes to the batch's own partition; nothing written earlier
is touched. Now and then everything so far is merged into a new snapshot, which counts
only once it is complete.

The table is the newest complete snapshot and the batches after it, with one record per
sale id: the latest under the cleaning job's survivor order. That order is total, so
any split of the input into batches, any replay and any interrupted merge gives
the batch job's table. Snapshots and batches that a newer snapshot covers are no longer
read; remove them by the retention rules of the lake.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedupe import asc, dedupe_by_key, desc
from ..plans.cleanse import SALE_COLUMNS, sale_rules, shape_sales
from .state import complete_folders, overwrite_partitions, read_or_none

ORDER_COLUMNS = ["_ingested_at", "_raw_unit_price"]
MERGE_ORDER = [desc("_ingested_at"), asc("sold_at"), asc("customer_id"), asc("product_id"),
               asc("channel"), asc("quantity"), asc("_raw_unit_price")]


@dataclass(frozen=True)
class UpsertLayout:
    """Where the stream keeps its table, quarantine and progress, and after how many batches it merges them."""

    root: str
    merge_every: int = 100

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def violated_rules(df: DataFrame) -> F.Column:
    """Names of the fail rules a record breaks (NULL predicates included)."""
    names = [F.when(~F.coalesce(r.predicate, F.lit(False)), F.lit(r.name))
             for r in sale_rules() if r.action == "fail"]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def prepare_batch(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned records with the hidden ordering columns and the broken rules."""
    kept = (batch.withColumn("_ingested_at", F.col("ingested_at"))
            .withColumn("_raw_unit_price", F.col("unit_price")))
    shaped = shape_sales(kept, catalog).select(*SALE_COLUMNS, *ORDER_COLUMNS)
    return shaped.withColumn("violated_rules", violated_rules(shaped))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, catalog: DataFrame,
                layout: UpsertLayout) -> None:
    """One micro-batch: quarantine rule breakers, store the winners among the rest."""
    prepared = prepare_batch(batch, catalog).withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite_partitions(prepared.where(F.size("violated_rules") > 0), layout.quarantine, "batch_id")
    good = prepared.where(F.size("violated_rules") == 0).drop("violated_rules")
    overwrite_partitions(dedupe_by_key(good, ["sale_id"], MERGE_ORDER), layout.batches, "batch_id")
    if (batch_id + 1) % layout.merge_every == 0:
        write_snapshot(spark, batch_id, layout)


def _stored(spark: SparkSession, layout: UpsertLayout, upto: int | None = None) -> DataFrame | None:
    """The winning record of each sale id in the newest complete snapshot and the batches after it."""
    snapshots = [n for n in map(int, complete_folders(spark, layout.snapshots)) if upto is None or n <= upto]
    parts = [spark.read.parquet(f"{layout.snapshots}/{max(snapshots)}")] if snapshots else []
    batches = read_or_none(spark, layout.batches)
    if batches is not None:
        later = batches.where(F.col("batch_id") > max(snapshots, default=-1))
        parts.append((later if upto is None else later.where(F.col("batch_id") <= upto)).drop("batch_id"))
    if not parts:
        return None
    return dedupe_by_key(reduce(DataFrame.unionByName, parts), ["sale_id"], MERGE_ORDER)


def write_snapshot(spark: SparkSession, batch_id: int, layout: UpsertLayout) -> None:
    """Merges all batches up to ``batch_id`` into a new snapshot, unless a complete one is there."""
    if str(batch_id) in complete_folders(spark, layout.snapshots):
        return
    merged = _stored(spark, layout, upto=batch_id)
    if merged is not None:
        merged.write.mode("overwrite").parquet(f"{layout.snapshots}/{batch_id}")


def start_upsert(spark: SparkSession, source: DataFrame, catalog: DataFrame, layout: UpsertLayout,
                 available_now: bool = True) -> StreamingQuery:
    """Starts the merge stream over ``source`` (a streaming DataFrame of raw records)."""
    writer = (source.writeStream
              .foreachBatch(lambda df, batch_id: merge_batch(spark, df, batch_id, catalog, layout))
              .option("checkpointLocation", layout.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_target(spark: SparkSession, layout: UpsertLayout, schema: T.StructType | None = None) -> DataFrame:
    """The current cleaned sales table kept by the stream; no rows of ``schema`` before the first batch."""
    stored = _stored(spark, layout)
    if stored is None:
        if schema is None:
            raise FileNotFoundError(layout.batches)
        stored = spark.createDataFrame([], schema)
    return stored.select(*SALE_COLUMNS)


def read_quarantine(spark: SparkSession, layout: UpsertLayout) -> DataFrame | None:
    return read_or_none(spark, layout.quarantine)
