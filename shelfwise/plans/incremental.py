"""Cleaned sales and their marts kept current from newly landed records alone.

A run takes the landing days after the last one taken. It looks up what was stored of the sales that landed
again and writes anew only the sale dates that changed; the time mart is recomputed for those dates, and product
totals move by the signed differences of the changed sales. A ledger tells what each landing day changed.

Every run writes to folders of its own. It counts from the moment its list of current sale-date partitions is complete, so a run that
stops earlier leaves the tables as they were, and the next one takes its records again. Runs must not overlap. Folders that
no list names any more are left to the retention rules of the lake.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import AMOUNT, zero_money
from ..operators.dedupe import dedupe_by_key
from ..sources.lake import Lake, clustered
from ..streaming.state import complete_folders
from ..streaming.upsert import MERGE_ORDER, prepare_batch
from . import marts
from .cleanse import SALE_COLUMNS, shape_sales
from .refresh import publish_mart

#: What a sale is delivered with; everything else in the cleaned table follows from it and the catalog.
LANDED = ["sale_id", "sold_at", "customer_id", "product_id", "channel", "quantity", "unit_price"]


@dataclass(frozen=True)
class LandingStore:
    """The tables that the runs keep below ``root``; each holds one folder per run."""

    spark: SparkSession
    root: str

    def runs(self) -> list[str]:
        """The complete runs, oldest first."""
        return sorted(complete_folders(self.spark, f"{self.root}/partitions"))

    def write(self, df: DataFrame, table: str, run: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{table}/{run}")
        return self.read(table, run)

    def read(self, table: str, *runs: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{table}/{run}" for run in runs])

    def sales(self) -> DataFrame | None:
        """The cleaned sales as of the last complete run; None before the first.

        Only the partitions that the run lists are read.
        """
        runs = self.runs()
        if not runs:
            return None
        current = self.read("partitions", runs[-1])
        used = [r["run"] for r in current.select("run").distinct().collect()]
        if not used:
            return None
        stored = self.spark.read.option("basePath", f"{self.root}/sales").parquet(*[f"{self.root}/sales/run={run}" for run in used])
        # one row for each sale date, a calendar's worth
        return stored.join(F.broadcast(current), ["run", "sale_date"]).select(*SALE_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        """All records that break a fail rule, with the names of the rules."""
        runs = self.runs()
        return self.read("quarantine", *runs) if runs else None

    def ledger(self) -> DataFrame | None:
        """What each landing day changed."""
        runs = self.runs()
        return self.read("ledger", *runs) if runs else None


def sale_versions(landed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The stored row of each sale that landed again (no ``load_date``), and its last row of each landing day.

    ``before`` is the sale's previous row; ``last`` marks the one that stays.
    """
    days = dedupe_by_key(landed, ["sale_id", "load_date"], MERGE_ORDER).select(*LANDED, "sale_date", "revenue", "load_date")
    if stored is not None:
        again = stored.join(landed.select("sale_id").distinct(), "sale_id", "left_semi")
        days = days.unionByName(again.select(*LANDED, "sale_date", "revenue", F.lit(None).cast("date").alias("load_date")))
    in_time = Window.partitionBy("sale_id").orderBy(F.col("load_date").asc_nulls_first())
    return days.select("*", F.lag(F.struct(*LANDED, "sale_date", "revenue")).over(in_time).alias("before"),
                       F.lead("load_date").over(in_time).isNull().alias("last"))


def latest_dates(versions: DataFrame, by_time: DataFrame | None, days: DataFrame) -> DataFrame:
    """(load_date, latest_sale_date): the latest date with a sale after each landing day of ``days``.

    A correction can take a date its last sale, so the sales of each date are counted day by day. All rows
    here are pairs of calendar days.
    """
    moves = (versions.where("load_date is not null")
             .select("load_date", F.explode(F.array(F.struct("sale_date", F.lit(1).alias("n")),
                                                    F.struct("before.sale_date", F.lit(-1).alias("n")))).alias("move"))
             .where("move.sale_date is not null").groupBy("load_date", "move.sale_date").agg(F.sum("move.n").alias("n")))
    if by_time is not None:
        moves = moves.unionByName(by_time.groupBy("sale_date").agg(F.sum("sale_count").alias("n"))
                                  .withColumn("load_date", F.lit(None).cast("date")))
    in_time = Window.partitionBy("sale_date").orderBy(F.col("load_date").asc_nulls_first())
    held = moves.select("sale_date", "load_date", F.sum("n").over(in_time).alias("held"), F.lead("load_date").over(in_time).alias("next"))
    span = days.agg(F.min("load_date").alias("first"), F.max("load_date").alias("end"))
    begin, end = (span.select(c).scalar() for c in ("first", "end"))
    present = held.where("held > 0").select("sale_date", F.coalesce("load_date", begin).alias("begin"),
                                            F.coalesce(F.date_sub("next", 1), end).alias("end"))
    return (present.where("begin <= end")
            .select("sale_date", F.explode(F.sequence("begin", "end")).alias("load_date"))
            .groupBy("load_date").agg(F.max("sale_date").alias("latest_sale_date")))


def day_ledger(prepared: DataFrame, versions: DataFrame, by_time: DataFrame | None) -> DataFrame:
    """One row per landing day: its records, and how the cleaned sales differ with and without it."""
    days = prepared.groupBy("load_date").agg(F.count("*").alias("records"), F.count_if(F.size("violated_rules") > 0).alias("quarantined"))
    differs = ~F.struct(*LANDED).eqNullSafe(F.struct(*[F.col(f"before.{c}") for c in LANDED]))
    changed = (versions.where("load_date is not null").groupBy("load_date").agg(
        F.count_if(F.col("before").isNull()).alias("new_sales"),
        F.count_if(F.col("before").isNotNull() & differs).alias("corrected_sales"),
        F.sum(F.col("revenue") - F.coalesce("before.revenue", zero_money())).cast(AMOUNT).alias("revenue_change")))
    known = F.lit(None).cast("date") if by_time is None else by_time.agg(F.max("sale_date").alias("d")).scalar()
    # the window runs over landing days, one row each
    earlier = F.coalesce(F.lag("latest_sale_date").over(Window.orderBy("load_date")),
                         F.when(F.row_number().over(Window.orderBy("load_date")) == 1, known))
    joined = days.join(changed, "load_date", "left").join(latest_dates(versions, by_time, days), "load_date", "left")
    return (joined.withColumn("earlier", earlier)
            .select("load_date", "records", "quarantined", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("new_sales", "corrected_sales")],
                    F.coalesce("revenue_change", zero_money()).alias("revenue_change"), "latest_sale_date",
                    F.coalesce(F.col("latest_sale_date") > F.col("earlier"), F.col("latest_sale_date").isNotNull()).alias("date_advanced")))


def take_landed(store: LandingStore, raw_sales: DataFrame, catalog: DataFrame, until: dt.date | None = None) -> bool:
    """One run: applies the landing days after the last one taken, up to but without ``until``; False if nothing changed.

    A day is taken whole, so pass today's date as ``until`` while records still land. When products were
    registered, dropped or dated anew since the last run, the sales of these products get their new flags too.
    """
    runs = store.runs()
    last = store.ledger().agg(F.max("load_date")).first()[0] if runs else None
    load_date = F.to_date("ingested_at")
    fresh = raw_sales.where(load_date.isNotNull())
    fresh = fresh if last is None else fresh.where(load_date > F.lit(last))
    fresh = fresh if until is None else fresh.where(load_date < F.lit(until))
    run = f"{len(runs):08d}-{uuid4().hex}"

    known = catalog.select("product_id", "created_at")
    stored, by_time, totals, moved = store.sales(), None, None, None
    if runs:
        by_time, totals = store.read("by_time", runs[-1]), store.read("by_product", runs[-1])
        before = store.read("catalog", runs[-1])
        moved = known.exceptAll(before).union(before.exceptAll(known)).select("product_id").distinct()
        if fresh.isEmpty() and moved.isEmpty():
            return False
    known = store.write(known, "catalog", run)
    prepared = store.write(prepare_batch(fresh, known).withColumn("load_date", F.to_date("_ingested_at")), "landed", run)
    store.write(prepared.where(F.size("violated_rules") > 0), "quarantine", run)
    versions = store.write(sale_versions(prepared.where(F.size("violated_rules") == 0), stored), "versions", run)
    store.write(day_ledger(prepared, versions, by_time), "ledger", run)

    kept = versions.where("last")
    dates = versions.where("last or load_date is null").select("sale_date")
    rows = kept.select(*LANDED)
    if stored is not None:
        dates = dates.union(stored.join(moved, "product_id", "left_semi").select("sale_date"))
    dates = store.write(dates.distinct(), "dates", run)
    if stored is not None:
        others = stored.join(F.broadcast(dates), "sale_date", "left_semi").join(kept.select("sale_id"), "sale_id", "left_anti")
        rows = rows.unionByName(others.select(*LANDED))
    cleaned = clustered(shape_sales(rows, known).select(*SALE_COLUMNS), ["sale_date"], ["sale_id"])
    cleaned.write.partitionBy("sale_date").parquet(f"{store.root}/sales/run={run}")
    renewed = store.spark.read.schema(cleaned.schema).parquet(f"{store.root}/sales/run={run}")

    slots = marts.sales_by_time(renewed)
    if by_time is not None:
        slots = slots.unionByName(by_time.join(F.broadcast(dates), "sale_date", "left_anti"))
    store.write(slots.coalesce(1), "by_time", run)
    store.write(_moved_totals(versions, totals), "by_product", run)
    current = renewed.select("sale_date").distinct().withColumn("run", F.lit(run))
    if runs:
        current = current.unionByName(store.read("partitions", runs[-1]).join(dates, "sale_date", "left_anti"))
    store.write(current.coalesce(1), "partitions", run)
    return True


def _moved_totals(versions: DataFrame, totals: DataFrame | None) -> DataFrame:
    """(product_id, sale_count, units, _revenue) after adding the rows that stay and taking off those they replace."""
    sign = F.when(F.col("last"), 1).otherwise(-1)
    moves = (versions.where("last or load_date is null")
             .select("product_id", sign.cast("long").alias("sale_count"), (sign * F.col("quantity")).alias("units"),
                     (sign * F.col("revenue")).cast("decimal(38,2)").alias("_revenue")))
    parts = [moves] if totals is None else [moves, totals]
    return (reduce(DataFrame.unionByName, parts).groupBy("product_id")
            .agg(F.sum("sale_count").alias("sale_count"), F.sum("units").alias("units"), F.sum("_revenue").cast("decimal(38,2)").alias("_revenue"))
            .where("sale_count > 0"))


def publish_landed(store: LandingStore, catalog: DataFrame, lake: Lake) -> None:
    """Publishes both sales marts as of the last complete run."""
    run = store.runs()[-1]
    registered = catalog.select("product_id", F.lit(True).alias("_known"))
    totals = (store.read("by_product", run).join(registered, "product_id", "left")
              .withColumn("product_registered", F.coalesce("_known", F.lit(False))).drop("_known"))
    publish_mart(lake, "sales_by_time", store.read("by_time", run))
    publish_mart(lake, "sales_by_product", marts.ranked_product_sales(totals, catalog))


def incremental_refresh(store: LandingStore, raw_sales: DataFrame, catalog: DataFrame, lake: Lake,
                        until: dt.date | None = None) -> DataFrame:
    """Takes what has landed since the last run, publishes the marts and returns the whole ledger.

    The marts are published again even if nothing landed, in case an earlier run stopped just before.
    """
    take_landed(store, raw_sales, catalog, until)
    publish_landed(store, catalog, lake)
    return store.ledger()
