"""Streaming jobs: results independent of batch boundaries, restarts and replays."""

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise import jobs
from shelfwise.plans import cleanse
from shelfwise.streaming import upsert

UTC = dt.timezone.utc
SCHEMA = pa.schema([("sale_id", pa.string()), ("sold_at", pa.timestamp("us", tz="UTC")),
                    ("customer_id", pa.string()), ("product_id", pa.string()), ("channel", pa.string()),
                    ("quantity", pa.int64()), ("unit_price", pa.float64()),
                    ("ingested_at", pa.timestamp("us", tz="UTC"))])


def t(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=UTC)


# Made-up sale records landing in four files, in landing order: first
# deliveries, exact re-deliveries, later corrections, a very late record and
# a record with no channel (which breaks a fail rule).
LANDINGS = [
    [("S1", t(1, 10), "C1", "P1", "online", 1, 10.0, t(1, 10, 5)),
     ("S2", t(1, 11), "C2", "P2", "store", 2, 5.005, t(1, 23)),
     ("S2", t(1, 11), "C2", "P2", "store", 2, 5.005, t(1, 23))],
    [("S3", t(2, 9), "C1", "P1", "online", 1, 10.0, t(2, 9, 1)),
     ("S1", t(1, 10), "C1", "P1", "online", 3, 9.5, t(2, 12))],
    [("S4", t(1, 8), "C3", "P404", "store", 1, 1.0, t(5, 8)),
     ("S5", t(3, 8), "C3", "P1", None, 1, 1.0, t(3, 9))],
    [("S3", t(2, 9), "C1", "P1", "store", 1, 10.0, t(6, 0)),
     ("S6", t(6, 1), "C2", "P2", "online", 4, 2.0, t(6, 2))],
]


def land(folder, rows, name):
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)], schema=SCHEMA)
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(0.05)


def catalog(spark):
    raw = spark.createDataFrame([("P1", "a", "c", "b", 10.0, dt.datetime(2020, 1, 1)),
                                 ("P2", "b", "c", "b", 5.0, dt.datetime(2020, 1, 1))],
                                "product_id string, product_name string, category string, brand string, "
                                "list_price double, created_at timestamp")
    return cleanse.catalog_base(raw).select("product_id", "created_at")


def source(spark, folder):
    schema = "sale_id string, sold_at timestamp, customer_id string, product_id string, channel string, " \
             "quantity bigint, unit_price double, ingested_at timestamp"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def run_upsert(spark, landing, layout, cat):
    q = upsert.start_upsert(spark, source(spark, landing), cat, layout)
    q.awaitTermination()
    assert q.exception() is None


def test_upsert_survives_restart_and_matches_batch_cleaning(spark):
    landing, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    layout = upsert.UpsertLayout(state, merge_every=2)
    cat = catalog(spark)
    land(landing, LANDINGS[0], "a.parquet")
    land(landing, LANDINGS[1], "b.parquet")
    run_upsert(spark, landing, layout, cat)
    first = {r["sale_id"]: r["quantity"] for r in upsert.read_target(spark, layout).collect()}
    assert first == {"S1": 3, "S2": 2, "S3": 1}
    land(landing, LANDINGS[2], "c.parquet")
    land(landing, LANDINGS[3], "d.parquet")
    run_upsert(spark, landing, layout, cat)
    got = {r["sale_id"]: (r["channel"], r["quantity"], r["unit_price"], r["product_registered"])
           for r in upsert.read_target(spark, layout).collect()}
    assert got == {"S1": ("online", 3, D("9.50"), True), "S2": ("store", 2, D("5.01"), True),
                   "S3": ("store", 1, D("10.00"), True), "S4": ("store", 1, D("1.00"), False),
                   "S6": ("online", 4, D("2.00"), True)}
    bad = upsert.read_quarantine(spark, layout).collect()
    assert [(r["sale_id"], list(r["violated_rules"])) for r in bad] == [("S5", ["channel_valid"])]

    # the same records in one batch give the same table as the batch job
    valid = [r for rows in LANDINGS for r in rows if r[4] is not None]
    raw = spark.createDataFrame(valid, "sale_id string, sold_at timestamp, customer_id string, product_id string, "
                                "channel string, quantity bigint, unit_price double, ingested_at timestamp")
    batch = cleanse.clean_sales(raw, cat)
    assert sorted(upsert.read_target(spark, layout).collect()) == sorted(batch.collect())


def test_upsert_replay_of_a_batch_changes_nothing(spark):
    state = tempfile.mkdtemp()
    layout = upsert.UpsertLayout(state, merge_every=2)
    cat = catalog(spark)
    rows = [r for rows in LANDINGS for r in rows]
    batch = spark.createDataFrame(rows, "sale_id string, sold_at timestamp, customer_id string, product_id string, "
                                  "channel string, quantity bigint, unit_price double, ingested_at timestamp")
    upsert.merge_batch(spark, batch, 0, cat, layout)
    once = sorted(upsert.read_target(spark, layout).collect())
    upsert.merge_batch(spark, batch, 0, cat, layout)
    assert sorted(upsert.read_target(spark, layout).collect()) == once
    assert upsert.read_quarantine(spark, layout).count() == 1


def test_upsert_survives_an_interrupted_merge(spark):
    layout = upsert.UpsertLayout(tempfile.mkdtemp(), merge_every=2)
    cat = catalog(spark)
    schema = source(spark, tempfile.mkdtemp()).schema

    def land_batch(n):
        upsert.merge_batch(spark, spark.createDataFrame(LANDINGS[n], schema), n, cat, layout)

    land_batch(0)
    early = os.path.join(layout.batches, "batch_id=0")
    before = {name: os.stat(os.path.join(early, name)).st_mtime_ns for name in os.listdir(early)}
    land_batch(1)
    whole = sorted(upsert.read_target(spark, layout).collect())
    assert len(whole) == 3 and os.listdir(layout.snapshots) == ["1"]
    # a merge that stops half-way leaves files without the mark of a finished write
    os.rename(os.path.join(layout.snapshots, "1", "_SUCCESS"), os.path.join(layout.root, "mark"))
    for name in os.listdir(os.path.join(layout.snapshots, "1")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(layout.snapshots, "1", name), os.path.join(layout.root, name))
    assert sorted(upsert.read_target(spark, layout).collect()) == whole
    land_batch(1)  # the restarted stream replays the batch and merges again
    assert upsert.complete_folders(spark, layout.snapshots) == ["1"]
    assert sorted(upsert.read_target(spark, layout).collect()) == whole
    land_batch(2)
    assert upsert.read_target(spark, layout).count() == 4
    assert {name: os.stat(os.path.join(early, name)).st_mtime_ns for name in os.listdir(early)} == before


def _landed_copy(spark, data_dir, folder, rows, as_folder):
    """The small sample's feeds in a new folder, with so many raw sales, in one file or a folder of files."""
    for name in ("raw_products", "raw_customers", "raw_competitor_prices", "raw_states"):
        os.symlink(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    land_sales(data_dir, folder, rows, as_folder)


def land_sales(data_dir, folder, rows, as_folder):
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "raw_sales.parquet")).slice(0, rows)
    target = os.path.join(folder, "raw_sales.parquet")
    if as_folder:
        os.makedirs(target)
        pq.write_table(table.slice(0, rows // 2), os.path.join(target, "part-0.parquet"))
        pq.write_table(table.slice(rows // 2), os.path.join(target, "part-1.parquet"))
    else:
        pq.write_table(table, target)


def test_streams_read_a_folder_of_part_files(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    _landed_copy(spark, data_dir, folder, 600, as_folder=True)
    assert sorted(jobs.stream_sales_upsert(spark, folder).collect()) == sorted(jobs.clean_sales(spark, folder).collect())
    assert jobs.stream_hourly_sales(spark, folder).count() > 0


def test_a_replaced_file_is_read_anew(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    _landed_copy(spark, data_dir, folder, 300, as_folder=False)
    first = jobs.stream_sales_upsert(spark, folder).count()
    land_sales(data_dir, folder, 700, as_folder=False)
    assert jobs.stream_sales_upsert(spark, folder).count() == jobs.clean_sales(spark, folder).count() > first
