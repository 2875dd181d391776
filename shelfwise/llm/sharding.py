"""Global shuffle of a corpus into equal shards, in two passes over external storage.

The first pass scatters the rows by a seeded hash into buckets that fit in a task's
memory; the second shuffles each bucket and writes it. The buckets in turn are then
one random order of the whole corpus, which is dealt to the shards like cards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import durable

BUCKET_BYTES = 32 << 20
_ADDED = ("shard", "slot", "_bucket", "_place", "_turn")


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 0,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows with their ``shard`` (0 to ``shards`` - 1) and ``slot`` in it (0, 1, 2, ...).

    The sizes of two shards differ by one row at most. Rows repeated exactly are spread like
    all others, since a row's number in the input enters its hash; the same files read in the same splits
    give the same order. ``docs`` must be stored rows, which have the same numbers when a lost task runs again. Columns of ``docs`` named ``shard`` or
    ``slot`` are replaced. NULL texts and ids are rows like any other; no rows give no rows.
    """
    docs = docs.drop(*_ADDED)
    long = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, kind in docs.dtypes if kind in ("string", "binary")]
    total = docs.agg(F.sum(sum(long, F.lit(64)))).first()[0] or 0
    buckets = max(shards, math.ceil(total / bucket_bytes))
    turn = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = docs.withColumn("_turn", turn).withColumn("_bucket", F.pmod("_turn", F.lit(buckets)).cast("int"))

    def shuffle(bucket: pa.Table) -> pa.Table:
        # first an order that doesn't depend on how the rows arrived, then Fisher-Yates
        bucket = bucket.take(pa.compute.sort_indices(bucket["_turn"]))
        number = bucket["_bucket"][0].as_py()
        order = np.random.default_rng([seed, number]).permutation(len(bucket))
        return (bucket.take(pa.array(order)).drop_columns(["_turn"])
                .append_column("_place", pa.array(np.arange(len(bucket)), pa.int64())))

    schema = scattered.drop("_turn").schema.add("_place", "long")
    written = durable(scattered.groupBy("_bucket").applyInArrow(shuffle, schema))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy("_bucket").count().select(
        "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_place")
    # one row for each bucket, that is 16 bytes for 32 MB of text
    return (written.join(F.broadcast(offsets), "_bucket")
            .withColumns({"shard": F.pmod(position, F.lit(shards)).cast("int"),
                          "slot": F.floor(position / shards).cast("long")})
            .drop("_bucket", "_place", "_before"))
