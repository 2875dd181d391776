"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its five-word shingles, letters A-Z lower-cased. One hash
of each shingle both picks one of 200 bins and competes for that bin's minimum;
empty bins borrow from a bin that a fixed hash of the bin's number leads to, so
that sketches stay comparable (optimal densification). Forty bands of five bins
put two documents into one bucket at least once with a probability over 0.99998
when they share 75% of their shingles. Buckets give star-shaped candidates, and
every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import durable, join_facts, row_key
from .hashing import mixed, run_hashes, word_hashes
from .similar import similar_groups

SHINGLE_WORDS = 5
SHARED_PERCENT = 75
BANDS, BAND_BINS = 40, 5
_BINS = BANDS * BAND_BINS
#: Where bin i looks for a value when it is empty, in turn; the last row visits every bin.
_DONORS = np.concatenate([
    np.random.default_rng(7).integers(0, _BINS, (64, _BINS)),
    (np.arange(_BINS) + np.arange(_BINS)[:, None]) % _BINS])


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; a shorter text is one shingle."""
    words = word_hashes((text or b"").lower().split())
    if 0 < len(words) < SHINGLE_WORDS:
        return run_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(run_hashes(words, SHINGLE_WORDS))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket of a non-empty set in each band."""
    ranks = mixed(shingles * np.uint64(0x2545F4914F6CDD1D))
    ranks.sort()
    bins = (ranks >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)
    filled, first = np.unique(bins, return_index=True)
    sketch, have = np.zeros(_BINS, np.uint64), np.zeros(_BINS, bool)
    sketch[filled], have[filled] = ranks[first], True
    source = np.arange(_BINS)
    for donors in _DONORS:
        empty = ~have[source]
        if not empty.any():
            break
        source[empty] = donors[empty]
    bands = sketch[source].reshape(BANDS, BAND_BINS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_BINS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, i])
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, keys = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            nodes.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            keys.append(band_keys(shingles).view(np.int64) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("k1"), batch.column("k2"), pa.array(sizes, pa.int64()),
             pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["id", "k1", "k2", "n_shingles", "node", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))],
                                         names=["node", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document: (id, k1, k2, n_shingles, group, component_id).

    ``component_id`` is the smallest id of the documents linked with this one, itself
    included, directly or through others. ``k1`` and ``k2`` name the row (see
    :func:`frames.row_key`). Documents without words are linked with nothing and have a NULL
    ``group``; NULL ids never become a ``component_id`` unless the whole group has none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                       *row_key(id_col, text_col))
    id_type = rows.schema["id"].dataType.simpleString()
    sketches = durable(rows.mapInArrow(
        _sketches, f"id {id_type}, k1 long, k2 long, n_shingles long, node binary, keys array<long>"))
    # documents with one and the same set are one node, whatever their number
    nodes = (sketches.where("node is not null").groupBy("node")
             .agg(F.min(F.struct("k1", "k2")).alias("row"), F.min("id").alias("id")))
    first = durable(nodes.select("node", "row.*", "id"))
    keys = (sketches.join(first.select("node", "k1", "k2"), ["node", "k1", "k2"], "left_semi")
            .select(F.explode("keys").alias("key"), "node"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        chosen = first.join(wanted, "node").select("node", "k1", "k2")
        return (rows.select("k1", "k2", "text").join(chosen, ["k1", "k2"]).select("node", "text")
                .mapInArrow(_sets, "node binary, shingles array<long>").dropDuplicates(["node"]))

    roots = similar_groups(keys, sets_of, SHARED_PERCENT)
    members = first.select("node", "id").join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
    smallest = members.groupBy("group").agg(F.min("id").alias("component_id"))
    groups = durable(members.select("node", "group").join(smallest, "group"))
    linked = join_facts(sketches.where("node is not null").drop("keys"), groups, "node")
    alone = sketches.where("node is null").withColumns({"group": F.lit(None).cast("binary"), "component_id": F.col("id")})
    columns = ["id", "k1", "k2", "n_shingles", "group", "component_id"]
    return linked.select(columns).unionByName(alone.select(columns))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies of others; of each group the one with the smallest id stays.

    Rows repeated with the same id and text count as copies too. Other documents without words all stay.
    """
    groups = near_duplicates(docs, id_col, text_col)
    firsts = (groups.where("group is not null and id <=> component_id").groupBy("group")
              .agg(F.min(F.struct("k1", "k2")).alias("row")).select("row.*"))
    stay = firsts.union(groups.where("group is null").select("k1", "k2")).toDF("_k1", "_k2")
    k1, k2 = row_key(id_col, text_col)
    return (docs.withColumns({"_k1": k1, "_k2": k2}).join(stay, ["_k1", "_k2"], "left_semi")
            .dropDuplicates(["_k1", "_k2"]).select(*[F.col(f"`{c}`") for c in docs.columns]))
