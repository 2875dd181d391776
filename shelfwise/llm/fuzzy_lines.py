"""Lines that repeat across a corpus, exactly or with small changes.

A line is the set of its runs of five characters, one from each position, so every character
up to the last counts and one changed word breaks only the few runs that touch it. Hash functions
keep their smallest value over the set (MinHash), and each of 40 buckets is named by
six of these values, so two lines that share three quarters of their runs meet with a probability
of 0.9996. Links are confirmed on the full sets and joined to groups, and one line
of each group stays: the first, by document id and line number.

The sets are built with NumPy inside the tasks: a line has nearly as many runs as characters, and
SQL functions would make a string of each. Buckets are dealt out in two halves, so that only half of
them lie on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import durable, join_facts, row_key
from .hashing import mixed, run_hashes
from .similar import similar_groups

RUN_CHARS = 5
SHARED_PERCENT = 75
#: Buckets of a line in each half, and how many values name one.
BANDS, BAND_VALUES = 20, 6
HALVES = 2
_VALUES = BANDS * BAND_VALUES
_random = np.random.default_rng(11)
#: What makes a hash function of each value: bits to flip and an odd factor.
_FLIPS, _FACTORS = _random.integers(0, 1 << 32, (2, HALVES, _VALUES), np.uint32) | np.array([0, 1], np.uint32)[:, None, None]
#: Lines over the threshold differ in about 8 of 64 sketch bits, and in more than this once in ten million pairs.
_SKETCH_RADIUS = 24
_LINES_AT_ONCE = 100


def _runs(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the runs of all lines, one line after the other, and where each line begins."""
    texts = [line.decode("utf-8", "replace") for line in lines]
    lengths = np.array([len(text) for text in texts])
    characters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    line = np.repeat(np.arange(len(texts)), lengths)
    hashes = run_hashes(characters, RUN_CHARS)[line[:1 - RUN_CHARS] == line[RUN_CHARS - 1:]]
    counts = lengths - RUN_CHARS + 1
    return (hashes >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts


def signatures(lines: list[bytes], half: int) -> tuple[np.ndarray, np.ndarray]:
    """The names of each line's buckets (one row per bucket), and a sketch of 64 bits, one from each of as many values."""
    runs, begins = _runs(lines)
    values = np.stack([np.minimum.reduceat((runs ^ flip) * factor, begins)
                       for flip, factor in zip(_FLIPS[half], _FACTORS[half], strict=True)]).astype(np.uint64)
    keys = np.repeat(np.arange(half * BANDS + 1, (half + 1) * BANDS + 1, dtype=np.uint64)[:, None], len(lines), 1)
    for i in range(BAND_VALUES):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + values[i * BANDS:(i + 1) * BANDS])
    return keys, np.bitwise_or.reduce((mixed(values[:64]) & np.uint64(1)) << np.arange(64, dtype=np.uint64)[:, None])


def _rows(key: np.ndarray, node: np.ndarray, sketch: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (key, node, sketch)], names=["key", "node", "sketch"])


def _buckets(half: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each line (node, line) and bucket."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _LINES_AT_ONCE):
                batch = whole.slice(at, _LINES_AT_ONCE)
                keys, sketch = signatures(batch["line"].to_pylist(), half)
                yield _rows(keys.ravel(), np.tile(batch["node"].to_numpy(), BANDS), np.tile(sketch, BANDS))
    return keyed


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket, those in company; two lines that met by chance need no comparison of their sets.

    Up to two rows of a bucket wait for the next batch; a larger bucket passes through as it comes.
    """
    waiting, large = [np.empty(0, np.int64)] * 3, None
    for batch in chain(batches, [None]):
        new = [np.empty(0, np.int64)] * 3 if batch is None else [c.to_numpy() for c in batch.columns]
        key, node, sketch = (np.concatenate(c) for c in zip(waiting, new, strict=True))
        if not len(key):
            continue
        first = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if key[0] > 0 else key[0] + 1))
        size = np.diff(first, append=len(key))
        apart = np.bitwise_count((sketch[first] ^ sketch[first + size - 1]).view(np.uint64))
        stay = (size > 2) | (size == 2) & (apart <= _SKETCH_RADIUS) | (key[first] == large if large is not None else False)
        end = len(key)
        if batch is not None and (size[-1] > 2 or key[-1] == large):
            large = key[-1]
        elif batch is not None:
            end, stay[-1] = first[-1], False
        waiting = [c[end:] for c in (key, node, sketch)]
        kept = np.repeat(stay, size)
        yield _rows(key[kept], node[kept], sketch[kept])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(_runs([line])[0]).view(np.int32) for line in batch["line"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.list_(pa.int32()))], names=["node", "shingles"])


def _tagged_runs(lines: list[bytes]) -> np.ndarray:
    """The distinct runs of each line, sorted, each below the number of its line."""
    runs, begins = _runs(lines)
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(begins, append=len(runs)))
    return np.unique(owner << np.uint64(32) | runs)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of lines whose sets share enough of their union."""
    for whole in batches:
        for at in range(0, len(whole), _LINES_AT_ONCE):
            batch = whole.slice(at, _LINES_AT_ONCE)
            left, right = (_tagged_runs(batch[side].to_pylist()) for side in ("line_a", "line_b"))
            both = np.intersect1d(left, right, assume_unique=True)
            n_left, n_right, common = (np.bincount((x >> np.uint64(32)).astype(np.int64), minlength=len(batch)) for x in (left, right, both))
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= SHARED_PERCENT * (n_left + n_right - common)))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, k1, k2, line_no, line, node): lines that hold a word, named by their lower-case text."""
    # named before the texts are split: Spark would otherwise hash the whole text again for each of its lines
    named = docs.select(F.col(id_col).alias("id"), *row_key(id_col, text_col), F.col(text_col).alias("text"))
    lines = named.select("id", "k1", "k2", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("node", F.unhex(F.md5("line")))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to remove: (id, k1, k2, line_no, kept_id, kept_line_no), lines numbered from 0.

    ``kept_id`` and ``kept_line_no`` name the line of the group that stays. Upper and lower case are the same.
    Lines too short for one run of characters repeat only exactly; blank lines are never listed. Rows with the
    same id and text are one document. NULL ids come first.
    """
    lines = _lines(docs, id_col, text_col)
    nodes = durable(lines.select("node", F.struct("id", "k1", "k2", "line_no").alias("place"), "line")
                    .groupBy("node").agg(F.min("place").alias("first"), F.count("*").alias("copies"),
                                         F.first("line").alias("line"))
                    .withColumn("no", F.monotonically_increasing_id()))
    texts = nodes.where(F.char_length("line") >= RUN_CHARS).select(F.col("no").alias("node"), F.col("line").cast("binary").alias("line"))
    schema = "key long, node long, sketch long"
    met = []
    for half in range(HALVES):
        dealt = texts.mapInArrow(_buckets(half), schema).repartition("key").sortWithinPartitions("key")
        met.append(durable(dealt.mapInArrow(_met, schema).select("key", "node")))

    def sets_of(wanted: DataFrame) -> DataFrame:
        return texts.join(wanted, "node", "left_semi").mapInArrow(_sets, "node long, shingles array<int>")

    def confirmed(pairs: DataFrame) -> DataFrame:
        # a line takes a quarter of the room of its set, and less when compressed
        lines_of_both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
        return lines_of_both.mapInArrow(_alike, "a long, b long")

    roots = similar_groups(reduce(DataFrame.union, met), sets_of, SHARED_PERCENT, confirmed, met)
    members = (nodes.join(roots.toDF("no", "root"), "no", "left")
               .select("node", "first", "copies", F.coalesce("root", "no").alias("group")))
    groups = (members.groupBy("group").agg(F.min("first").alias("kept"), F.sum("copies").alias("lines"))
              .where("lines > 1"))
    kept = durable(members.select("group", "node").join(groups, "group").select("node", "kept"))
    return (join_facts(lines.select("id", "k1", "k2", "line_no", "node"), kept, "node").distinct()
            .where("not (k1 = kept.k1 and k2 = kept.k2 and line_no = kept.line_no)")
            .select("id", "k1", "k2", "line_no", F.col("kept.id").alias("kept_id"), F.col("kept.line_no").alias("kept_line_no")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the texts without the lines that :func:`repeated_lines` lists."""
    removed = (repeated_lines(docs, id_col, text_col).groupBy(F.col("k1").alias("_k1"), F.col("k2").alias("_k2"))
               .agg(F.collect_set("line_no").alias("_removed")))
    k1, k2 = row_key(id_col, text_col)
    marked = docs.withColumns({"_k1": k1, "_k2": k2}).join(removed, ["_k1", "_k2"], "left")
    left = F.expr(f"""array_join(filter(split(`{text_col}`, '\\n'),
        (line, i) -> not array_contains(_removed, i)), '\\n')""")
    texts = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(left)
    return marked.withColumn(text_col, texts).select(*[F.col(f"`{c}`") for c in docs.columns])
