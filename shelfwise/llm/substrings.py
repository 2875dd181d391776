"""Removal of long passages that occur more than once anywhere in a corpus.

Runs of 18 words are the edges of a de Bruijn graph. Each window of 35 words keeps only
the one with the smallest hash (its minimizer), about one edge in nine; edges seen once are
dropped. As neighbouring edges of a document touch or overlap, two edges and
their distance settle all words from the first to the last. Where every occurrence of an edge is
followed by the same next edge, and that one never occurs without it, the graph doesn't branch
and the two are joined. A chain of joined edges is a path: it occurs as a whole or not at all, so it is
counted once by a digest of the words at its place in each text, however long it is. Only windows that reach
over a path's ends, where texts part, are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import discard, durable, join_facts, row_key
from .hashing import run_hashes, word_hashes

WINDOW_WORDS = 35
#: Over half a window, so that the edges of neighbouring windows leave no word between them.
EDGE_WORDS = 18


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edge of each window; neighbouring windows with the same edge are one row.

    ``stretch`` holds the first window's start, how far behind it the edge begins, and the number of windows.
    """
    for batch in batches:
        parts: list[tuple] = []
        for k1, k2, text in zip(batch["k1"].to_numpy(), batch["k2"].to_numpy(), batch["text"], strict=True):
            runs = run_hashes(word_hashes((text.as_py() or b"").split()), EDGE_WORDS)
            choices = WINDOW_WORDS - EDGE_WORDS + 1
            if len(runs) < choices:
                continue
            chosen = np.lib.stride_tricks.sliding_window_view(runs, choices).argmin(axis=1)
            chosen += np.arange(len(chosen))
            starts = np.flatnonzero(np.diff(chosen, prepend=-1))
            lengths = np.diff(starts, append=len(chosen))
            parts.append((runs[chosen[starts]].view(np.int64), np.full(len(starts), k1), np.full(len(starts), k2),
                          starts << 16 | chosen[starts] - starts << 8 | lengths))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)],
                                             names=["edge", "k1", "k2", "stretch"])


def _steps(documents: DataFrame) -> DataFrame:
    """(k1, k2, copies, stretch, edge, next): each edge of a document with the edge that follows and its distance.

    ``next`` is NULL where the text ends or goes on with an edge that was dropped.
    """
    start, begin = "shiftright({0}.stretch, 16)", "shiftright({0}.stretch, 16) + (shiftright({0}.stretch, 8) & 255)"
    after = "get(places, i + 1)"
    return documents.select("k1", "k2", "copies", F.expr(f"""inline(transform(places, (p, i) -> named_struct(
        'stretch', p.stretch, 'edge', p.edge,
        'next', if({start.format(after)} = {start.format('p')} + (p.stretch & 255),
                   named_struct('edge', {after}.edge, 'distance', {begin.format(after)} - ({begin.format('p')})), null))))"""))


def _joined_edges(steps: DataFrame) -> DataFrame:
    """(edge, joined) for every edge: whether it and the next one are part of the same path."""
    edges = durable(steps.groupBy("edge").agg(F.count("*").alias("n"), F.count("next").alias("followed"),
                                              F.min("next").alias("next"), F.max("next").alias("other")))
    onward = edges.where("followed = n and next = other").select("edge", "n", F.col("next.edge").alias("next"))
    # each occurrence of the edge leads to one of the next; equal numbers leave none that came another way
    joined = (join_facts(onward, edges.select(F.col("edge").alias("next"), F.col("n").alias("n_next")), "next")
              .where("n = n_next").select("edge", F.lit(True).alias("joined")))
    return edges.select("edge").join(joined, "edge", "left").na.fill(False)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of words to count: paths of at least a window's length, and the windows that lie in no path.

    ``place`` holds the first word's number and the number of words.
    """
    for batch in batches:
        for k1, k2, copies, text, places in zip(
                batch["k1"].to_numpy(), batch["k2"].to_numpy(), batch["copies"].to_numpy(), batch["text"],
                batch["places"], strict=True):
            words = text.as_py().split()
            marked = np.sort(places.values.to_numpy())
            last, stretches = marked & 1 == 0, marked >> 1
            first, lengths = stretches >> 16, stretches & 255
            edges = first + (stretches >> 8 & 255)
            opens = np.append(True, last[:-1])
            begins, ends = edges[opens], edges[last] + EDGE_WORDS
            path = np.repeat(np.cumsum(opens) - 1, lengths)
            starts = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            starts = starts[(starts < begins[path]) | (starts + WINDOW_WORDS > ends[path])]
            windows = run_hashes(word_hashes(words), WINDOW_WORDS)[starts].view(np.int64)
            long = ends - begins >= WINDOW_WORDS
            begins, ends = begins[long], ends[long]
            digests = np.frombuffer(b"".join(blake2b(b" ".join(words[a:b]), digest_size=8).digest()
                                             for a, b in zip(begins, ends, strict=True)), np.int64)
            found = np.concatenate([windows, digests])
            spans = np.concatenate([starts << 32 | WINDOW_WORDS, begins << 32 | ends - begins])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.full(len(found), k1)), pa.array(np.full(len(found), k2)),
                 pa.array(spans), pa.array(np.full(len(found), copies))],
                names=["passage", "k1", "k2", "place", "copies"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, places, copied in zip(batch["text"], batch["places"], batch["copied"], strict=True):
            words = (text.as_py() or b"").split()
            total.append(len(words))
            if copied.as_py() and len(words) >= WINDOW_WORDS:
                words = []
            elif places.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                spans = places.values.to_numpy()
                np.add.at(edges, spans >> 32, 1)
                np.add.at(edges, (spans >> 32) + (spans & 0xFFFFFFFF), -1)
                words = [w for w, cover in zip(words, np.cumsum(edges).tolist(), strict=False) if not cover]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "text"])


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its repeated passages: (id, n_words, n_removed, text).

    A word goes when it lies in a run of 35 words that also starts elsewhere, in another
    document or in its own. No occurrence is spared. The words left are joined by one space.
    NULL texts have no words; repeated rows are copies of each other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                       *row_key(id_col, text_col))
    # texts that occur whole more than once are repeated throughout; one row stands for all of them
    copied = durable(rows.groupBy("k2").agg(F.count("*").alias("copies"), F.min("k1").alias("first")).where("copies > 1"))
    edges = rows.mapInArrow(_edges, "edge long, k1 long, k2 long, stretch long")
    repeated = edges.groupBy("edge").agg(F.count("*").alias("n")).where("n > 1").select("edge")
    documents = (join_facts(edges, repeated, "edge").join(copied, "k2", "left")
                 .where("copies is null or k1 = first")
                 .groupBy("k1", "k2").agg(F.sort_array(F.collect_set(F.struct("stretch", "edge"))).alias("places"),
                                          F.coalesce(F.first("copies"), F.lit(1)).alias("copies")))
    steps = durable(_steps(documents))
    places = (join_facts(steps.drop("next"), _joined_edges(steps), "edge").groupBy("k1", "k2")
              .agg(F.collect_set(F.expr("stretch * 2 + int(joined)")).alias("places"), F.first("copies").alias("copies")))
    passages = durable(rows.select("k1", "k2", "text").join(places, ["k1", "k2"])
                       .mapInArrow(_passages, "passage long, k1 long, k2 long, place long, copies long"))
    discard(steps)
    again = passages.groupBy("passage").agg(F.sum("copies").alias("n")).where("n > 1").select("passage")
    covered = (join_facts(passages.where("copies = 1"), again, "passage").groupBy("k1", "k2")
               .agg(F.collect_set("place").alias("places")).withColumn("copied", F.lit(False)))
    whole = (join_facts(rows.select("k1", "k2"), copied.select("k2"), "k2").distinct()
             .select("k1", "k2", F.lit(None).cast("array<long>").alias("places"), F.lit(True).alias("copied")))
    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.join(covered.unionByName(whole), ["k1", "k2"], "left").select("id", "text", "places", "copied")
            .mapInArrow(_cut, f"id {id_type}, n_words long, n_removed long, text string"))
