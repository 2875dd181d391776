"""Benchmark items hidden in a corpus, whole or slightly changed.

A window of a document that resembles an item shares at least one run of five words with
it, in about the same place. Such runs place windows of the item's size in the document: where they line
up, and as far to both sides as a window can lie off and still resemble the item. Items under five words
are looked up as they are.
Windows and items get SimHash fingerprints of 64 bits, cut into 24 blocks: two
fingerprints that differ in 23 bits or fewer agree in one block at least, so joining on
blocks finds all of them. Candidates are then compared exactly, each run of five words
weighing as much as it has letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import durable, join_facts, row_key, words

RUN_WORDS = 5
LEAST_SIMILARITY = 0.75
BITS, RADIUS = 64, 23


def _run_hashes(array: str) -> Column:
    """The hash of each run of five words; an array shorter than that is one run."""
    later = ", ".join(f"{array}[i + {k}]" for k in range(1, RUN_WORDS))
    return F.expr(f"""if(size({array}) < {RUN_WORDS}, array(xxhash64({array})),
        transform(sequence(0, size({array}) - {RUN_WORDS}), i -> xxhash64({array}[i], {later})))""")


def _runs(array: str) -> Column:
    """The distinct runs of five words as text."""
    return F.expr(f"""if(size({array}) < {RUN_WORDS}, array(array_join({array}, ' ')), array_distinct(
        transform(sequence(0, size({array}) - {RUN_WORDS}), i -> array_join(slice({array}, i + 1, {RUN_WORDS}), ' '))))""")


def _fingerprint(hashes: str) -> Column:
    """The SimHash of an array of hashes: each bit is what most of them have there."""
    return F.expr(f"""aggregate(sequence(0, {BITS - 1}), 0L, (print, b) -> print | if(
        2 * aggregate({hashes}, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size({hashes}), shiftleft(1L, b), 0L))""")


def _blocks(fingerprint: str) -> Column:
    """The bits of each block, with the block's number."""
    count = RADIUS + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    bits = F.col(fingerprint)
    return F.array(*[F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << high - low) - 1)) * count + i
                     for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and item it holds: (id, k1, k2, item_id, first_word, similarity).

    ``first_word`` is where the most similar window starts; one that lines up with a run of the item goes
    first. ``k1`` and ``k2`` name the document's row (see :func:`frames.row_key`). Upper and lower case are the same. Items and documents without words match nothing;
    items under five words match where exactly their words stand in a row.
    """
    items = (benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
             .select("item_id", F.xxhash64("item_id", "text").alias("item"), words(F.lower("text")).alias("_item"))
             .where(F.size("_item") > 0)
             .withColumn("_hashes", _run_hashes("_item")).withColumn("_print", _fingerprint("_hashes")))
    items = durable(items.select("item_id", "item", F.size("_item").alias("length"), _runs("_item").alias("item_runs"),
                                 "_hashes", "_print"))
    places = durable(items.select("item", "length", F.posexplode("_hashes").alias("item_at", "run")))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *row_key(id_col, text_col))
    split = texts.select("k1", "k2", words(F.lower("text")).alias("_words")).where(F.size("_words") > 0)
    runs = split.select("k1", "k2", F.size("_words").alias("n"), F.posexplode(_run_hashes("_words")).alias("at", "run"))
    for length in [r.length for r in items.where(F.col("length") < RUN_WORDS).select("length").distinct().collect()]:
        short = F.expr(f"transform(sequence(0, size(_words) - {length}), i -> xxhash64(slice(_words, i + 1, {length})))")
        runs = runs.unionByName(split.where(F.size("_words") >= length).select(
            "k1", "k2", F.size("_words").alias("n"), F.posexplode(short).alias("at", "run")))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("n") - F.col("length")))
    # all places of a short item are alike, so the first will do
    starts = F.when(F.col("length") < RUN_WORDS, F.array(F.min(start))).otherwise(F.collect_set(start)).alias("starts")
    windows = (runs.join(places, "run").groupBy("k1", "k2", "item", "length").agg(starts)
               .groupBy("k1", "k2").agg(F.collect_list(F.struct("item", "length", "starts")).alias("windows")))

    # a window d words off lacks d runs of the item and has d others: with more than one in seven off, and words of
    # about the same length, less than three quarters are shared
    off = f"greatest(0, ceil((w.length - {RUN_WORDS - 1}) / 7))"
    around = F.expr(f"""array_distinct(flatten(transform(w.starts, s -> sequence(cast(greatest(0, s - {off}) as int),
        cast(greatest(0, least(s + {off}, size(_words) - w.length)) as int)))))""")
    held = (texts.join(windows, ["k1", "k2"]).select("id", "k1", "k2", words(F.lower("text")).alias("_words"), "windows")
            .select("id", "k1", "k2", "_words", F.explode("windows").alias("w"))
            .select("id", "k1", "k2", "_words", "w", F.explode(around).alias("start"))
            .select("id", "k1", "k2", "w.item", "start", F.array_contains("w.starts", F.col("start")).alias("aligned"),
                    F.expr("slice(_words, start + 1, w.length)").alias("_window"))
            .withColumn("_hashes", _run_hashes("_window")).withColumn("print", _fingerprint("_hashes")))
    held = durable(held.select("id", "k1", "k2", "item", "start", "aligned", "_window", "print"))
    index = items.select("item", F.col("_print").alias("item_print"), F.explode(_blocks("_print")).alias("block"))
    near = (held.select("k1", "k2", "item", "start", "print", F.explode(_blocks("print")).alias("block"))
            .join(index, ["item", "block"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("k1", "k2", "item", "start").distinct())
    letters = "length(array_join({}, ''))"
    both = join_facts(held.join(near, ["k1", "k2", "item", "start"], "left_semi").withColumn("window_runs", _runs("_window")),
                      items.select("item", "item_id", "item_runs"), "item")
    similar = both.withColumn("similarity", F.expr(
        f"{letters.format('array_intersect(window_runs, item_runs)')} / {letters.format('array_union(window_runs, item_runs)')}"))
    best = F.max(F.struct("aligned", "similarity", (-F.col("start")).alias("back"))).alias("best")
    return (similar.where(F.col("similarity") >= LEAST_SIMILARITY)
            .groupBy("id", "k1", "k2", "item_id").agg(best)
            .select("id", "k1", "k2", "item_id", (-F.col("best.back")).alias("first_word"), F.col("best.similarity").alias("similarity")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark, id_col, text_col).select(F.col("k1").alias("_k1"), F.col("k2").alias("_k2"))
    k1, k2 = row_key(id_col, text_col)
    keyed = docs.withColumns({"_k1": k1, "_k2": k2})
    return keyed.join(leaks.distinct(), ["_k1", "_k2"], "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
