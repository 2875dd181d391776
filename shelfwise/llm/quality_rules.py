"""Quality rules that clean a text line by line before they judge it.

Lines without an ending sentence, menus and legal boilerplate are cut first; a document
that loses more than half of its words that way is rejected, the others stay as cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import words

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_LOST_PERCENT = 50
#: A line ends a sentence when one of these marks stands last, or before closing quotes and brackets.
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*\s*$"
#: Marks doubled after word upon word: shouting, not sentences.
SHOUTING = r"(\S[!?]{2,}\s+){3}"
#: Menus and breadcrumbs: several short parts with separators between them.
NAVIGATION = r"(\S\s+[|»›>·•]+\s+[^|»›>·•]{1,40}){3}|[|»›>·•]\s*$"
#: Legal and technical phrases in English, German, French and Spanish that say nothing about the text around them.
#: Each has several words, or one that prose hardly uses, so that a recipe for cookies stays.
BOILERPLATE = r"(?i)\b(" + "|".join((
    "all rights reserved", "licensed under", "released under the", "terms of (use|service)", "privacy policy",
    "(uses?|accept|store|enable) (all |our )?cookies", "cookie (policy|settings)", "enable javascript", "subscribe to our", "click here",
    "alle rechte vorbehalten", "lizenziert unter", "datenschutzerkl[äÄ]rung", "nutzungsbedingungen", "(verwendet|verwenden) cookies",
    "tous droits r[éÉ]serv[éÉ]s", "sous licence", "politique de confidentialit[éÉ]", "conditions d['’]utilisation", "(utilise|utilisons) des cookies",
    "todos los derechos reservados", "bajo la licencia", "pol[íÍ]tica de privacidad", "condiciones de uso", "(utiliza|usa|utilizamos) cookies")) + ")"


def passes(line: Column) -> Column:
    """Whether a line is text worth keeping."""
    return line.rlike(SENTENCE_END) & ~line.rlike(SHOUTING) & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE)


def _words_in_repeated_windows(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in runs of three words that occur again in ``_words``."""
    runs = docs.withColumn("_runs", F.expr("""
        sort_array(transform(
          if(size(_words) < 3, array(), sequence(0, size(_words) - 3)),
          i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as run, i as at)))"""))
    again = runs.withColumn("_again", F.expr("""
        array_sort(transform(
          filter(_runs, (r, k) -> r.run = get(_runs, k - 1).run or r.run = get(_runs, k + 1).run), r -> r.at))"""))
    # a run covers three words, or those up to the next run
    return again.withColumn("n_repeat_words", F.expr("""
        aggregate(transform(_again, (at, k) -> least(3, coalesce(get(_again, k + 1) - at, 3))), 0L, (n, x) -> n + x)"""))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures and verdict of every document, and its cleaned text.

    (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, clean_text).
    NULL and empty texts have no words and fail. ``clean_text`` holds the lines that pass.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), text.alias("_text"), words(text).alias("_words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    clean = _words_in_repeated_windows(split).withColumn("_clean", F.filter("_lines", passes))
    measured = clean.select(
        "id", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.array_join("_clean", "\n").alias("clean_text"))
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")
    left = F.size(words(F.col("clean_text")))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (100 * left >= (100 - MOST_LOST_PERCENT) * F.col("n_words"))))
