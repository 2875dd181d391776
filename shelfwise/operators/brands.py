"""Which catalog brands a product name cites.

A name cites brand B when B occurs in it literally, case ignored, with no
letter, digit or underscore directly before or after the occurrence.

Checking every name against every brand is a products x brands nested loop.
Instead each brand gets an *anchor*, its first run of word characters in lower
case, and each name is split into its lower-cased word runs. Any occurrence of
B in a name puts B's anchor among the name's word runs, so an equi-join on the
anchor yields every candidate pair, and the regex only confirms candidates.
Brands made of symbols alone anchor on their first character, joined with the
symbols a name contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{Nd}_]"
NOT_WORD_CHAR = r"[^\p{L}\p{Nd}_]"


def brand_pattern(brand: F.Column) -> F.Column:
    """Case-insensitive regex matching the brand literally as a whole word."""
    escaped = F.regexp_replace(brand, r"([^\p{L}\p{Nd}])", r"\\$1")
    return F.concat(F.lit("(?iu)(?<!" + WORD_CHAR + ")"), escaped,
                    F.lit("(?!" + WORD_CHAR + ")"))


def brand_citations(products: DataFrame, id_col: str = "product_id",
                    name_col: str = "product_name", brand_col: str = "brand") -> DataFrame:
    """(product_id, cited_brand) for every other catalog brand a name cites.

    Brands are the distinct non-null brands of ``products``; the product's own
    brand (compared case-sensitively) is never cited, and a product with a
    NULL name or brand cites nothing.
    """
    brands = (products.where(F.col(brand_col).isNotNull())
              .select(F.col(brand_col).alias("cited_brand")).distinct()
              .withColumn("word_anchor",
                          F.lower(F.regexp_extract("cited_brand", "(" + WORD_CHAR + "+)", 1))))
    named = (products.where(F.col(name_col).isNotNull() & F.col(brand_col).isNotNull())
             .select(F.col(id_col).alias("product_id"), F.col(name_col).alias("product_name"),
                     F.col(brand_col).alias("brand")))

    name_words = named.select(
        "product_id", "product_name", "brand",
        F.explode(F.array_distinct(F.split(F.lower("product_name"), NOT_WORD_CHAR + "+")))
        .alias("anchor"))
    by_word = name_words.where(F.col("anchor") != "").join(
        brands.where(F.col("word_anchor") != "")
        .select("cited_brand", F.col("word_anchor").alias("anchor")), "anchor")

    name_symbols = named.select(
        "product_id", "product_name", "brand",
        F.explode(F.array_distinct(F.split(
            F.regexp_replace("product_name", WORD_CHAR, ""), ""))).alias("anchor"))
    by_symbol = name_symbols.where(F.col("anchor") != "").join(
        brands.where(F.col("word_anchor") == "")
        .select("cited_brand", F.substring("cited_brand", 1, 1).alias("anchor")), "anchor")

    candidates = by_word.unionByName(by_symbol)
    return (candidates
            .where(F.col("cited_brand") != F.col("brand"))
            .where(F.regexp(F.col("product_name"), brand_pattern(F.col("cited_brand"))))
            .select("product_id", "cited_brand")
            .distinct())


def flag_brand_mismatch(products: DataFrame, flag_col: str = "brand_mismatch",
                        id_col: str = "product_id") -> DataFrame:
    """Adds a non-null flag: the name cites another catalog brand."""
    cited = (brand_citations(products, id_col=id_col).select(F.col("product_id").alias(id_col))
             .distinct().withColumn(flag_col, F.lit(True)))
    return (products.join(cited, id_col, "left")
            .withColumn(flag_col, F.coalesce(F.col(flag_col), F.lit(False))))
