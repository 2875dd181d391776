"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, use: Column, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(label, text) of at most ``rows`` labelled documents, chosen by a hash of their id.

    ``use`` says which rows of ``labels`` may teach. Labels that are NULL, or that name no
    document, teach nothing. The chosen labels, at most 12 bytes each, are broadcast, so
    the texts of the corpus don't move.
    """
    chosen = (labels.where(use & F.col(target).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(target).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("label", "text")
