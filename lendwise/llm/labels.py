"""Labeled training documents for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.tables import stored

FOLDS = 5
#: Labeled documents that a classifier of whole texts learns from, at most.
MOST_TEXTS = 100_000
SEED = 11


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no classifier learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, label)`` of every label of 0 or 1 outside the held-out fold."""
    return labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).filter(
        F.col("label").isin(0, 1) & ~held_out(id_col)).distinct()


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int = MOST_TEXTS,
                   text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(text, label)`` of labeled documents outside the held-out fold, stored.

    With more than ``most`` labels, a hash of the id picks about that many. Their ids then always fit a
    broadcast, so no text is shuffled, and later passes read the stored texts.
    """
    marks = training_labels(labels, label_col, id_col)
    share = most / max(marks.count(), 1)
    if share < 1:
        marks = marks.filter(F.xxhash64(id_col, F.lit(SEED)) < int((2 * share - 1) * 2**63))
    texts = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(marks), id_col).select("text", "label"), "training-texts")
