"""From raw documents to packed training sequences: the stages of the corpus pipeline, in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the last return the
columns of ``documents``; the folder holds the labels that the toxicity model learns from.

Null texts count as empty: they aren't toxic, are copies of each other, and are left out of the mix
with all texts without words. Null and repeated ids stay apart as rows, further columns pass through
whatever their names, and an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.exact_dedup import exact_duplicates
from lendwise.llm.jobs import TOXIC, read_documents, read_labels, tokenizer_file
from lendwise.llm.labels import training_texts
from lendwise.llm.mixing import mix_sources
from lendwise.llm.packing import pack_documents
from lendwise.llm.simhash import simhash_duplicates
from lendwise.llm.tables import ROW, numbered_by_file, stored
from lendwise.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar, fitted on the labeled ones, doesn't reject."""
    model = fit_toxicity(training_texts(docs, read_labels(spark, folder), "toxic"))
    return docs.filter(toxicity_score(F.col("text"), model) < TOXIC)


def _without(docs: DataFrame, find_copies: Callable[[DataFrame], DataFrame], purpose: str) -> DataFrame:
    """``docs`` less the rows that ``find_copies`` doesn't keep; only row numbers leave the search."""
    rows = numbered_by_file(docs, purpose)
    dropped = find_copies(rows.select(ROW, "doc_id", "text")).filter("not kept").select(ROW)
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_duplicates, "exact-dedup")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts with close SimHash fingerprints."""
    return _without(docs, simhash_duplicates, "simhash")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources to target weights takes them."""
    return mix_sources(numbered_by_file(docs, "mix")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each stage's result is stored before the next."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, folder)
