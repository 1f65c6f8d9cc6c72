"""Corpus jobs of ``(spark, folder)`` over ``<folder>/documents.parquet`` and its neighbors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.bpe import decoded_text, encode_documents
from lendwise.llm.chunk_dedup import chunk_duplicates
from lendwise.llm.exact_dedup import exact_duplicates, normalized
from lendwise.llm.labels import held_out, training_labels, training_texts
from lendwise.llm.line_dedup import line_duplicates
from lendwise.llm.mixing import fair_queue, word_count
from lendwise.llm.packing import pack_documents
from lendwise.llm.quality import fit_quality, quality_score, quality_statistics
from lendwise.llm.simhash import fingerprint, fingerprint_groups
from lendwise.llm.substring_dedup import substring_duplicates
from lendwise.llm.tables import ROW, numbered, numbered_by_file, stored
from lendwise.llm.toxicity import fit_toxicity, toxicity_score
from lendwise.llm.vector_dedup import vector_duplicates

GOOD, TOXIC = 0.3, 0.5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names; by default the byte-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes from each document, with its source's size and target."""
    rows = numbered(read_documents(spark, folder).select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("shuffle")), "mix-rows")
    return fair_queue(rows).select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts, and its text's SHA-256."""
    docs = numbered_by_file(read_documents(spark, folder), "exact-dedup").select(
        ROW, "doc_id", "text", F.sha2(normalized(F.col("text")).cast("binary"), 256).alias("text_sha256"))
    return exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    rows = numbered(read_documents(spark, folder).select("doc_id", fingerprint(F.col("text")).alias("fp")), "simhash")
    return fingerprint_groups(rows).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document under the discriminant fitted on the labeled training folds.

    Texts are read once for their statistics; the fit and the scores take those.
    """
    rows = stored(read_documents(spark, folder).select("doc_id", quality_statistics(F.col("text")).alias("statistics")), "quality")
    model = fit_quality(rows.join(training_labels(read_labels(spark, folder), "quality"), "doc_id").select("statistics", "label"))
    scored = rows.select("doc_id", held_out().alias("held_out"), quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document under the grammar fitted on the labeled training folds."""
    docs = read_documents(spark, folder)
    model = fit_toxicity(training_texts(docs, read_labels(spark, folder), "toxic"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def chunk_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, by content-defined chunks."""
    return chunk_duplicates(read_documents(spark, folder))


def pack_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of a tokenized document with its place in the packed training sequences."""
    return pack_documents(read_documents(spark, folder), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label: their number and smallest id."""
    return vector_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document left without the 50-byte strings that earlier documents hold."""
    return substring_duplicates(read_documents(spark, folder)).drop("text")


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return line_duplicates(read_documents(spark, folder))


def tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids in the vocabulary for many languages, and of their decoded text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_documents(spark, folder), ranks)
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded_text(F.col("tokens"), ranks).cast("binary"), 256).alias("decoded_sha256"))
