"""Preprocessing of raw loan files as they arrive, restartable without loss.

Cleaning is a row-wise transformation, so it runs unchanged on each
micro-batch and the result is appended to the processed Parquet table with
Spark's file sink. The sink records every finished batch in its metadata log
next to the data and the stream records its input progress in the
checkpoint, so after a stop the stream resumes with the next batch; a batch
that was interrupted is written again and only its committed files are ever
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators import cleaning
from lendwise.sources.tables import stream_loans


def start_preprocess_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream raw loan files from ``source`` through preprocessing into ``out_path``."""
    cleaned = cleaning.preprocess(stream_loans(spark, source, files_per_batch))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def read_processed_stream_output(spark: SparkSession, out_path: str) -> DataFrame:
    """The processed table written by the stream (committed files only)."""
    return spark.read.parquet(out_path)
