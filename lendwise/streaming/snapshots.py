"""The current loan table kept up to date from a stream of loan snapshots.

Snapshots arrive as Parquet files in any order, including late re-deliveries
of older snapshots. Each micro-batch is reduced to its newest row per loan id
and upserted into the loan table as a new folder
``batch_id=<n>/attempt=<unique>``; the current row of a loan is the newest
``loaded_at`` over all folders, so a late older snapshot never replaces a newer
one and a repeated row changes nothing.

A write never replaces or deletes anything. A batch replayed after a failure
reads the same files (the streaming checkpoint fixes each batch's files) and
writes the same rows into a new attempt folder, where they are copies that the
newest-row read ignores; the checkpoint records which batches are done, so a
stop and restart loses nothing. The per-batch cost grows with the batch, not
with the table. :func:`compact_loan_table` folds the folders into one new
version when their number grows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators.snapshots import latest_per_key
from lendwise.sources.tables import stream_loans

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def _newest_first():
    return [F.col("loaded_at").desc()]


def upsert_batch(table_path: str):
    """A ``foreachBatch`` function that upserts one micro-batch by loan id."""

    def run(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, ["id"], _newest_first())
        folder = f"{table_path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}/{ATTEMPT_COLUMN}=a{uuid.uuid4().hex}"
        newest.write.mode("errorifexists").parquet(folder)

    return run


def start_snapshot_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream raw loan snapshot files from ``source`` into the loan table.

    ``checkpoint`` holds the stream's progress; starting again with the same
    checkpoint resumes after the last finished batch.
    """
    writer = stream_loans(spark, source, files_per_batch).writeStream.foreachBatch(upsert_batch(table_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_loan_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current loan table: per id, the newest snapshot over all batches."""
    rows = spark.read.option("mergeSchema", True).parquet(table_path).drop(BATCH_COLUMN, ATTEMPT_COLUMN)
    return latest_per_key(rows, ["id"], _newest_first())


def compact_loan_table(spark: SparkSession, table_path: str, out_path: str) -> DataFrame:
    """Write the current loan table as one new version at ``out_path``, in the
    folder layout of the stream, so later batches can be added to it."""
    folder = f"{out_path.rstrip('/')}/{BATCH_COLUMN}=0/{ATTEMPT_COLUMN}=a{uuid.uuid4().hex}"
    read_loan_table(spark, table_path).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(out_path).drop(BATCH_COLUMN, ATTEMPT_COLUMN)
