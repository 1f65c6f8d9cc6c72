"""Jobs that run the incremental pipelines over a folder's raw loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.session import new_run_dir
from lendwise.sources.tables import LOANS_RAW, table_path
from lendwise.streaming.preprocess import read_processed_stream_output, start_preprocess_stream
from lendwise.streaming.snapshots import read_loan_table, start_snapshot_stream


def loan_snapshot_stream_job(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                             state: str | None = None) -> DataFrame:
    """Stream the raw snapshots into a loan table and return its current rows.

    ``state`` is the folder of the table and the stream's progress; a second call with it takes up
    only files that arrived since. Without it both start anew.
    """
    run = state or new_run_dir(spark, "loan_stream")
    query = start_snapshot_stream(spark, table_path(folder, LOANS_RAW), f"{run}/table", f"{run}/checkpoint",
                                  files_per_batch)
    query.awaitTermination()
    return read_loan_table(spark, f"{run}/table").select(
        "id", "loaded_at", "loan_status", "total_pymnt", "last_pymnt_d"
    )


def preprocess_restartable_job(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                             state: str | None = None) -> DataFrame:
    """Preprocess the raw loan files as a restartable stream and return the output; ``state`` as above."""
    run = state or new_run_dir(spark, "preprocess_stream")
    query = start_preprocess_stream(spark, table_path(folder, LOANS_RAW), f"{run}/processed",
                                    f"{run}/checkpoint", files_per_batch)
    query.awaitTermination()
    return read_processed_stream_output(spark, f"{run}/processed").select(
        "id", "target", "issue_date", "term", "int_rate"
    )
