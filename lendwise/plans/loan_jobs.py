"""Jobs over the raw loan table: cleaning steps, validation and preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators import cleaning
from lendwise.operators.snapshots import latest_loan_snapshot, upsert_latest
from lendwise.session import new_run_dir, stored_table
from lendwise.sources.tables import read_loans, read_loans_csv, read_processed, typed_undeclared, write_processed

ROW_KEY = ["id", "loaded_at"]


def _per_snapshot(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project first, then collapse repeated deliveries: copies share (id,
    loaded_at) and give equal outputs, so only the narrow projection shuffles."""
    return df.select(*ROW_KEY, *columns).distinct()


def label_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    """Finished loans labeled 1 (charged off) or 0 (fully paid)."""
    return _per_snapshot(cleaning.label_outcome(read_loans(spark, folder)), ["target"])


def parse_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Issue, first-credit and last-payment months parsed to dates."""
    df = cleaning.parse_months(read_loans(spark, folder))
    return _per_snapshot(df, ["issue_date", "earliest_cr_date", "last_pymnt_date"])


def parse_units_job(spark: SparkSession, folder: str) -> DataFrame:
    """Term, interest rate and revolving utilization as numbers."""
    return _per_snapshot(cleaning.parse_units(read_loans(spark, folder)), ["term", "int_rate", "revol_util"])


def parse_emp_length_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employment length in whole years."""
    return _per_snapshot(cleaning.add_emp_length(read_loans(spark, folder)), ["emp_length_int"])


def effective_income_job(spark: SparkSession, folder: str) -> DataFrame:
    """Joint income and debt-to-income where present, else individual values."""
    df = cleaning.effective_income(read_loans(spark, folder))
    return _per_snapshot(df, ["effective_annual_inc", "effective_dti"])


def credit_history_years_job(spark: SparkSession, folder: str) -> DataFrame:
    """Years from the first credit line to the issue month."""
    df = cleaning.credit_history_years(cleaning.parse_months(read_loans(spark, folder)))
    return _per_snapshot(df, ["credit_hist_years"])


def affordability_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    """Installment and loan amount against individual income."""
    df = cleaning.affordability_ratios(read_loans(spark, folder))
    return _per_snapshot(df, ["installment_ratio", "lti_ratio"])


def risk_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Joint-application, tax-lien and public-record flags."""
    df = cleaning.risk_flags(read_loans(spark, folder))
    return _per_snapshot(df, ["is_joint_app", "has_tax_liens", "has_pub_rec"])


def impute_never_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months-since columns filled with 9999 where the event never happened, with flags."""
    loans = read_loans(spark, folder)
    cols = cleaning.never_columns(loans.columns)
    df = cleaning.impute_never(loans)
    out = []
    for c in cols:
        out.extend([c, f"is_never_{c}"])
    return _per_snapshot(df, out)


def drop_leakage_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows with leaking, textual, redundant and sparse columns removed."""
    return cleaning.drop_leakage(read_loans(spark, folder))


def latest_loan_snapshot_job(spark: SparkSession, folder: str, loan_table: str | None = None) -> DataFrame:
    """One current row per loan id, written as a new version of the loan table (all columns) and
    read back; returns the key, status and return-relevant columns.

    ``loan_table`` names the version to update: a newer snapshot replaces its row, an older one doesn't.
    """
    current = latest_loan_snapshot(read_loans(spark, folder))
    if loan_table is not None:
        current = upsert_latest(spark.read.parquet(loan_table), current)
    path = new_run_dir(spark, "loan_table")
    current.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


SNAPSHOT_COLUMNS = ["id", "loaded_at", "loan_status", "issue_d", "last_pymnt_d", "total_pymnt", "funded_amnt",
                    "installment"]


def validate_loans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose key fields fail to parse, with the first failing reason.

    The failing rows (all columns) are written to a quarantine table and the clean
    ones are preprocessed into a processed table beside it; the returned frame
    lists one row per failing (id, loaded_at).
    """
    clean, bad = cleaning.split_valid(read_loans(spark, folder))
    write_processed(processed_columns(cleaning.preprocess(clean)), new_run_dir(spark, "processed"))
    path = new_run_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("id", "loaded_at", "reason").distinct()


PREPROCESS_COLUMNS = [
    "id", "member_id", "loan_status", "target", "issue_date", "term", "int_rate", "installment", "grade",
    "sub_grade", "funded_amnt", "funded_amnt_inv", "total_pymnt", "total_rec_prncp", "total_rec_int",
    "recoveries", "collection_recovery_fee", "last_pymnt_d", "loan_amnt", "revol_util", "emp_length_int",
    "effective_annual_inc", "effective_dti", "credit_hist_years", "installment_ratio", "lti_ratio",
    "is_joint_app", "has_tax_liens", "has_pub_rec", "home_ownership", "purpose", "verification_status",
    "initial_list_status",
]


def processed_columns(processed: DataFrame) -> DataFrame:
    """The columns of the processed table: the named ones and every other number, no other text or dates."""
    return processed.select(*[
        f.name for f in processed.schema.fields if f.name in PREPROCESS_COLUMNS or isinstance(f.dataType, T.NumericType)
    ])


def preprocess_loans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loans to the cleaned, labeled table, written as ZSTD Parquet and read back."""
    processed = processed_columns(cleaning.preprocess(read_loans(spark, folder)))
    path = new_run_dir(spark, "processed")
    write_processed(processed, path)
    return read_processed(spark, path)


def import_loans(spark: SparkSession, path: str, processed_path: str | None = None) -> DataFrame:
    """A raw CSV delivery of loans, finished or not, as the processed loan table: one row per record.

    Undeclared number columns are kept, and those of months since an event are treated like the declared
    ones. Finished loans are written as the training table and the others, whose ``target`` is null, as the table to
    score, both as ZSTD Parquet under ``processed_path`` (by default a new folder). Returns both.
    """
    loans = typed_undeclared(read_loans_csv(spark, path, multi_line=True))
    status = F.col("loan_status")
    target = F.when(status == cleaning.BAD_STATUS, 1).when(status == cleaning.GOOD_STATUS, 0).cast("byte")
    processed = processed_columns(cleaning.preprocess(loans, is_train=False).withColumn("target", target))
    out = processed_path or new_run_dir(spark, "imported")
    # The texts are parsed once, into a compact table that both parts are cut from.
    parsed = stored_table(processed, "imported_rows")
    write_processed(parsed.filter("target is not null"), f"{out}/training")
    write_processed(parsed.filter("target is null"), f"{out}/scoring")
    return read_processed(spark, f"{out}/training").unionByName(read_processed(spark, f"{out}/scoring"))
