"""Table access by name and declared schemas for raw inputs.

Library code never names a data folder: callers pass the folder that holds
``<name>.parquet`` tables, or explicit file paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOANS_RAW = "loans_raw"
RATE_OBSERVATIONS = "rate_observations"
IRR_CACHE = "irr_cache"
RISK_SCORES = "risk_scores"
EVAL_RUNS = "eval_runs"

# Declared types of the raw loan columns this package reads by name. Columns
# not listed keep whatever type their source gives them.
LOAN_STRING_COLUMNS = [
    "term", "int_rate", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership",
    "verification_status", "issue_d", "loan_status", "pymnt_plan", "url", "desc", "purpose",
    "title", "zip_code", "addr_state", "earliest_cr_line", "revol_util", "initial_list_status",
    "last_pymnt_d", "application_type", "hardship_flag", "debt_settlement_flag",
]
LOAN_LONG_COLUMNS = ["id", "member_id"]
LOAN_DOUBLE_COLUMNS = [
    "loan_amnt", "funded_amnt", "funded_amnt_inv", "installment", "annual_inc", "dti",
    "fico_range_low", "fico_range_high", "inq_last_6mths", "mths_since_last_delinq",
    "mths_since_last_record", "mths_since_recent_inq", "mths_since_last_major_derog", "open_acc",
    "pub_rec", "revol_bal", "total_acc", "out_prncp", "total_pymnt", "total_rec_prncp",
    "total_rec_int", "total_rec_late_fee", "recoveries", "collection_recovery_fee",
    "last_pymnt_amnt", "last_fico_range_high", "last_fico_range_low", "policy_code",
    "annual_inc_joint", "dti_joint", "tax_liens",
]
LOAN_TIMESTAMP_COLUMNS = ["loaded_at"]


def loans_raw_schema() -> T.StructType:
    """Declared schema of the raw loan table, in its delivered column order."""
    order = [
        "id", "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term", "int_rate",
        "installment", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership",
        "annual_inc", "verification_status", "issue_d", "loan_status", "pymnt_plan", "url", "desc",
        "purpose", "title", "zip_code", "addr_state", "dti", "earliest_cr_line", "fico_range_low",
        "fico_range_high", "inq_last_6mths", "mths_since_last_delinq", "mths_since_last_record",
        "mths_since_recent_inq", "mths_since_last_major_derog", "open_acc", "pub_rec", "revol_bal",
        "revol_util", "total_acc", "initial_list_status", "out_prncp", "total_pymnt",
        "total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries",
        "collection_recovery_fee", "last_pymnt_d", "last_pymnt_amnt", "last_fico_range_high",
        "last_fico_range_low", "policy_code", "application_type", "annual_inc_joint", "dti_joint",
        "tax_liens", "hardship_flag", "debt_settlement_flag", "loaded_at",
    ]
    return T.StructType([T.StructField(c, _declared_type(c), True) for c in order])


def _declared_type(name: str) -> T.DataType:
    if name in LOAN_LONG_COLUMNS:
        return T.LongType()
    if name in LOAN_DOUBLE_COLUMNS:
        return T.DoubleType()
    if name in LOAN_TIMESTAMP_COLUMNS:
        return T.TimestampType()
    return T.StringType()


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def loans_schema_of(spark: SparkSession, path: str) -> T.StructType:
    """The columns that the loan files at ``path`` hold, known ones with their declared type."""
    return T.StructType([
        T.StructField(f.name, _declared_type(f.name) if f.name in _ALL_DECLARED else f.dataType, True)
        for f in spark.read.parquet(path).schema.fields
    ])


def read_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loans with every column of the file; known columns have their declared type."""
    path = table_path(folder, LOANS_RAW)
    return spark.read.schema(loans_schema_of(spark, path)).parquet(path)


def apply_declared_types(df: DataFrame) -> DataFrame:
    """Cast known loan columns to their declared types; text that does not
    parse becomes null. Other columns pass through."""
    exprs = []
    for field in df.schema.fields:
        name = field.name
        target = _declared_type(name) if name in _ALL_DECLARED else None
        if target is None or field.dataType == target:
            exprs.append(F.col(name))
        else:
            exprs.append(F.col(name).try_cast(target).alias(name))
    return df.select(*exprs)


_ALL_DECLARED = set(LOAN_STRING_COLUMNS + LOAN_LONG_COLUMNS + LOAN_DOUBLE_COLUMNS + LOAN_TIMESTAMP_COLUMNS)


def read_loans_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Lenient CSV scan of raw loans.

    Every cell is read as text, and empty ones are null whether quoted or not. ``multi_line`` allows quoted
    line breaks, but then each file is one task. Known columns are then cast by name with ``try_cast``, so a
    cell that does not parse becomes null instead of failing the job. Unknown columns stay text.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    return apply_declared_types(raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns]))


#: Share of an undeclared column's filled cells that must be numbers for the column to be one.
NUMERIC_SHARE = 0.5


def typed_undeclared(df: DataFrame) -> DataFrame:
    """Undeclared text columns that hold numbers as double, the others dropped.

    One aggregate over all of them decides. A cell of a number column that doesn't parse becomes null,
    and a column without any filled cell is dropped.
    """
    unknown = [c for c in df.columns if c not in _ALL_DECLARED]
    if not unknown:
        return df
    shares = df.agg(*[F.try_divide(F.count(F.col(c).try_cast("double")), F.count(c)).alias(c) for c in unknown]).first()
    numeric = [c for c in unknown if (shares[c] or 0) >= NUMERIC_SHARE]
    return df.drop(*set(unknown).difference(numeric)).withColumns({c: F.col(c).try_cast("double") for c in numeric})


def write_processed(df: DataFrame, path: str) -> None:
    """Write a cleaned table as ZSTD Parquet; an existing path is an error."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned table back; a missing path raises ``FileNotFoundError``."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"processed loan table not found: {path}")
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory())


def stream_loans(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw loan files as a stream with the columns that the files at ``path`` hold now.

    ``path`` is a folder of Parquet files, or one Parquet file; a single file
    is streamed from its folder with a file-name filter, because the file
    source watches folders.
    """
    reader = spark.readStream.schema(loans_schema_of(spark, path))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")
