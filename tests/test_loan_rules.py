"""Hand-worked cases of the loan jobs' rules, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendwise.operators.portfolio import buy_all_benchmark, return_profile
from lendwise.operators.snapshots import latest_loan_snapshot
from lendwise.plans import loan_jobs, stream_jobs
from lendwise.sources.tables import read_loans


@pytest.fixture(scope="module")
def wider(spark, sf0001, tmp_path_factory):
    """The smallest loan table with two more numeric columns, one of them a months-since column."""
    folder = str(tmp_path_factory.mktemp("wider"))
    loans = spark.read.parquet(f"{sf0001}/loans_raw.parquet")
    loans.withColumn("mths_since_rcnt_il", F.when(F.col("id") % 2 == 0, 7.0)).withColumn("open_il_12m", F.lit(3)).write.parquet(
        f"{folder}/loans_raw.parquet")
    return folder


def test_unknown_columns_reach_every_loan_job(spark, wider):
    filled = loan_jobs.impute_never_job(spark, wider)
    odd = filled.filter("id % 2 = 1").select("mths_since_rcnt_il", "is_never_mths_since_rcnt_il").distinct().collect()
    assert [tuple(r) for r in odd] == [(9999.0, 1)]
    assert {"mths_since_rcnt_il", "open_il_12m", "loaded_at"} <= set(loan_jobs.drop_leakage_job(spark, wider).columns)
    processed = loan_jobs.preprocess_loans_job(spark, wider)
    assert "open_il_12m" in processed.columns
    assert not {"issue_d", "emp_length", "earliest_cr_line", "loaded_at"} & set(processed.columns)


def test_a_stream_resumes_from_its_state(spark, wider, tmp_path):
    first = stream_jobs.loan_snapshot_stream_job(spark, wider, state=str(tmp_path / "state")).count()
    again = stream_jobs.loan_snapshot_stream_job(spark, wider, state=str(tmp_path / "state")).count()
    assert first == again == read_loans(spark, wider).select("id").distinct().count()


def test_buy_all_is_null_below_ten_loans(spark):
    rows = [(i, 0.05 + i / 100, 0.02) for i in range(10)]
    schema = "id long, actual_irr double, risk_free_rate double"
    assert set(buy_all_benchmark(spark.createDataFrame(rows[:9], schema)).first()) == {None}
    assert buy_all_benchmark(spark.createDataFrame(rows, schema)).first()["n_loans"] == 10


def test_conflicting_older_snapshots_fail(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    schema = "id long, loaded_at timestamp, total_pymnt double"
    rows = [(1, old, 5.0), (1, old, 6.0), (1, new, 7.0)]
    with pytest.raises(Exception, match="conflicting snapshots"):
        latest_loan_snapshot(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in latest_loan_snapshot(spark.createDataFrame(rows[1:] * 2, schema)).collect()] == [rows[2]]


def test_an_older_delivery_does_not_replace_the_loan_table(spark, sf0001, tmp_path):
    newer = str(tmp_path / "table")
    read_loans(spark, sf0001).dropDuplicates(["id"]).withColumn("loaded_at", F.lit(dt.datetime(2030, 1, 1))).write.parquet(newer)
    times = loan_jobs.latest_loan_snapshot_job(spark, sf0001, newer).select(F.year("loaded_at")).distinct().collect()
    assert [r[0] for r in times] == [2030]


def test_profile_with_many_nulls_and_equal_values(spark):
    values = [None] * 500 + [0.1] * 300 + [i / 1000 for i in range(200)]
    rows = spark.createDataFrame([("A", v) for v in values], "grade string, actual_irr double")
    got = return_profile(rows.repartition(7), group_cols=["grade"]).first()
    finite = sorted(v for v in values if v is not None)

    def percentile(q):
        at = (len(finite) - 1) * q
        low = int(at)
        return finite[low] + (finite[min(low + 1, len(finite) - 1)] - finite[low]) * (at - low)

    assert got["n"] == 500
    for name, q in (("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p99", 0.99)):
        assert got[name] == pytest.approx(percentile(q))
