"""Physical plans: JVM-only expressions, map-side reduction, broadcasts that are bounded."""

from lendwise.operators import rates
from lendwise.plans import portfolio_jobs, return_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_irr_runs_without_python(spark, sf001):
    plan = plan_text(return_jobs.realized_irr_job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "aggregate(" in plan


def test_latest_snapshot_is_reduced_before_the_shuffle(spark, sf001):
    plan = plan_text(return_jobs.asof_risk_free_rate_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_snapshot_merge_aggregates_before_the_shuffle(spark, sf001):
    from lendwise.operators.snapshots import latest_loan_snapshot
    from lendwise.sources.tables import read_loans

    plan = plan_text(latest_loan_snapshot(read_loans(spark, sf001)))
    assert "partial_min" in plan and plan.count("WindowGroupLimit") >= 2


def test_snapshot_merge_moves_each_loan_once(spark, sf001):
    from lendwise.operators.snapshots import latest_loan_snapshot
    from lendwise.sources.tables import read_loans

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(latest_loan_snapshot(read_loans(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_rate_grid_is_broadcast_and_scan_is_pruned(spark, sf001):
    plan = plan_text(return_jobs.asof_risk_free_rate_job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "loans_raw" in line)
    assert "emp_title" not in scan and "desc" not in scan


def test_ranks_do_not_gather_rows_in_one_partition(spark, sf001):
    plan = plan_text(portfolio_jobs.approval_sweep_job(spark, sf001))
    assert "SinglePartition" not in plan


def test_rate_lookup_ignores_other_series(spark):
    quotes = [(name, day, rate) for name in ("GS3", "GS5") for day, rate in (("2015-01-01", 1.0), ("2015-01-11", 2.0))]
    others = [(f"X{i}", "1900-01-01", 9.0) for i in range(50)] + [(f"X{i}", "2020-01-01", 9.0) for i in range(50)]
    loans = spark.createDataFrame([(1, "2015-01-06", 36), (2, "2016-01-01", 60), (3, "2014-01-01", 36), (4, None, 36)],
                                  "id long, day string, term int").selectExpr("id", "cast(day as date) issue_date", "term")
    series = spark.createDataFrame(quotes + others, "series string, day string, rate double").selectExpr(
        "series", "cast(day as date) observation_date", "rate")
    df = rates.asof_risk_free_rate(loans, series)
    assert {r["id"]: round(r["risk_free_rate"], 9) for r in df.collect()} == {1: 0.015, 2: 0.02, 3: 0.02, 4: 0.02}
    assert plan_text(df).count("BroadcastHashJoin") >= 2
