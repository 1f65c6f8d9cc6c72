"""Streams, stores, guards and report folders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendwise.operators import cleaning, rates
from lendwise.operators.snapshots import latest_loan_snapshot
from lendwise.plans import portfolio_jobs, return_jobs
from lendwise.sources.tables import loans_raw_schema, read_loans, read_processed, write_processed
from lendwise.streaming.preprocess import start_preprocess_stream
from lendwise.streaming.snapshots import compact_loan_table, read_loan_table, start_snapshot_stream, upsert_batch


def snapshot_files(spark, sf001, folder, parts):
    """Write the first rows of the loan table as several files, newest snapshots
    first, so later files carry late, older deliveries."""
    loans = read_loans(spark, sf001).orderBy(F.col("loaded_at").desc(), "id").limit(600).cache()
    chunks = loans.randomSplit([1.0] * parts, seed=11)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")
    return loans


def stream_source(spark, folder, parts, upto):
    src = f"{folder}/source"
    for i in range(upto):
        files = spark.read.schema(loans_raw_schema()).parquet(f"{folder}/part{i}")
        files.coalesce(1).write.mode("append").parquet(src)
    return src


def test_snapshot_stream_survives_restart(spark, sf001, tmp_path):
    folder = str(tmp_path)
    loans = snapshot_files(spark, sf001, folder, 3)
    # A repeated delivery of the newest rows arrives again at the end.
    loans.limit(50).coalesce(1).write.parquet(f"{folder}/part3")
    src = stream_source(spark, folder, 4, 2)
    table, ck = f"{folder}/table", f"{folder}/ck"
    start_snapshot_stream(spark, src, table, ck, files_per_batch=1).awaitTermination()
    for i in (2, 3):
        spark.read.schema(loans_raw_schema()).parquet(f"{folder}/part{i}").coalesce(1).write.mode(
            "append").parquet(src)
    start_snapshot_stream(spark, src, table, ck, files_per_batch=1).awaitTermination()
    got = read_loan_table(spark, table).select("id", "loaded_at", "total_pymnt").collect()
    want = latest_loan_snapshot(loans).select("id", "loaded_at", "total_pymnt").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_preprocess_stream_survives_restart(spark, sf001, tmp_path):
    folder = str(tmp_path)
    loans = snapshot_files(spark, sf001, folder, 3)
    src = stream_source(spark, folder, 3, 1)
    out, ck = f"{folder}/out", f"{folder}/ck"
    start_preprocess_stream(spark, src, out, ck, files_per_batch=1).awaitTermination()
    for i in (1, 2):
        spark.read.schema(loans_raw_schema()).parquet(f"{folder}/part{i}").coalesce(1).write.mode(
            "append").parquet(src)
    start_preprocess_stream(spark, src, out, ck, files_per_batch=1).awaitTermination()
    cols = ["id", "loaded_at", "target", "issue_date", "term", "int_rate"]
    got = spark.read.parquet(out).select(*cols).collect()
    want = cleaning.preprocess(loans).select(*cols).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_conflicting_yields_fail(spark):
    # Made-up yield rows: one date delivered twice with different values.
    obs = spark.createDataFrame(
        [("GS3", dt.date(2015, 1, 1), " 1.5", "a.csv"), ("GS3", dt.date(2015, 1, 1), "1.6", "b.csv"),
         ("GS3", dt.date(2015, 2, 1), ".", "a.csv")],
        "series string, observation_date date, value string, source_file string")
    with pytest.raises(Exception, match="conflicting yield values"):
        rates.load_rate_series(obs).collect()
    ok = rates.load_rate_series(obs.filter("source_file = 'a.csv'")).orderBy("observation_date").collect()
    assert [r["rate"] for r in ok] == [1.5, None]


def test_conflicting_snapshots_fail(spark):
    at = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(1, at, "Current"), (1, at, "Fully Paid"), (2, at, "Current"), (2, at, "Current")],
                               "id long, loaded_at timestamp, loan_status string")
    with pytest.raises(Exception, match="conflicting snapshots"):
        latest_loan_snapshot(df).collect()
    assert latest_loan_snapshot(df.filter("id = 2")).count() == 1


@pytest.mark.parametrize("statuses", [["Current", "Current", "Fully Paid"], ["Current", "Fully Paid", "Fully Paid"]])
def test_conflict_is_found_behind_an_exact_copy(spark, statuses):
    at = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(1, at, s) for s in statuses], "id long, loaded_at timestamp, loan_status string")
    with pytest.raises(Exception, match="conflicting snapshots"):
        latest_loan_snapshot(df.repartition(2)).collect()


def test_hot_id_with_many_deliveries_matches_brute_force(spark):
    base = dt.datetime(2020, 1, 1)
    rows = [(7, base + dt.timedelta(hours=i % 500), f"s{i % 500}", float(i % 500)) for i in range(3000)]
    rows += [(i, base + dt.timedelta(days=i % 3), f"s{i % 3}", float(i % 3)) for i in range(1, 1500) if i != 7]
    rows += [(9, None, "x", 1.0), (9, None, "x", 1.0)]
    df = spark.createDataFrame(rows, "id long, loaded_at timestamp, loan_status string, total_pymnt double")
    got = {r["id"]: tuple(r) for r in latest_loan_snapshot(df.repartition(8)).collect()}
    want = {}
    for r in rows:
        if r[0] not in want or (r[1] is not None and (want[r[0]][1] is None or r[1] > want[r[0]][1])):
            want[r[0]] = r
    assert got == want


def test_daily_grid_interpolates(spark):
    obs = spark.createDataFrame(
        [("GS3", dt.date(2015, 1, 1), None), ("GS3", dt.date(2015, 1, 3), 1.0), ("GS3", dt.date(2015, 1, 7), 3.0),
         ("GS3", dt.date(2015, 1, 9), None)],
        "series string, observation_date date, rate double")
    grid = {r["day"].day: r["rate"] for r in rates.daily_rate_grid(obs).collect()}
    assert grid == {1: None, 2: None, 3: 1.0, 4: 1.5, 5: 2.0, 6: 2.5, 7: 3.0, 8: 3.0, 9: 3.0}


def test_processed_table_round_trip(spark, sf0001, tmp_path):
    processed = cleaning.preprocess(read_loans(spark, sf0001))
    path = str(tmp_path / "processed")
    write_processed(processed, path)
    assert read_processed(spark, path).count() == processed.count()
    with pytest.raises(FileNotFoundError):
        read_processed(spark, str(tmp_path / "missing"))
    dropped = set(cleaning.drop_leakage(read_loans(spark, sf0001)).columns)
    assert not dropped & {"url", "desc", "emp_title", "annual_inc", "out_prncp", "fico_range_high"}
    assert {"id", "total_pymnt", "last_pymnt_d", "loaded_at", "dti"} <= dropped


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, sf001):
    approx = return_jobs.approx_irr_quantiles_job(spark, sf001)
    loans = return_jobs.current_loans(spark, sf001, [*return_jobs.IRR_INPUTS, "grade", "term"])
    from lendwise.functions.parsing import parse_term
    from lendwise.operators.returns import realized_irr

    irr = realized_irr(loans).withColumn("term", parse_term("term")).filter(F.col("actual_irr").isNotNull())
    values = {}
    for r in irr.select("grade", "term", "actual_irr").collect():
        values.setdefault((r["grade"], r["term"]), []).append(r["actual_irr"])
    for row in approx.collect():
        vals = sorted(values[(row["grade"], row["term"])])
        n = len(vals)
        assert row["n"] == n
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = row[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_write_report_tables_job(spark, sf001, tmp_path):
    out = portfolio_jobs.write_report_tables_job(spark, sf001, str(tmp_path / "reports"))
    names = {r["table_name"]: r["n_rows"] for r in out.collect()}
    assert len(names) == 20 and names["approval_sweep"] == 240
    assert names["irr_std_runs"] == names["reshape_runs_wide"]
    assert names["gbt_deep_feature_importance_full"] == names["gbt_deep_feature_importance_top30"] == 30


def test_replayed_batch_and_batch_after_compaction_change_nothing(spark, tmp_path):
    schema = loans_raw_schema()
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)

    def batch(rows):
        full = [{**{f.name: None for f in schema.fields}, "id": i, "loaded_at": t, "loan_status": s}
                for i, t, s in rows]
        return spark.createDataFrame(full, schema)

    table = str(tmp_path / "table")
    first = batch([(1, t0, "Current"), (2, t1, "Current")])
    upsert_batch(table)(first, 0)
    upsert_batch(table)(first, 0)  # the same batch replayed after a failure
    upsert_batch(table)(batch([(1, t1, "Fully Paid"), (2, t0, "Charged Off")]), 1)
    current = {r["id"]: r["loan_status"] for r in read_loan_table(spark, table).collect()}
    assert current == {1: "Fully Paid", 2: "Current"}
    compacted = str(tmp_path / "compacted")
    assert compact_loan_table(spark, table, compacted).count() == 2
    upsert_batch(compacted)(batch([(3, t0, "Current")]), 2)
    after = {r["id"]: r["loan_status"] for r in read_loan_table(spark, compacted).collect()}
    assert after == {1: "Fully Paid", 2: "Current", 3: "Current"}


def test_yield_rows_with_unreadable_dates_are_dropped(spark):
    obs = spark.createDataFrame(
        [("GS3", "2015-01-01", "1.5"), ("GS3", "not a date", "1.6"), (None, "2015-02-01", "1.7")],
        "series string, observation_date string, value string")
    rows = rates.load_rate_series(obs).collect()
    assert [(r["series"], str(r["observation_date"]), r["rate"]) for r in rows] == [("GS3", "2015-01-01", 1.5)]
