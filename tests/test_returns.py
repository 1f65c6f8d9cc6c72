"""Realized IRR, cash-flow terms and the IRR store on small rows built here."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendwise.functions.irr import NEWTON_STEPS, annualized_irr, monthly_irr, newton_rate
from lendwise.operators import returns


def irr_of(spark, rows):
    df = spark.createDataFrame(rows, "p double, i double, n int, t double")
    out = df.select(annualized_irr("p", "i", "n", "t").alias("irr"), monthly_irr("p", "i", "n", "t").alias("r"))
    return [(r["irr"], r["r"]) for r in out.collect()]


def test_worked_examples(spark):
    got = irr_of(spark, [(1000.0, 0.0, 12, 1100.0), (10000.0, 332.14, 36, 11957.04), (5000.0, 0.0, 10, 5000.0)])
    assert got[0][0] == pytest.approx(0.1, abs=1e-9)
    assert got[1][0] == pytest.approx(0.12681779, abs=1e-8)
    assert got[2][0] == pytest.approx(0.0, abs=1e-12)


def test_no_root_and_clip(spark):
    got = irr_of(spark, [(1000.0, 0.0, 1, 1.0e9), (1000.0, 500.0, 3, 2000.0)])
    # A payment far above the principal lies beyond the widest bracket: null.
    assert got[0][0] is None
    # A large but reachable return is clipped at 300%.
    assert got[1][0] == 3.0


def present_value(i, n, t, r):
    b = t - i * (n - 1)
    pays = [i] * (n - 1) + [b] if b > 0 else [t / n] * n
    return sum(p / (1 + r) ** (k + 1) for k, p in enumerate(pays))


@settings(max_examples=25, deadline=None)
@given(
    p=st.floats(500, 40000),
    n=st.integers(1, 60),
    ratio=st.floats(0.3, 1.8),
    level=st.booleans(),
)
def test_discounting_at_the_result_returns_the_principal(spark, p, n, ratio, level):
    t = round(p * ratio, 2)
    i = 0.0 if level else round(t / n * 0.9, 2)
    [(annual, r)] = irr_of(spark, [(round(p, 2), i, n, t)])
    if r is None or annual in (-1.0, 3.0):
        return
    assert present_value(i, n, t, r) == pytest.approx(round(p, 2), rel=1e-6)


def test_a_few_steps_solve_ordinary_loans(spark):
    # Loans made up for the test: from nearly nothing paid back to half as much again, over 1 to 180 months.
    loans = spark.range(2000).selectExpr(
        "1000.0 + id p", "cast(1 + id % 180 as int) n", "(1000.0 + id) * (0.01 + id % 150 / 100) t").selectExpr("*", "if(p % 3 = 0, 0, t / n * 0.9) i")
    rates = loans.select(newton_rate(*[F.col(c) for c in "pint"]).alias("quick"), monthly_irr("p", "i", "n", "t").alias("r"))
    assert NEWTON_STEPS <= 10
    assert rates.filter("r is null or quick is null or abs(quick - r) > 1e-9").count() < 20


def test_loans_without_a_usable_slope_are_still_judged(spark):
    nan = float("nan")
    got = irr_of(spark, [(nan, 10.0, 12, 100.0), (1000.0, nan, 12, 100.0), (1000.0, 10.0, 12, nan), (1000.0, 0.0, 1, 0.001), (0.0, 10.0, 12, 100.0)])
    assert [r for _, r in got] == [None] * 5


def test_cashflow_terms_worked_example(spark):
    rows = [
        (1, "Fully Paid", "Jan-2015", "Jan-2015", 1000.0, 30.0, 1100.0),
        (2, "Fully Paid", "Jan-2015", "Dec-2014", 1000.0, 30.0, 1100.0),
        (3, "Charged Off", "Jan-2015", "Jan-2018", 1000.0, 30.0, 1100.0),
        (4, "Fully Paid", "Jan-2015", None, 1000.0, 30.0, 1100.0),
        (5, "Current", "Jan-2015", "Jan-2016", 1000.0, 30.0, 1100.0),
        (6, "Default", "Jan-2015", "Jan-2016", 1000.005, 30.0, 0.0),
    ]
    df = spark.createDataFrame(
        rows, "id long, loan_status string, issue_d string, last_pymnt_d string, funded_amnt double, "
              "installment double, total_pymnt double")
    got = {r["id"]: r for r in returns.cashflow_terms(df).collect()}
    assert [got[k]["n_months"] for k in (1, 2, 3, 4)] == [1, 1, 36, 0]
    assert [got[k]["eligible"] for k in range(1, 7)] == [True, True, True, False, False, False]
    # Cents round half to even on the scaled value.
    assert got[6]["principal"] == 1000.0


def test_store_refresh_prefers_stored_values_and_keeps_other_keys(spark):
    computed = spark.createDataFrame([(1, 0.05), (2, None), (3, 0.07)], "id long, actual_irr double")
    stored_at = dt.datetime(2020, 1, 1)
    store = spark.createDataFrame(
        [(1, 0.5, stored_at), (1, float("nan"), dt.datetime(2021, 1, 1)), (9, 0.2, stored_at), (3, None, stored_at)],
        "id long, actual_irr double, written_at timestamp")
    per_loan, new_store = returns.refresh_irr_store(computed, store)
    assert sorted(tuple(r) for r in per_loan.collect()) == [(1, 0.5), (2, None), (3, 0.07)]
    assert sorted(tuple(r) for r in new_store.collect()) == [(1, 0.5), (3, 0.07), (9, 0.2)]
    forced, _ = returns.refresh_irr_store(computed, store, force_recompute=True)
    assert sorted(tuple(r) for r in forced.collect()) == [(1, 0.05), (2, None), (3, 0.07)]
    # Refreshing again with the new store gives the same store.
    again = new_store.withColumn("written_at", F.lit(stored_at))
    _, twice = returns.refresh_irr_store(computed, again)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in new_store.collect())


def test_surrogate_key_treats_null_as_its_own_value(spark):
    rows = [("Jan-2015", None, 1.0), ("Jan-2015", None, 1.0), ("Jan-2015", "", 1.0), (None, "Jan-2015", 1.0)]
    df = spark.createDataFrame(rows, "issue_d string, last_pymnt_d string, funded_amnt double")
    keys = [r["irr_key"] for r in returns.loan_surrogate_key(df).collect()]
    assert keys[0] == keys[1]
    assert len({keys[0], keys[2], keys[3]}) == 3
    assert not math.isnan(float(keys[0]))


def test_store_is_reused_and_only_missing_loans_are_solved(spark):
    loans = spark.createDataFrame(
        [(1, "Fully Paid", "Jan-2015", "Jan-2016", 1000.0, 0.0, 1100.0),
         (2, "Fully Paid", "Jan-2015", "Jan-2016", 1000.0, 0.0, 1100.0),
         (3, "Current", "Jan-2015", "Jan-2016", 1000.0, 0.0, 1100.0)],
        "id long, loan_status string, issue_d string, last_pymnt_d string, funded_amnt double, "
        "installment double, total_pymnt double")
    at = dt.datetime(2020, 1, 1)
    store = spark.createDataFrame([(1, 0.5, at), (7, 0.25, at)], "id long, actual_irr double, written_at timestamp")
    per_loan, new_store = returns.irr_with_store(loans, store)
    got = {r["id"]: r["actual_irr"] for r in per_loan.collect()}
    assert got[1] == 0.5 and got[2] == pytest.approx(0.1, abs=1e-9) and got[3] is None
    assert sorted(r["id"] for r in new_store.collect()) == [1, 2, 7]
    forced, _ = returns.irr_with_store(loans, store, force_recompute=True)
    assert {r["id"]: r["actual_irr"] for r in forced.collect()}[1] == pytest.approx(0.1, abs=1e-9)
