"""Recommended approval rates on curves small enough to work out by hand."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from lendwise.operators.returns import realized_irr, realized_irr_by_distinct_terms
from lendwise.operators.snapshots import upsert_latest

CURVE = "model string, step int, k_input double, approval_rate double, n_selected long, invested_amount double, sharpe double, roi double, total_profit double"


def curve(spark):
    """Model a is feasible at two steps; b never selects enough; c always loses; d has no step in the band."""
    rows = [("a", 29, 0.29, 0.29, 20000, 1.0, 9.0, 9.0, 9.0), ("a", 30, 0.30, 0.30, 20000, 1.0, 0.5, 0.02, 10.0),
            ("a", 40, 0.40, 0.40, 20000, 1.0, 0.3, 0.06, 20.0), ("a", 50, 0.50, 0.50, 20000, 1.0, 0.1, 0.02, 30.0),
            ("b", 30, 0.30, 0.30, 500, 1.0, -0.1, 0.05, 1.0), ("b", 40, 0.40, 0.40, 600, 1.0, 0.1, 0.01, 2.0), ("b", 50, 0.50, 0.50, 700, 1.0, 0.1, 0.01, 3.0),
            ("c", 30, 0.30, 0.30, 20000, 1.0, -0.2, -0.01, -1.0), ("c", 40, 0.40, 0.40, 20000, 1.0, -0.4, -0.03, -2.0),
            ("d", 10, 0.10, 0.10, 20000, 1.0, 0.7, 0.05, 5.0)]
    return spark.createDataFrame(rows, CURVE)


def test_returns_by_distinct_terms_join_back_to_every_loan(spark):
    rows = [(i, status, "Jan-2015", last, 1000.0, 0.0, total) for i, (status, last, total) in enumerate(
        [("Fully Paid", "Jan-2016", 1100.0)] * 3 + [("Charged Off", "Jun-2015", 300.0), ("Current", "Jan-2016", 1100.0), ("Fully Paid", None, 5.0)])]
    loans = spark.createDataFrame(rows, "id long, loan_status string, issue_d string, last_pymnt_d string, funded_amnt double, installment double, total_pymnt double")
    found = [{r.id: r.actual_irr for r in solve(loans).collect()} for solve in (realized_irr, realized_irr_by_distinct_terms)]
    assert found[0] == found[1] and len(found[0]) == 6


def test_merging_a_delivery_into_the_loan_table(spark):
    first, second = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    table = spark.createDataFrame([(1, first, "Current"), (2, second, "Current")], "id long, loaded_at timestamp, loan_status string")
    news = spark.createDataFrame([(1, second, "Fully Paid", 7), (2, first, "Late", 8), (2, second, "Current", 9)],
                                 "id long, loaded_at timestamp, loan_status string, extra int")
    assert {tuple(r) for r in upsert_latest(table, news).collect()} == {(1, second, "Fully Paid", 7), (2, second, "Current", 9)}
    with pytest.raises(PySparkException, match="conflicting snapshots"):
        upsert_latest(table, table.replace("Current", "Default")).collect()
