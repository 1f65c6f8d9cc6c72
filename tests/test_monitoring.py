"""Monitoring cuts (calibration drift, concentration, excess return, sub-grade score, loss given
default, prepayment) against plain Python on rows built here."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from lendwise.operators import monitoring
from lendwise.operators.portfolio import excess_return_by_group, sub_grade_score

T0 = dt.datetime(2021, 1, 1)
T1 = dt.datetime(2021, 2, 1)


def test_score_drift_matches_brute_force(spark):
    labeled = [
        (1, 1, dt.date(2019, 4, 1)), (2, 0, dt.date(2019, 4, 1)), (3, 0, dt.date(2019, 5, 1)),
        (4, 1, dt.date(2019, 5, 1)), (5, 0, dt.date(2019, 5, 1)),
    ]
    scores = [
        ("m1", 1, 0.30, T0), ("m1", 1, 0.60, T1),    # newer score wins
        ("m1", 2, 0.10, T0),
        ("m1", 3, None, T1), ("m1", 3, 0.20, T0),     # newest is unknown: loan left out
        ("m1", 4, 0.50, T1), ("m1", 4, 0.40, T1),     # tie on time: lower probability
        ("m2", 1, 0.90, T0), ("m2", 5, 0.05, T0),
        ("m2", 9, 0.50, T0),                          # no finished loan
    ]
    lab = spark.createDataFrame(labeled, "id long, target tinyint, issue_date date")
    sc = spark.createDataFrame(scores, "model string, id long, prob double, scored_at timestamp")
    out = {(r["model"], r["month"]): r for r in monitoring.score_drift(sc.repartition(3), lab).collect()}

    newest = {}
    for m, i, p, t in scores:
        key = (m, i)
        cand = (t, -(p if p is not None else float("inf")))
        if key not in newest or cand > newest[key][0]:
            newest[key] = (cand, p)
    by_id = {i: (y, d) for i, y, d in labeled}
    groups = defaultdict(list)
    for (m, i), (_, p) in newest.items():
        if p is not None and i in by_id:
            y, d = by_id[i]
            groups[(m, d.replace(day=1))].append((p, y))
    assert set(out) == set(groups)
    for key, pairs in groups.items():
        r = out[key]
        n = len(pairs)
        assert r["n_loans"] == n
        assert r["mean_prob"] == pytest.approx(sum(p for p, _ in pairs) / n)
        assert r["default_rate"] == pytest.approx(sum(y for _, y in pairs) / n)
        assert r["calibration_gap"] == pytest.approx(r["mean_prob"] - r["default_rate"])
        assert r["brier"] == pytest.approx(sum((p - y) ** 2 for p, y in pairs) / n)
    assert out[("m1", dt.date(2019, 5, 1))]["mean_prob"] == pytest.approx(0.40)


def test_state_concentration_matches_brute_force(spark):
    rows = [
        (1, "CA", "A", 1000.0, 0), (2, "CA", "A", 3000.0, 1), (3, "CA", "B", None, 0),
        (4, "NY", "A", 2000.0, 0), (5, None, "A", 500.0, 1), (6, "ny", None, 1500.0, 0),
        (7, "CA", "A", 0.0, 0),
    ]
    df = spark.createDataFrame(rows, "id long, addr_state string, grade string, funded_amnt double, target tinyint")
    out = {(r["addr_state"], r["grade"]): r for r in monitoring.state_concentration(df.repartition(4)).collect()}
    total = sum(f or 0.0 for *_, f, _ in rows)
    groups = defaultdict(list)
    for _, s, g, f, y in rows:
        groups[(s, g)].append((f or 0.0, y))
    assert set(out) == set(groups)
    for key, items in groups.items():
        r = out[key]
        assert r["n_loans"] == len(items)
        assert r["funded_amount"] == pytest.approx(sum(f for f, _ in items))
        assert r["funded_share"] == pytest.approx(sum(f for f, _ in items) / total)
        assert r["default_rate"] == pytest.approx(sum(y for _, y in items) / len(items))
    assert sum(r["funded_share"] for r in out.values()) == pytest.approx(1.0)


def test_state_concentration_share_is_null_without_funding(spark):
    df = spark.createDataFrame([(1, "CA", "A", None, 0)],
                               "id long, addr_state string, grade string, funded_amnt double, target tinyint")
    (row,) = monitoring.state_concentration(df).collect()
    assert row["funded_amount"] == 0.0 and row["funded_share"] is None


def test_excess_return_by_group_matches_brute_force(spark):
    rows = [("a", 0.01 * i, 0.02, float(100 * i)) for i in range(1, 13)]
    rows += [("a", None, 0.02, 500.0), ("a", 0.05, 0.02, None)]
    rows += [("b", 0.10, 0.03, 1000.0), ("b", -0.20, 0.03, 3000.0), ("c", None, 0.02, 100.0)]
    df = spark.createDataFrame(rows, "g string, actual_irr double, risk_free_rate double, amount double")
    out = {r["g"]: r for r in excess_return_by_group(df.repartition(3), ["g"]).collect()}
    assert set(out) == {"a", "b"}
    for g, r in out.items():
        have = [x for x in rows if x[0] == g and x[1] is not None]
        ex = [x[1] - x[2] for x in have]
        assert r["n_loans"] == len(have)
        assert r["mean_excess"] == pytest.approx(statistics.mean(ex))
        assert r["std_excess"] == pytest.approx(statistics.stdev(ex))
        assert r["mean_risk_free_rate"] == pytest.approx(statistics.mean(x[2] for x in have))
        weighted = [(x[1] - x[2], x[3]) for x in have if x[3] is not None]
        assert r["amount_weighted_excess"] == pytest.approx(sum(e * w for e, w in weighted) / sum(w for _, w in weighted))
    assert out["a"]["sharpe"] == pytest.approx(out["a"]["mean_excess"] / out["a"]["std_excess"])
    assert out["b"]["sharpe"] is None


def test_sub_grade_score_orders_grades_and_ranks_unknown_last(spark):
    values = ["A1", "A5", "B1", "G5", "a1", "H1", "B3 ", "B0", None, ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, sub_grade string")
    got = {r["id"]: r["s"] for r in df.select("id", sub_grade_score().alias("s")).collect()}
    assert [got[i] for i in range(4)] == [0.0, 4 / 35, 5 / 35, 34 / 35]
    assert all(got[i] == 1.0 for i in range(4, len(values)))


def test_prepayment_profile_matches_brute_force(spark):
    d1, d2 = dt.date(2015, 1, 1), dt.date(2015, 2, 1)
    rows = [
        (1, "Fully Paid", d1, 36, 12), (2, "Fully Paid", d1, 36, 36), (3, "Fully Paid", d1, 36, 0),
        (4, "Fully Paid", d1, 60, 59), (5, "Charged Off", d1, 36, 5), (6, "Fully Paid", None, 36, 10),
        (7, "Fully Paid", d2, None, 20), (8, "Fully Paid", d2, 36, 40),
    ]
    df = spark.createDataFrame(rows, "id long, loan_status string, issue_date date, term_months int, n_months int")
    out = {(r["month"], r["term_months"]): r for r in monitoring.prepayment_profile(df.repartition(3)).collect()}
    groups = defaultdict(list)
    for _, status, d, term, months in rows:
        if status == "Fully Paid" and d is not None:
            groups[(d, term)].append((term, months if months > 0 else None))
    assert set(out) == set(groups)
    for key, items in groups.items():
        r = out[key]
        known = [m < t for t, m in items if m is not None and t is not None]
        on_book = [m for _, m in items if m is not None]
        assert r["n_paid"] == len(items)
        assert r["n_prepaid"] == sum(known)
        assert r["prepaid_share"] == (pytest.approx(sum(known) / len(known)) if known else None)
        assert r["mean_months_on_book"] == (pytest.approx(sum(on_book) / len(on_book)) if on_book else None)
    assert out[(d1, 36)]["n_prepaid"] == 1 and out[(d2, None)]["prepaid_share"] is None


def test_excess_return_with_zero_amounts_has_no_weighted_excess(spark):
    df = spark.createDataFrame([("a", 0.1, 0.02, 0.0), ("a", 0.2, 0.02, 0.0)],
                               "g string, actual_irr double, risk_free_rate double, amount double")
    (row,) = excess_return_by_group(df, ["g"]).collect()
    assert row["n_loans"] == 2 and row["amount_weighted_excess"] is None
