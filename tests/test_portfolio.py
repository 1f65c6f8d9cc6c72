"""The one-pass sweep equals single cut-offs; results do not depend on partitioning."""

import datetime as dt
import math

import pytest

from lendwise.operators import portfolio
from lendwise.plans import portfolio_jobs


@pytest.fixture(scope="module")
def aligned(spark, sf001):
    return portfolio_jobs.aligned_predictions(spark, sf001)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_sweep_row_equals_topk_portfolio_at_its_rate(aligned):
    ranked = portfolio.rank_by_risk(aligned)
    curve = {(r["model"], r["step"]): r for r in portfolio.approval_sweep(ranked).collect()}
    assert len(curve) == 3 * 80
    for step in (0, 6, 9, 29, 30, 79):
        k = portfolio.sweep_rates()[step]
        for row in portfolio.topk_portfolio(ranked, k).collect():
            point = curve[(row["model"], step)]
            assert point["n_selected"] == row["n_selected"]
            for col in ("approval_rate", "invested_amount", "sharpe", "total_profit", "roi"):
                assert close(point[col], row[col]), (step, col, point[col], row[col])


def test_selected_count_never_decreases(aligned):
    curve = portfolio.approval_sweep(portfolio.rank_by_risk(aligned)).orderBy("model", "step").collect()
    for a, b in zip(curve, curve[1:]):
        if a["model"] == b["model"]:
            assert a["n_selected"] <= b["n_selected"]


def test_ranks_and_profiles_ignore_partitioning(aligned):
    one = portfolio.topk_return_stats(portfolio.rank_by_risk(aligned.repartition(1)), 0.15).collect()
    many = portfolio.topk_return_stats(portfolio.rank_by_risk(aligned.repartition(13)), 0.15).collect()
    by_model = {r["model"]: r for r in many}
    for r in one:
        other = by_model[r["model"]]
        assert all(close(r[c], other[c]) for c in ("sharpe", "mean_excess", "std_excess"))
    p1 = portfolio.return_profile(aligned.repartition(1), "actual_irr", ["model"]).collect()
    p2 = {r["model"]: r for r in portfolio.return_profile(aligned.repartition(7), "actual_irr", ["model"]).collect()}
    for r in p1:
        assert all(close(r[c], p2[r["model"]][c]) for c in ("p01", "p50", "p99", "mean"))


def test_constant_returns_give_no_sharpe(spark):
    # Made-up evaluation rows: every loan returns the same excess.
    rows = [("m", i, i / 100.0, 0.05, 0.02, 1000.0) for i in range(40)]
    df = spark.createDataFrame(rows, "model string, id long, prob double, actual_irr double, "
                                     "risk_free_rate double, amount double")
    curve = portfolio.approval_sweep(portfolio.rank_by_risk(df)).filter("n_selected >= 10").collect()
    assert curve and all(r["sharpe"] is None for r in curve)
    assert all(close(r["roi"], 0.05) for r in curve)


def test_alignment_reduces_a_hot_id_and_matches_brute_force(spark):
    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(4000):
        rows.append(("m1", 1, round(0.001 * (i % 900), 3), base + dt.timedelta(minutes=i % 700)))
        rows.append(("m2", 1, round(0.002 * (i % 400), 3), base + dt.timedelta(minutes=i % 300)))
    rows += [("m1", 2, 0.4, base), ("m2", 2, 0.5, base), ("m2", 2, None, base + dt.timedelta(days=1))]
    rows += [("m1", 3, 0.2, base), ("m2", 3, 0.3, base), ("m1", 4, 0.1, base)]
    scores = spark.createDataFrame(rows, "model string, id long, prob double, scored_at timestamp")
    loans = spark.createDataFrame([(i, 0.05 * i, 0.02, 1000.0 * i) for i in range(1, 5)],
                                  "id long, actual_irr double, risk_free_rate double, amount double")
    got = {(r["model"], r["id"]): r["prob"] for r in
           portfolio.align_predictions(scores.repartition(8), loans).collect()}
    newest = {}
    for m, i, p, t in rows:
        key = (t, -(p if p is not None else float("inf")))
        if (m, i) not in newest or key > newest[(m, i)][0]:
            newest[(m, i)] = (key, p)
    known = {k: v[1] for k, v in newest.items() if v[1] is not None}
    complete = {i for (_, i) in known if all((m, i) in known for m in ("m1", "m2"))}
    assert got == {k: v for k, v in known.items() if k[1] in complete}
    assert set(i for _, i in got) == {1, 3}
