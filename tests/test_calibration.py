"""Calibrated default rates against the definition of isotonic regression, on scores made up here."""

import numpy as np
import pytest

from lendwise.operators.calibration import calibrate_scores
from lendwise.plans.portfolio_jobs import calibrate_scores_job


def rates_by_hand(probs, targets):
    """Min-max formula: the greatest over starts of the least over ends of the mean between them."""
    values = sorted(set(probs))
    total = [sum(t for p, t in zip(probs, targets) if p == v) for v in values]
    n = [probs.count(v) for v in values]
    mean = lambda a, b: sum(total[a:b + 1]) / sum(n[a:b + 1])
    return values, [max(min(mean(a, b) for b in range(i, len(values))) for a in range(i + 1)) for i in range(len(values))]


def test_rates_rise_with_the_score(spark):
    draw = np.random.default_rng(4)
    rows = [(m, i, round(float(p), 2), None if draw.uniform() < 0.3 else int(draw.uniform() < p * p))
            for m in ("a", "b") for i, p in enumerate(draw.uniform(0.1, 0.9, 400))]
    rows += [("a", 900, 0.01, None), ("a", 901, 0.99, None), ("a", 902, 0.5051, None), ("c", 903, 0.5, None), ("d", 904, 0.5, 1)]
    found = calibrate_scores(spark.createDataFrame(rows, "model string, id long, prob double, target int").repartition(7)).collect()
    assert len(found) == len(rows)
    for model in ("a", "b", "d"):
        ended = [(p, t) for m, _, p, t in rows if m == model and t is not None]
        values, rates = rates_by_hand([p for p, _ in ended], [t for _, t in ended])
        own = [r for r in found if r.model == model]
        assert [r.default_rate for r in own] == pytest.approx(np.interp([r.prob for r in own], values, rates).tolist())
        assert np.mean([r.default_rate for r in own if r.target is not None]) == pytest.approx(np.mean([t for _, t in ended]))
    assert [r.default_rate for r in found if r.model == "c"] == [None]
    assert calibrate_scores(spark.createDataFrame([], "model string, id long, prob double, target int")).count() == 0


def test_scores_of_the_loan_table(spark, sf0001):
    rows = calibrate_scores_job(spark, sf0001)
    assert rows.count() == rows.select("model", "id").distinct().count() > 0
    assert rows.filter("default_rate < 0 or default_rate > 1").count() == 0
