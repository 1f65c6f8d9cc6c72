"""Default timing, funding within limits and the choice of tree counts on small books built here."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lendwise.operators import models
from lendwise.operators.monitoring import default_timing
from lendwise.operators.portfolio import fund_within_limits
from lendwise.plans import model_jobs
from lendwise.plans.portfolio_jobs import fund_within_limits_job
from lendwise.plans.return_jobs import default_timing_job


def test_defaults_and_payoffs_compete_month_by_month(spark):
    draw = np.random.default_rng(1)
    statuses = ["Charged Off", "Default", "Fully Paid", "Current", "In Grace Period", "fully paid", None]
    rows = [("A", None if i % 3 else 36, statuses[draw.integers(0, 7)], int(draw.integers(0, 12))) for i in range(400)]
    rows += [("B", 60, "Charged Off", 2), ("B", 60, "Fully Paid", 5), ("C", 60, "unknown", 5)]
    found = default_timing(spark.createDataFrame(rows, "grade string, term int, loan_status string, n_months int")).collect()
    groups = defaultdict(list)
    for grade, term, status, n in rows:
        if status in ("Charged Off", "Default", "Fully Paid", "Current", "In Grace Period"):
            groups[grade, term].append((n, status))
    want = {}
    for key, loans in groups.items():
        left, cum = 1.0, [0.0, 0.0]
        for m in range(max(n for n, _ in loans) + 1):
            risk = sum(n >= m for n, _ in loans)
            ends = [sum(n == m and s in kind for n, s in loans) for kind in (("Charged Off", "Default"), ("Fully Paid",))]
            cum = [c + left * e / risk for c, e in zip(cum, ends)]
            left *= 1 - sum(ends) / risk
            want[*key, m] = (risk, *ends, *cum)
            assert sum(cum) + left == pytest.approx(1)
    assert len(found) == len(want)
    for r in found:
        assert tuple(r)[3:] == pytest.approx(want[r.grade, r.term, r.month])


def test_timing_of_the_loan_table(spark, sf0001):
    rows = default_timing_job(spark, sf0001)
    assert rows.count() == rows.select("grade", "term", "month").distinct().count() > 0
    assert rows.filter("at_risk < defaults + payoffs or cum_default + cum_paid > 1 + 1e-9").count() == 0


def test_the_safest_loans_are_served_within_the_limits(spark):
    draw = np.random.default_rng(2)
    rows = [(i, round(float(draw.uniform()), 2), None if i % 7 == 0 else "CA" if i % 2 else f"S{i % 11}", float(draw.integers(1, 40) * 100))
            for i in range(500)]
    found = {r.id: r.invested for r in fund_within_limits(spark.createDataFrame(rows, "id long, prob double, addr_state string, amount double")).collect()}
    budget = math.floor(sum(r[3] for r in rows) * 0.15)
    rest, states = budget, defaultdict(lambda: math.floor(budget * 0.1))
    for i, _, state, amount in sorted(rows, key=lambda r: (r[1], r[0])):
        given = min(amount, states[state], rest)
        states[state] -= given
        rest -= given
        assert found[i] == pytest.approx(given)
    assert rest == 0 or all(left == 0 for left in states.values())


def test_funding_of_the_scored_loans(spark, sf001):
    rows = fund_within_limits_job(spark, sf001).toPandas()
    budget = math.floor(rows.amount.sum() * 0.15)
    assert rows.invested.sum() <= budget + 1e-6 and (rows.groupby("addr_state", dropna=False).invested.sum() <= math.floor(budget * 0.1) + 1e-6).all()


def test_a_saved_model_has_the_loss_of_its_kept_row(spark, sf001, tmp_path):
    frame, features = model_jobs.prepared_frame(spark, sf001)
    presets = {name: models.TreePreset(6, 6, 0.9) for name in ("gbt_large_leaf", "gbt_deep")}
    rows = model_jobs.choose_tree_count(frame, features, str(tmp_path / "models"), presets=presets).collect()
    val = model_jobs.newest_rows(frame, "val")
    for name in presets:
        own = [r for r in rows if r.model == name]
        kept = [r for r in own if r.is_kept]
        assert [r.n_trees for r in own] == list(range(1, 7)) and len(kept) == 1
        assert kept[0].val_loss == min(r.val_loss for r in own) if name == "gbt_deep" else kept[0].n_trees == 6
        scored = models.score_loans(PipelineModel.load(str(tmp_path / "models" / name)), val, name).join(val.select("id", "target"), "id")
        chance = F.when(F.col("target") == 1, F.col("prob")).otherwise(1 - F.col("prob"))
        assert scored.agg(F.avg(-F.log(chance))).first()[0] == pytest.approx(kept[0].val_loss)
    assert model_jobs.choose_tree_count(frame.filter("split <> 'val'"), features, str(tmp_path / "none"), presets=presets).count() == 0


def test_a_shorter_fit_takes_as_few_loans_a_task_as_the_first(spark, tmp_path, monkeypatch):
    # Rows made up for the test: labels are noise, so more trees only overfit.
    frame = spark.range(900, numPartitions=1).select(
        "id", F.timestamp_seconds("id").alias("loaded_at"), F.when(F.col("id") % 3 == 0, "val").otherwise("train").alias("split"),
        (F.abs(F.xxhash64("id")) % 2).cast("double").alias("target"), F.lit(1.0).alias("sample_weight"), F.xxhash64("id", "id").cast("double").alias("x"))
    fit, fitted = models.fit_default_model, []

    def watched(train, features, preset, seed):
        fitted.append((preset.max_iter, max(r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect())))
        return fit(train, features, preset, seed)

    monkeypatch.setattr(models, "fit_default_model", watched)
    monkeypatch.setattr(model_jobs, "ROWS_PER_TASK", 100)
    model_jobs.choose_tree_count(frame, ["x"], str(tmp_path / "models"), presets={"gbt_deep": models.TreePreset(4, 5, 0.9)}).collect()
    assert len(fitted) == 2 and fitted[1][0] < fitted[0][0] == 4
    assert max(most for _, most in fitted) <= 110
