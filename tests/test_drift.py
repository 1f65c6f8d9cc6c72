"""Feature drift against sorted values in plain Python, and the versioned return store."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwise.operators.drift import feature_drift
from lendwise.plans.return_jobs import audit_irr_store_job, irr_store_refresh_job
from lendwise.sources.versions import read_current, write_version


def by_hand(pool, test):
    """Shares missing, means and the greatest distance between both distributions."""
    known = [[x for x in side if x is not None and not math.isnan(x)] for side in (pool, test)]
    missing = [1 - len(k) / len(side) if side else None for k, side in zip(known, (pool, test))]
    means = [np.mean(k) if k else None for k in known]
    distance = max(abs(np.mean(np.array(known[0]) <= x) - np.mean(np.array(known[1]) <= x)) for x in known[0] + known[1]) if all(known) else None
    return missing[0], missing[1], means[0], means[1], distance


def test_features_with_ties_nulls_and_constants(spark):
    draw = np.random.default_rng(2)
    rows = [("pool" if i % 3 else "test", float(draw.integers(0, 5)), None if i % 4 else float(draw.normal()), 7.0,
             float("nan") if i % 3 else float(i), -0.0 if i % 2 else 0.0) for i in range(300)]
    names = ["ties", "gaps", "constant", "one_side", "zero"]
    frame = spark.createDataFrame(rows, "split string, " + ", ".join(f"{n} double" for n in names))
    found = {r.feature: r for r in feature_drift(frame, names).collect()}
    turned = {r.feature: r for r in feature_drift(frame, names, sides=("test", "pool")).collect()}
    for at, name in enumerate(names, 1):
        want = by_hand([r[at] for r in rows if r[0] == "pool"], [r[at] for r in rows if r[0] == "test"])
        r = found[name]
        assert (r.pool_missing, r.test_missing, r.pool_mean, r.test_mean, r.ks) == pytest.approx(want)
        assert turned[name].ks == pytest.approx(r.ks)
    assert found["constant"].ks == found["zero"].ks == 0 and found["one_side"].ks is None
    assert feature_drift(frame.limit(0), names).count() == 0


def test_versions_never_change(spark, tmp_path):
    table = str(tmp_path / "table")
    assert read_current(spark, table) is None
    write_version(spark.range(3), table)
    write_version(read_current(spark, table).filter("id > 0"), table)
    assert read_current(spark, table).count() == 2 and spark.read.parquet(f"{table}/v1").count() == 3
    (tmp_path / "table" / "v3").mkdir()  # a version whose writer stopped
    assert read_current(spark, table).count() == 2


def test_the_corrected_store_passes_its_audit(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    first = {r.verdict: r.n for r in audit_irr_store_job(spark, sf0001, store).groupBy("verdict").agg(F.count("*").alias("n")).collect()}
    assert first["stale"] and first["unusable"] and first["orphan"]
    again = audit_irr_store_job(spark, sf0001, store)
    assert {r.verdict for r in again.select("verdict").distinct().collect()} == {"valid", "orphan"}
    # A refresh starts from the corrected store, and the next one changes nothing.
    refreshed = irr_store_refresh_job(spark, sf0001, store)
    assert refreshed.join(again, "id").filter("abs(actual_irr - stored_irr) > 1e-12").count() == 0
    assert refreshed.exceptAll(irr_store_refresh_job(spark, sf0001, store)).count() == 0
