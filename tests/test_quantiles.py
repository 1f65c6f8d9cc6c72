"""Exact order statistics against a plain Python median on rows built here."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from lendwise.operators.quantiles import exact_median, exact_order_statistics
from lendwise.operators.ranking import exact_rank
from lendwise.operators.weights import cost_weights


def values_frame(spark, values, parts=3):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double").repartition(parts)


@pytest.mark.parametrize("values", [
    [5.0],
    [3.0, 1.0],
    [7.0, 1.0, 4.0, 4.0, 9.0],
    [2.5, -1.0, 10.0, 0.0, 3.0, 3.0],
    [1.0] * 40 + [2.0, 3.0, 4.0] + [float(i) for i in range(100, 180)],
])
@pytest.mark.parametrize("parts", [1, 4, 16])
def test_median_matches_python(spark, values, parts):
    assert exact_median(values_frame(spark, values), "v", num_partitions=parts) == pytest.approx(
        statistics.median(values), rel=0, abs=1e-12)


def test_median_skips_nulls_and_is_none_when_empty(spark):
    df = spark.createDataFrame([(1, None), (2, 4.0), (3, None), (4, 8.0)], "id long, v double")
    assert exact_median(df, "v") == 6.0
    assert exact_median(df.filter("v is null"), "v") is None


def test_hot_value_holding_a_third_of_rows(spark):
    values = [50.0] * 700 + [float(i) for i in range(1400)]
    df = values_frame(spark, values, parts=8)
    assert exact_median(df, "v", num_partitions=8) == statistics.median(values)
    stats = exact_order_statistics(df, "v", [0, 699, 1050, 2099], num_partitions=8)
    ordered = sorted(values)
    assert stats == {0: ordered[0], 699: ordered[699], 1050: ordered[1050], 2099: ordered[2099]}


def test_positions_outside_the_range_are_left_out(spark):
    df = values_frame(spark, [1.0, 2.0, 3.0])
    assert exact_order_statistics(df, "v", [-1, 1, 3]) == {1: 2.0}


def test_cost_weights_use_the_exact_median(spark):
    rows = [(i, 1 if i % 3 == 0 else 0, None if a is None else float(a)) for i, a in
            enumerate([1000, 1000, 1000, 5000, 20000, None, -50, 35000, 1000, 12000])]
    df = spark.createDataFrame(rows, "id long, target int, loan_amnt double")
    out = {r["id"]: r["sample_weight"] for r in cost_weights(df).collect()}
    amounts = [max(0.0, a or 0.0) for _, _, a in rows]
    m = statistics.median(amounts)

    raw = [1.5 * min(2.0, max(0.5, math.log1p(a) / math.log1p(m))) if t == 1 else 1.0
           for (_, t, _), a in zip(rows, amounts)]
    mean = sum(raw) / len(raw)
    for (i, _, _), r in zip(rows, raw):
        assert out[i] == pytest.approx(r / mean, rel=1e-12)
    assert sum(out.values()) / len(out) == pytest.approx(1.0, rel=1e-12)
    assert df.select(F.count("id")).first()[0] == len(out)


@pytest.fixture
def coalescing(spark):
    """Adaptive execution starting from many range partitions and merging them to a tiny size."""
    keys = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "37",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_ranks_and_order_statistics_survive_adaptive_coalescing(coalescing):
    spark = coalescing
    values = [float((i * 7919) % 1201) for i in range(3000)] + [5.0] * 1500
    df = values_frame(spark, values, parts=6)
    ranked = exact_rank(df, ["v", "id"], rank_col="r").select("id", "v", "r", "r_n").collect()
    expected = {i: pos for pos, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(values)))}
    assert {row["id"]: row["r"] for row in ranked} == expected
    assert {row["r_n"] for row in ranked} == {len(values)}
    assert exact_median(df, "v") == statistics.median(values)
