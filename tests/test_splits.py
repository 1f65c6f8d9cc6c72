"""Split sizes, seeding and resampling laws on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendwise.operators import sampling
from lendwise.operators.ranking import exact_rank


def dated_loans(spark, n, months=12, defaults_every=4):
    rows = [(i, dt.date(2015 + (i % months) // 12, (i % months) % 12 + 1, 1), int(i % defaults_every == 0))
            for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "id long, issue_date date, target int")


def counts(df):
    return {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}


def test_train_val_test_worked_example(spark):
    out = sampling.train_val_test_split(dated_loans(spark, 100), seed=42)
    assert counts(out) == {"train": 59, "val": 21, "test": 20}


def test_test_set_is_the_latest_rows(spark):
    loans = dated_loans(spark, 200)
    out = sampling.out_of_time_split(loans)
    test = out.filter("split = 'test'").agg(F.min("issue_date")).first()[0]
    pool = out.filter("split = 'pool'").agg(F.max("issue_date")).first()[0]
    assert pool <= test
    assert counts(out) == {"test": 40, "pool": 160}


def test_only_loans_of_the_date_that_is_cut_move(spark):
    # Rows made up for the test: 45% of 4,000 loans share the date on which the test set begins, 5% are newer.
    place = F.col("id") * 37 % 100
    date = F.when(place < 50, "2015-01-01").when(place < 95, "2016-01-01").otherwise("2017-01-01").cast("date")
    loans = spark.range(4000, numPartitions=8).select("id", date.alias("issue_date"), F.spark_partition_id().alias("before"))
    out = sampling.cut_latest(loans)
    n_test = math.floor(4000 * sampling.test_share())
    assert counts(out) == {"test": n_test, "pool": 4000 - n_test}
    assert out.filter("issue_date != '2016-01-01'").filter(F.spark_partition_id() != F.col("before")).isEmpty()


def test_the_cut_counts_repeated_ids_and_missing_dates(spark):
    rows = [(i // 2, None if i < 70 else dt.date(2015, 1 + i // 90, 1)) for i in range(100)]
    for kept in (rows, rows[:70], rows[:1], []):
        loans = spark.createDataFrame(kept, "id long, issue_date date")
        got = [(r.id, r.issue_date, r.split) for r in sampling.cut_latest(loans).collect()]
        ordered = sorted(kept, key=lambda r: (r[1] is not None, r[1] or dt.date.min, r[0]))
        n_test = max(1, math.floor(len(kept) * sampling.test_share()))
        first = len(kept) - (n_test if n_test < len(kept) else max(1, len(kept) - 1))
        expected = [(*r, "test" if i >= first else "pool") for i, r in enumerate(ordered)]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_ratios_without_test_share_fail(spark):
    with pytest.raises(ValueError):
        sampling.out_of_time_split(dated_loans(spark, 10), train=0.8, val=0.2)


def test_split_does_not_depend_on_partitioning(spark):
    loans = dated_loans(spark, 300)
    a = sampling.train_val_test_split(loans, seed=7).orderBy("id").collect()
    b = sampling.train_val_test_split(loans.repartition(5), seed=7).orderBy("id").collect()
    c = sampling.train_val_test_split(loans, seed=8).orderBy("id").collect()
    assert a == b
    assert a != c


def test_stratified_split_keeps_class_shares(spark):
    pool = dated_loans(spark, 403)
    out = sampling.stratified_split(pool, seed=3)
    per_class = {(r["target"], r["split"]): r["count"] for r in out.groupBy("target", "split").count().collect()}
    v = math.ceil(403 * 0.2 / (0.6 + 0.2))
    assert per_class[(0, "val")] + per_class[(1, "val")] == v
    for cls in (0, 1):
        size = per_class[(cls, "val")] + per_class[(cls, "train")]
        assert abs(per_class[(cls, "val")] - v * size / 403) <= 1


def test_block_bootstrap_laws(spark):
    rows = dated_loans(spark, 240, months=12).select("id", "issue_date")
    one = sampling.block_bootstrap(rows, seed=5)
    again = sampling.block_bootstrap(rows, seed=5)
    assert one.agg(F.sum("multiplicity")).first()[0] == 240
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, again.collect()))
    bank = sampling.bootstrap_bank(rows, trials=3, replicates=2, seed_base=5)
    sums = {(r["trial"], r["replicate"]): r["s"] for r in bank.groupBy("trial", "replicate").agg(
        F.sum("multiplicity").alias("s")).collect()}
    assert set(sums.values()) == {240} and len(sums) == 6
    entry = bank.filter("trial = 1 AND replicate = 1").select("id", "multiplicity")
    alone = sampling.block_bootstrap(rows, seed=5 + 1000 + 1)
    assert sorted(map(tuple, entry.collect())) == sorted(map(tuple, alone.collect()))


def test_block_bootstrap_with_few_months_draws_rows(spark):
    rows = dated_loans(spark, 50, months=2).select("id", "issue_date")
    out = sampling.block_bootstrap(rows, seed=1, target=70)
    assert out.agg(F.sum("multiplicity")).first()[0] == 70


def test_month_cohorts_running_counts(spark):
    out = sampling.month_cohorts(dated_loans(spark, 36, months=3)).orderBy("ordinal").collect()
    assert [(r["ordinal"], r["n_loans"], r["rows_before"]) for r in out] == [(0, 12, 0), (1, 12, 12), (2, 12, 24)]


def test_repeated_splits_equal_single_ones(spark):
    pool = spark.range(200).select("id", (F.col("id") % 5 == 0).cast("int").alias("target"))
    together = sampling.stratified_split(pool, seed=42, repeats=3)
    for run in range(3):
        alone = sampling.stratified_split(pool, seed=42 + run)
        of_run = together.filter(F.col("run") == run)
        assert sorted((r["id"], r["split"]) for r in of_run.collect()) == sorted((r["id"], r["split"]) for r in alone.collect())


def test_stratified_splits_rank_only_the_rows_near_the_cut(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(sampling, "exact_rank", lambda df, *args, **kwargs: ranked.append(df.count()) or exact_rank(df, *args, **kwargs))
    # Made-up loans; the second pool has few distinct ids, so its hashes are uneven.
    for ids, most in ((40_000, 20_000), (9, 80_000)):
        pool = spark.range(40_000).select((F.col("id") % ids).alias("id"), (F.col("id") % 5 == 0).cast("int").alias("target"))
        held = sampling.stratified_split(pool, seed=7, repeats=2).filter("split = 'val'")
        place = Window.partitionBy("run", "target").orderBy(F.xxhash64(F.lit(7).cast("long") + F.col("run"), F.col("id")), "id")
        plain = pool.withColumn("run", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("place", F.row_number().over(place))
        want = plain.filter("place <= if(target = 1, 2000, 8000)")
        columns = ["run", "id", "target"]
        assert held.count() == 20_000 and held.select(*columns).exceptAll(want.select(*columns)).isEmpty()
        assert ranked.pop() <= most
