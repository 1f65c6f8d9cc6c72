"""Model frame and fitted presets: no leaking feature, sane probabilities, held-out accuracy."""

from threading import Barrier

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lendwise.operators import cleaning, models
from lendwise.operators.categories import CATEGORY_COLUMNS
from lendwise.operators.snapshots import latest_loans
from lendwise.plans import model_jobs
from lendwise.plans.model_jobs import ModelSettings
from lendwise.sources.tables import read_loans

FEW_RUNS = ModelSettings(holdout_runs=2)


def test_features_exclude_outcomes_and_finance_columns(spark, sf0001):
    frame, features = model_jobs.prepared_frame(spark, sf0001)
    banned = set(models.MODEL_LEAKAGE_COLUMNS) | {"funded_amnt", "total_pymnt", "installment", "int_rate",
                                                   "target", "sample_weight", "id", "member_id"}
    assert features and not banned & set(features)
    assert "term" in features
    assert frame.filter(F.col("issue_date").isNull()).count() == 0
    assert {r["split"] for r in frame.select("split").distinct().collect()} == {"train", "val", "test"}


def test_scores_are_probabilities(spark, sf0001):
    scored = model_jobs.score_loans_job(spark, sf0001)
    stats = scored.agg(F.min("prob"), F.max("prob"), F.countDistinct("model")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == 3
    # Loans that are still open are scored too, each loan once per model.
    ids = read_loans(spark, sf0001).select("id").distinct().count()
    assert scored.count() == 3 * ids == scored.select("model", "id").distinct().count()


def test_repeated_holdout_has_every_model_and_the_benchmark(spark, sf0001):
    runs = model_jobs.repeated_holdout_job(spark, sf0001, FEW_RUNS)
    got = {(r["run"], r["model"]) for r in runs.collect()}
    names = ("gbt_subsampled", "gbt_large_leaf", "gbt_deep", "soft_vote", "buy_all")
    assert got == {(run, name) for run in range(2) for name in names}


def test_the_study_has_ten_trials_and_a_hundred_runs():
    assert (model_jobs.STUDY.tuning_trials, model_jobs.STUDY.holdout_runs) == (10, 100)


def test_selector_keeps_the_thirty_most_important_features(spark):
    # Rows made up for the test: one of forty features decides the label.
    noise = [F.xxhash64("id", F.lit(i)).cast("double").alias(f"x{i:02}") for i in range(39)]
    rows = spark.range(600).select((F.col("id") % 2).cast("double").alias("target"), F.lit(1.0).alias("sample_weight"),
                                   *noise, (F.col("id") % 2 * 5.0).alias("z_signal"))
    kept = models.select_features(rows, rows.columns[2:], models.SELECTOR_PRESETS["gbt_subsampled"])
    assert len(kept) == 30 and kept[0] == "z_signal"


def test_presets_learn_a_planted_signal_on_held_out_rows(spark):
    # Rows made up for the test: default whenever the first feature is high, the second is noise.
    rows = [(i, float((i * 37) % 100), float((i * 91) % 17), int((i * 37) % 100 >= 70), 1.0) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, x_signal double, x_noise double, target int, sample_weight double")
    train, held_out = df.filter("id % 5 != 0"), df.filter("id % 5 = 0")
    evaluator = BinaryClassificationEvaluator(labelCol="target")
    for name, preset in models.SWEEP_PRESETS.items():
        model = models.fit_default_model(train, ["x_signal", "x_noise"], preset, seed=1)
        assert evaluator.evaluate(model.transform(held_out)) > 0.95, name


def test_trained_models_beat_chance_on_held_out_loans(spark, sf001):
    report = model_jobs.train_default_models_job(spark, sf001)
    aucs = {(r["model"], r["split"]): r["auc"] for r in report.collect()}
    assert set(aucs) == {(m, s) for m in models.SWEEP_PRESETS for s in ("val", "test")}
    assert all(auc > 0.5 for auc in aucs.values()), aucs
    assert sum(aucs.values()) / len(aucs) > 0.55, aucs


def test_open_loans_are_funded_from_the_safest_on(spark, sf0001):
    rows = model_jobs.fund_open_loans_job(spark, sf0001).orderBy("risk_rank").collect()
    loans = latest_loans(read_loans(spark, sf0001)).filter("loan_status = 'Current'")
    assert sorted(r.id for r in rows) == sorted(r.id for r in loans.select("id").collect())
    assert [r.risk_rank for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.prob, r.id) for r in rows] == sorted((r.prob, r.id) for r in rows)
    rate = rows[0].approval_rate
    funded = int(len(rows) * rate) if rate is not None else 0
    assert [r.funded for r in rows] == [True] * funded + [False] * (len(rows) - funded)


def test_later_payments_do_not_reach_the_features_of_an_open_loan(spark, sf0001):
    loans = latest_loans(read_loans(spark, sf0001)).filter("loan_status = 'Current'")
    later = loans.withColumns({"total_pymnt": F.lit(1.0), "last_pymnt_d": F.lit("Dec-2020"), "last_fico_range_low": F.lit(500.0)})
    _frame, features = model_jobs.prepared_frame(spark, sf0001)
    rows = [models.scoring_frame(cleaning.preprocess(x, is_train=False), features, loans.select(*CATEGORY_COLUMNS)) for x in (loans, later)]
    assert rows[0].exceptAll(rows[1]).count() == 0 and rows[0].count() == loans.count()


def test_nothing_is_funded_without_a_rate(spark, sf0001, tmp_path):
    frame, features = model_jobs.prepared_frame(spark, sf0001)
    small = models.TreePreset(2, 2, 0.3)
    path = str(tmp_path / "models")
    model_jobs.save_models({"one": (models.fit_default_model(frame, features, small), features)}, path)
    rows = frame.select("id", *features).dropDuplicates(["id"])
    out = model_jobs.fund_open_loans(rows, ["one"], path, None)
    assert out.filter("funded or approval_rate is not null or prob is null").count() == 0 and out.count() == rows.count()
    assert model_jobs.fund_open_loans(rows.limit(0), ["one"], path, 0.5).count() == 0


def test_small_fits_take_few_tasks_and_all_rows(spark):
    rows = model_jobs.packed_for_fits(spark.range(1000, numPartitions=40), 8)
    assert rows.rdd.getNumPartitions() == 1 and rows.count() == 1000
    assert model_jobs.packed_for_fits(spark.range(1000, numPartitions=40), 2).rdd.getNumPartitions() == 2


def test_a_task_of_a_fit_takes_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(model_jobs, "ROWS_PER_TASK", 100)
    rows = model_jobs.packed_for_fits(spark.range(3000, numPartitions=2), 3)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 110
    # So many tasks keep the cores busy with one fit; small fits run side by side.
    assert model_jobs.fits_at_once(rows, FEW_RUNS) == 1
    assert model_jobs.fits_at_once(spark.range(10, numPartitions=1), FEW_RUNS) == 8


def test_fits_share_the_cores_while_their_rows_fit_in_memory(spark):
    per_core = model_jobs.HELD_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert model_jobs.fits_at_once(spark.range(100, numPartitions=per_core // 3), FEW_RUNS) == 3
    assert model_jobs.fits_at_once(spark.range(100, numPartitions=per_core), FEW_RUNS) == 1


def test_models_score_the_loans_at_the_same_time(spark, monkeypatch):
    rows = spark.range(40).select("id", (F.col("id") % 2).cast("double").alias("target"), F.lit(1.0).alias("sample_weight"), F.col("id").cast("double").alias("x"))
    model = models.fit_default_model(rows, ["x"], models.TreePreset(1, 1, 0.3))
    write, all_there = model_jobs.write_scores, Barrier(2, timeout=60)

    def together(*args):
        all_there.wait()
        write(*args)

    monkeypatch.setattr(model_jobs, "write_scores", together)
    scored = model_jobs.scores_of({"one": (model, ["x"]), "two": (model, ["x"])}, rows)
    assert {r["model"]: r["count"] for r in scored.groupBy("model").count().collect()} == {"one": 40, "two": 40}


def test_rows_repeat_as_often_as_drawn(spark):
    # Draws made up for the test; loan 3 is in no resample.
    rows = spark.createDataFrame([(1, {0: 2, 1: 1}), (2, {1: 3}), (3, None)], "id long, draws map<int,long>")
    drawn = [sorted(r.id for r in models.repeat_rows(rows, F.col("draws")[run]).collect()) for run in (0, 1)]
    assert drawn == [[1, 1], [1, 2, 2, 2]]


def test_every_candidate_of_the_search_is_judged(spark, sf0001):
    tuned = model_jobs.tune_for_sharpe_job(spark, sf0001, ModelSettings(tuning_trials=1, replicates=2)).collect()
    assert sorted(r.model for r in tuned) == sorted(models.MODEL_NAMES)
    assert all(r.is_best and r.objective > -999 for r in tuned)
