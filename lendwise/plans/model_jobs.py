"""Jobs that train, tune and evaluate the default models on enriched loans.

The sizes of the study come from a :class:`ModelSettings`: ten tuning trials per model and one
hundred hold-out runs. Independent fits run side by side, and each writes its scores to its own folder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.operators import cleaning, models, portfolio, recommend, runs, sampling
from lendwise.operators.categories import CATEGORY_COLUMNS
from lendwise.operators.ranking import exact_rank
from lendwise.operators.snapshots import latest_loans
from lendwise.plans.enrich_jobs import enriched_loans
from lendwise.session import cut_lineage, new_run_dir, stored_table
from lendwise.sources.reports import write_report_tables
from lendwise.sources.tables import read_loans

#: Models whose mean probability is the soft vote.
VOTERS = ("gbt_large_leaf", "gbt_deep")
SCORES = "run int, model string, id long, prob double"
#: Training rows that one task of a fit takes, unless more tasks are needed to keep all cores busy.
ROWS_PER_TASK = 200_000
#: Tasks per core whose rows the fits that run side by side may hold in memory.
HELD_TASKS_PER_CORE = 6


@dataclass(frozen=True)
class ModelSettings:
    holdout_runs: int = 100
    tuning_trials: int = 10
    replicates: int = 1
    top_n_features: int = 30
    sharpe_k: float = 0.15
    seed: int = 42
    parallel_fits: int = 8


STUDY = ModelSettings()


def prepared_frame(spark: SparkSession, folder: str, seed: int = 42) -> tuple[DataFrame, list[str]]:
    """Stored model frame of the enriched loans with a ``split`` column: an out-of-time test set and
    a seeded train/validation split of the rest."""
    enriched = enriched_loans(spark, folder, write_store=False)
    frame, features = models.model_frame(enriched, fit_categories_on=read_loans(spark, folder).select(*CATEGORY_COLUMNS))
    # Repeated rows of one loan share an id; split labels are assigned per id.
    ids = frame.groupBy("id").agg(F.min("issue_date").alias("issue_date"))
    split = sampling.train_val_test_split(ids, seed).select("id", "split")
    return stored_table(frame.join(split, "id"), "model_frame"), features


def side_by_side(spark: SparkSession, tasks: Sequence[Callable[[], object]], threads: int) -> list:
    """Results of ``tasks`` in order, several at a time: one fit rarely keeps a cluster busy."""
    with ThreadPool(threads) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(t) for t in tasks], chunksize=1)


def packed_for_fits(rows: DataFrame, fits: int) -> DataFrame:
    """``rows`` in as few partitions as keep all cores busy while ``fits`` models learn from them side by side.

    A fit runs a job for each level of each tree, and every task of a job costs time beside its rows. But a
    fit also keeps its rows in memory, in a form several times their stored size, so partitions with more than
    :data:`ROWS_PER_TASK` rows are dealt out anew and stored once for all fits.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n = rows.count()
    if n > ROWS_PER_TASK * rows.rdd.getNumPartitions():
        return cut_lineage(rows.repartition(math.ceil(n / ROWS_PER_TASK)))
    return rows.coalesce(max(math.ceil(n / ROWS_PER_TASK), math.ceil(cores / fits)))


def fits_at_once(train: DataFrame, settings: ModelSettings) -> int:
    """How many models learn from ``train`` side by side.

    A fit runs hundreds of short jobs and leaves cores idle between them, which other fits use. But each fit holds
    all its rows in memory, so together they may hold those of :data:`HELD_TASKS_PER_CORE` tasks per core, and
    models learn from a larger table one after another.
    """
    tasks = HELD_TASKS_PER_CORE * train.sparkSession.sparkContext.defaultParallelism
    return max(1, min(settings.parallel_fits, tasks // max(1, train.rdd.getNumPartitions())))


def chosen_features(train: DataFrame, features: list[str], settings: ModelSettings) -> dict[str, list[str]]:
    """Per model, the features that its small selector model keeps."""
    return dict(zip(models.MODEL_NAMES, side_by_side(train.sparkSession, [
        lambda name=name: models.select_features(train, features, models.SELECTOR_PRESETS[name],
                                                 settings.top_n_features, settings.seed)
        for name in models.MODEL_NAMES], fits_at_once(train, settings))))


def train_models(frame: DataFrame, features: list[str], settings: ModelSettings,
                 presets: Mapping[str, models.TreePreset] = models.SWEEP_PRESETS,
                 ) -> dict[str, tuple[PipelineModel, list[str]]]:
    """Per preset: the model fitted on the train split, and the features chosen there."""
    return fit_models(packed_for_fits(frame.filter(F.col("split") == "train"), len(presets)), features, settings, presets)


def fit_models(train: DataFrame, features: list[str], settings: ModelSettings,
               presets: Mapping[str, models.TreePreset]) -> dict[str, tuple[PipelineModel, list[str]]]:
    """Per preset: the model fitted on ``train``, which is :func:`packed_for_fits`, and the features chosen there."""
    chosen = chosen_features(train, features, settings)
    fitted = side_by_side(train.sparkSession, [
        lambda name=name: models.fit_default_model(train, chosen[name], presets[name], settings.seed)
        for name in presets], fits_at_once(train, settings))
    return {name: (model, chosen[name]) for name, model in zip(presets, fitted)}


def scores_of(fitted: Mapping[str, tuple[PipelineModel, list[str]]], rows: DataFrame) -> DataFrame:
    """``(model, id, prob)`` of every row under every model, stored."""
    path = new_run_dir(rows.sparkSession, "scores")
    side_by_side(rows.sparkSession, [lambda name=name, model=model: write_scores(model, rows, name, 0, path)
                                     for name, (model, _features) in fitted.items()], max(1, len(fitted)))
    return _read_scores(rows.sparkSession, path).drop("run")


def write_scores(model: PipelineModel, rows: DataFrame, name: str, run: int, path: str) -> None:
    scored = models.score_loans(model, rows, name).select(F.lit(run).alias("run"), "model", "id", "prob")
    scored.write.parquet(f"{path}/{name}-{run}")


def _read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORES).parquet(f"{path}/*")


def newest_rows(frame: DataFrame, *splits: str) -> DataFrame:
    """One row per loan of the given splits, its newest delivery; stored."""
    return stored_table(latest_loans(frame.filter(F.col("split").isin(*splits))), "newest_rows")


def _with_returns(scored: DataFrame, rows: DataFrame, *extra: str) -> DataFrame:
    return scored.join(rows.select("id", "actual_irr", "risk_free_rate", "amount", *extra), "id")


def model_frame_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training frame: id, issue date, label, weight, metadata and features."""
    frame, _features = prepared_frame(spark, folder)
    return frame


def fit_default_model_job(spark: SparkSession, folder: str, preset_name: str = "gbt_subsampled",
                          settings: ModelSettings = STUDY) -> DataFrame:
    """Fit one preset on the training loans; report its size and train AUC."""
    frame, features = prepared_frame(spark, folder)
    train = frame.filter(F.col("split") == "train")
    model = models.fit_default_model(train, features, models.SWEEP_PRESETS[preset_name], settings.seed)
    auc = BinaryClassificationEvaluator(labelCol="target", weightCol="sample_weight").evaluate(model.transform(train))
    return spark.createDataFrame(
        [(preset_name, train.count(), len(features), model.stages[-1].getNumTrees, float(auc))],
        "model string, n_train bigint, n_features int, n_trees int, train_auc double",
    )


def score_loans_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY) -> DataFrame:
    """Default probability of every loan, finished or still open, under each of the three fitted
    models; a loan is scored from its newest delivery."""
    frame, features = prepared_frame(spark, folder)
    loans = read_loans(spark, folder)
    newest = cleaning.preprocess(latest_loans(loans), is_train=False)
    rows = stored_table(models.scoring_frame(newest, features, loans.select(*CATEGORY_COLUMNS)), "loans_to_score")
    return scores_of(train_models(frame, features, settings), rows)


def feature_importance_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY,
                           top_n: int = 30) -> DataFrame:
    """Importance of every feature per model, with its rank and a top-N flag."""
    frame, features = prepared_frame(spark, folder)
    return importance_tables(spark, train_models(frame, features, settings), top_n)


def importance_tables(spark: SparkSession, fitted: Mapping[str, tuple[PipelineModel, list[str]]],
                      top_n: int = 30) -> DataFrame:
    """Ranked feature importance of all ``fitted`` models."""
    tables = [models.feature_importance(spark, model, chosen, name) for name, (model, chosen) in fitted.items()]
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = reduce(DataFrame.unionByName, tables).withColumn("rank", F.row_number().over(w))
    return ranked.select("model", "feature", "importance", "rank", (F.col("rank") <= top_n).alias("in_top"))


def importance_reports(spark: SparkSession, fitted: Mapping[str, tuple[PipelineModel, list[str]]],
                       top_n: int = 30) -> dict[str, DataFrame]:
    """Per model, its features by importance in full and the first ``top_n``."""
    full = {name: models.feature_importance(spark, model, chosen) for name, (model, chosen) in fitted.items()}
    return {f"{name}_feature_importance_full": table for name, table in full.items()} | {
        f"{name}_feature_importance_top{top_n}": table.limit(top_n) for name, table in full.items()}


def validation_losses(model: PipelineModel, rows: DataFrame) -> list[float]:
    """Mean log loss of ``rows`` after each tree of the model, from one pass; every loan counts alike."""
    assembler, trees = model.stages
    # The loss that trees report is twice the negative logarithm of the true class's probability.
    return [loss / 2 for loss in trees.evaluateEachIteration(assembler.transform(rows.withColumn("sample_weight", F.lit(1.0))))]


def choose_tree_count(frame: DataFrame, features: list[str], path: str, settings: ModelSettings = STUDY,
                      presets: Mapping[str, models.TreePreset] = models.SWEEP_PRESETS, stopped: Sequence[str] = ("gbt_deep",)) -> DataFrame:
    """``(model, n_trees, val_loss, is_kept)`` for every number of trees of every model.

    Models named in ``stopped`` keep the number with the least loss on the validation loans, on ties the
    fewest; the others keep all their trees. Each model is saved under ``path`` with the trees that it keeps.
    """
    val, train = newest_rows(frame, "val"), frame.filter(F.col("split") == "train")
    schema = "model string, n_trees int, val_loss double, is_kept boolean"
    least, most = train.agg(F.min("target"), F.max("target")).first()
    if val.isEmpty() or least == most:
        return frame.sparkSession.createDataFrame([], schema)
    train = packed_for_fits(train, len(presets))
    rows, kept = [], {}
    for name, (model, chosen) in fit_models(train, features, settings, presets).items():
        losses = validation_losses(model, val)
        best = losses.index(min(losses)) + 1 if name in stopped else len(losses)
        if best < len(losses):
            # Trees are grown one after another from the seed, so a shorter fit gives the same first ones.
            model = models.fit_default_model(train, chosen, replace(presets[name], max_iter=best), settings.seed)
        kept[name] = model, chosen
        rows += [(name, n, loss, n == best) for n, loss in enumerate(losses, 1)]
    save_models(kept, path)
    return frame.sparkSession.createDataFrame(rows, schema)


def choose_tree_count_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY) -> DataFrame:
    """Follow each model's validation loss tree by tree, and stop ``gbt_deep`` where it is best."""
    frame, features = prepared_frame(spark, folder)
    return choose_tree_count(frame, features, new_run_dir(spark, "models"), settings)


def select_features_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY) -> DataFrame:
    """Features kept per model by the small selector model (all when few)."""
    frame, features = prepared_frame(spark, folder)
    chosen = chosen_features(frame.filter(F.col("split") == "train"), features, settings)
    rows = [(name, f, i + 1) for name, kept in chosen.items() for i, f in enumerate(kept)]
    return spark.createDataFrame(rows, "model string, feature string, rank int")


def train_default_models_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY) -> DataFrame:
    """Fit the three models on the train split; report validation and test
    AUC and top-15% Sharpe."""
    frame, features = prepared_frame(spark, folder)
    fitted = train_models(frame, features, settings)
    held_out = newest_rows(frame, "val", "test")
    scored = stored_table(_with_returns(scores_of(fitted, held_out), held_out, "target", "split"), "held_out_scores")
    evaluator = BinaryClassificationEvaluator(labelCol="target", rawPredictionCol="prob")
    rows = [
        (name, split, len(chosen),
         float(evaluator.evaluate(scored.filter((F.col("model") == name) & (F.col("split") == split)))))
        for name, (_model, chosen) in fitted.items() for split in ("val", "test")
    ]
    aucs = spark.createDataFrame(rows, "model string, split string, n_features int, auc double")
    ranked = portfolio.rank_by_risk(scored, ["model", "split"])
    sharpe = portfolio.topk_sharpe(ranked, settings.sharpe_k, ["model", "split"])
    return aucs.join(sharpe, ["model", "split"], "left")


def tune_for_sharpe_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY,
                        penalty: float = 0.0) -> DataFrame:
    """Seeded search per model: each candidate is fitted on its block-bootstrap
    resamples of the train split and judged by top-15% Sharpe on validation;
    objective = mean - penalty * sample std over replicates (-999 if unusable)."""
    frame, features = prepared_frame(spark, folder)
    train, val = newest_rows(frame, "train"), newest_rows(frame, "val")
    bank = stored_table(sampling.bootstrap_bank(train.select("id", "issue_date"), settings.tuning_trials,
                                                settings.replicates, settings.seed), "bootstrap_bank")
    chosen = chosen_features(train, features, settings)
    # Every resample's draws stand beside the loan, so a fit reads its sample without joining.
    number = F.col("trial") * settings.replicates + F.col("replicate")
    draws = bank.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct(number, "multiplicity"))).alias("draws"))
    train = packed_for_fits(stored_table(train.join(draws, "id"), "drawn_loans"), settings.parallel_fits)
    candidates = {name: models.candidate_settings(name, settings.tuning_trials, settings.seed)
                  for name in models.MODEL_NAMES}
    path = new_run_dir(spark, "tuning_scores")

    def fit(name: str, trial: int, replicate: int) -> None:
        run = trial * settings.replicates + replicate
        sample = models.repeat_rows(train, F.col("draws")[run])
        model = models.fit_default_model(sample, chosen[name], candidates[name][trial], settings.seed)
        write_scores(model, val, name, run, path)

    # The deepest trees take longest, so they start first.
    side_by_side(spark, [lambda n=name, t=trial, r=rep: fit(n, t, r) for name in reversed(models.MODEL_NAMES)
                         for trial in range(settings.tuning_trials) for rep in range(settings.replicates)],
                 fits_at_once(train, settings))
    ranked = portfolio.rank_by_risk(_with_returns(_read_scores(spark, path), val), ["model", "run"])
    sharpe = portfolio.topk_sharpe(ranked, settings.sharpe_k, ["model", "run"])
    objective = sharpe.groupBy("model", F.floor(F.col("run") / settings.replicates).cast("int").alias("trial")).agg(
        F.avg("sharpe").alias("mean_sharpe"),
        F.coalesce(F.stddev_samp("sharpe"), F.lit(0.0)).alias("std_sharpe"),
    ).withColumn(
        "objective",
        F.coalesce(F.col("mean_sharpe") - F.lit(penalty) * F.col("std_sharpe"), F.lit(-999.0)),
    )
    params = spark.createDataFrame(
        [(name, t, p.max_iter, p.max_depth, p.step_size, p.subsampling_rate, p.feature_subset, p.min_instances)
         for name, presets in candidates.items() for t, p in enumerate(presets)],
        "model string, trial int, max_iter int, max_depth int, step_size double, subsampling_rate double, "
        "feature_subset string, min_instances int",
    )
    w = Window.partitionBy("model").orderBy(F.col("objective").desc(), F.col("trial").asc())
    return params.join(objective, ["model", "trial"], "left").withColumn(
        "is_best", F.row_number().over(w) == 1
    )


def repeated_holdout(frame: DataFrame, features: list[str], settings: ModelSettings) -> DataFrame:
    """Run table ``(run, model, n_selected, sharpe, mean/std of excess and IRR)``.

    The latest 20% of loans are a fixed test set. Features are chosen once;
    each run re-splits the pool with stratification (seed 42 + run), refits the
    three robustness presets on its train part and scores the test set. A soft
    vote of two members and the buy-everything benchmark are added per run.
    """
    spark = frame.sparkSession
    pool, test = frame.filter(F.col("split") != "test"), newest_rows(frame, "test")
    chosen = chosen_features(pool, features, settings)
    # All splits are drawn in one pass; a run then only filters the stored pool.
    held = sampling.stratified_split(pool.groupBy("id").agg(F.max("target").alias("target")), seed=settings.seed,
                                     repeats=settings.holdout_runs).filter(F.col("split") == "val")
    held = held.groupBy("id").agg(F.collect_set("run").alias("held_runs"))
    pool = packed_for_fits(stored_table(pool.join(held, "id", "left"), "holdout_pool"), settings.parallel_fits)
    path = new_run_dir(spark, "holdout_scores")

    def fit(run: int, name: str) -> None:
        train = pool.filter(~F.coalesce(F.array_contains("held_runs", run), F.lit(False)))
        model = models.fit_default_model(train, chosen[name], models.ROBUSTNESS_PRESETS[name], settings.seed)
        write_scores(model, test, name, run, path)

    side_by_side(spark, [lambda r=run, n=name: fit(r, n) for run in range(settings.holdout_runs)
                         for name in models.ROBUSTNESS_PRESETS], fits_at_once(pool, settings))
    scored_runs = _read_scores(spark, path)
    vote = scored_runs.filter(F.col("model").isin("gbt_large_leaf", "gbt_deep")).groupBy("run", "id").agg(
        F.avg("prob").alias("prob"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") == 2).select("run", F.lit("soft_vote").alias("model"), "id", "prob")
    rows = _with_returns(scored_runs.unionByName(vote), test)
    ranked = portfolio.rank_by_risk(rows, ["run", "model"])
    stats = portfolio.topk_return_stats(ranked, settings.sharpe_k, ["run", "model"])
    bench = portfolio.buy_all_benchmark(test.filter(F.col("actual_irr").isNotNull()))
    # The benchmark is the same in every run: one row repeated per run.
    bench_rows = bench.withColumn(
        "run", F.explode(F.sequence(F.lit(0), F.lit(settings.holdout_runs - 1)))
    ).select(
        "run", F.lit("buy_all").alias("model"), F.col("n_loans").alias("n_selected"),
        "sharpe", "mean_excess", "std_excess", "mean_irr", "std_irr",
    )
    return stats.unionByName(bench_rows)


def repeated_holdout_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY) -> DataFrame:
    """Stratified resplits, refits and top-15% return stats on the latest loans."""
    frame, features = prepared_frame(spark, folder)
    return repeated_holdout(frame, features, settings)


def robustness_report_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY) -> DataFrame:
    """Repeated hold-out runs, then leaderboard, run summaries and wide run
    tables written as CSV under a new run folder; returns the written tables."""
    frame, features = prepared_frame(spark, folder)
    run_table = cut_lineage(repeated_holdout(frame, features, settings))
    tables = {
        "run_metrics": run_table,
        "stability_leaderboard": runs.stability_leaderboard(run_table),
        "run_summaries": runs.run_summaries(run_table),
        "runs_wide_sharpe": runs.reshape_runs_wide(run_table, "sharpe"),
        "runs_wide_mean_excess": runs.reshape_runs_wide(run_table, "mean_excess"),
        "runs_wide_std_excess": runs.reshape_runs_wide(run_table, "std_excess"),
        "runs_wide_mean_irr": runs.reshape_runs_wide(run_table, "mean_irr"),
        "runs_wide_std_irr": runs.reshape_runs_wide(run_table, "std_irr"),
    }
    return write_report_tables(spark, tables, new_run_dir(spark, "robustness_report"))


def approval_tables(frame: DataFrame, fitted: Mapping[str, tuple[PipelineModel, list[str]]]) -> dict[str, DataFrame]:
    """Curves and recommendations of the validation loans under the ``fitted`` models and their soft vote."""
    val = newest_rows(frame, "val")
    scored = scores_of(fitted, val)
    vote = portfolio.soft_vote(scored.withColumn("scored_at", F.lit(0)))
    all_scores = scored.unionByName(vote).withColumn("scored_at", F.lit(0))
    meta = val.select("id", "actual_irr", "risk_free_rate", "amount")
    aligned = cut_lineage(portfolio.align_predictions(all_scores, meta))
    curve = cut_lineage(portfolio.approval_sweep(portfolio.rank_by_risk(aligned)))
    scored_curve = recommend.composite_score(curve)
    rec = recommend.recommend_per_model(scored_curve, aligned.select("model").distinct())
    cross = recommend.cross_model_curve(scored_curve)
    return {
        "approval_sweep": curve,
        "composite_score": scored_curve,
        "recommend_per_model": rec,
        "cross_model_curve": cross,
        "recommend_global": recommend.recommend_global(cross),
        "curve_peaks": recommend.curve_peaks(curve, rec),
        "curve_snapshots": recommend.curve_snapshots(curve, scored_curve),
    }


def approval_report_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY) -> DataFrame:
    """Score validation loans with three models and a soft vote, sweep approval
    rates, recommend rates and write the report tables; returns the written tables."""
    frame, features = prepared_frame(spark, folder)
    fitted = train_models(frame, features, settings)
    tables = approval_tables(frame, fitted) | {"feature_importance": importance_tables(spark, fitted)}
    return write_report_tables(spark, tables, new_run_dir(spark, "approval_report"))


def save_models(fitted: Mapping[str, tuple[PipelineModel, list[str]]], path: str) -> None:
    """Save each model under ``path`` by its name; an existing one is an error."""
    for name, (model, _features) in fitted.items():
        model.save(f"{path}/{name}")


def fund_open_loans(loans: DataFrame, names: Sequence[str], path: str, approval_rate: float | None) -> DataFrame:
    """``(id, prob, risk_rank, approval_rate, funded)``: the safest share of ``loans`` (``id`` and features) is funded.

    ``prob`` is the mean default probability of the models ``names`` saved under ``path``. Loans rank by it, ties by
    id, and the first ``floor(N * approval_rate)`` are funded; none without a rate.
    """
    scored = loans
    for name in names:
        scored = PipelineModel.load(f"{path}/{name}").transform(scored).withColumn(
            name, vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")
    mean = sum((F.col(name) for name in names), F.lit(0.0)) / len(names)
    ranked = exact_rank(stored_table(scored.select("id", mean.alias("prob")), "open_loan_scores"), ["prob", "id"], rank_col="place")
    rate = F.lit(approval_rate).cast("double")
    return ranked.select("id", "prob", (F.col("place") + 1).alias("risk_rank"), rate.alias("approval_rate"),
                         F.coalesce(F.col("place") < F.floor(F.col("place_n") * rate), F.lit(False)).alias("funded"))


def fund_open_loans_job(spark: SparkSession, folder: str, settings: ModelSettings = STUDY) -> DataFrame:
    """Score the loans that are still open and choose which to fund.

    The models learn from finished loans only and are saved; the rate is the one recommended for all
    models on the validation loans. Open loans are prepared like the training table, from what was
    known when they were issued, and scored by the saved models.
    """
    frame, features = prepared_frame(spark, folder)
    fitted = train_models(frame, features, settings)
    path = new_run_dir(spark, "models")
    save_models({name: fitted[name] for name in VOTERS}, path)
    best = approval_tables(frame, fitted)["recommend_global"].first()
    loans = read_loans(spark, folder)
    still_open = latest_loans(loans).filter(F.col("loan_status") == "Current")
    rows = models.scoring_frame(cleaning.preprocess(still_open, is_train=False), features, loans.select(*CATEGORY_COLUMNS))
    return fund_open_loans(stored_table(rows, "open_loans"), VOTERS, path, best and best["global_k_input"])
