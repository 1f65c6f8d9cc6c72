"""Cost-weighted boosted-tree default models on Spark MLlib.

Three presets of ``GBTClassifier`` stand for three tree-learner styles: a
row- and column-subsampled model, a large-leaf model (few, big leaves via a
high minimum leaf size) and a deep model. Fitting is distributed by MLlib;
the driver only sequences fits.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators.categories import CATEGORY_COLUMNS, encode_categories
from lendwise.operators.cleaning import PROTECTED_FINANCE_COLUMNS

# Columns known only after origination or derived from outcomes; never features.
MODEL_LEAKAGE_COLUMNS = [
    "actual_irr", "roi_pct", "risk_free_rate", "int_rate_spread",
    "duration_years", "weight_loss", "weight_profit",
    "last_fico_range_high", "last_fico_range_low", "last_pymnt_amnt",
    "recoveries", "collection_recovery_fee", "total_rec_prncp", "total_rec_int",
]
META_COLUMNS = ["target", "sample_weight"]
# Stand-in for a missing feature value: trees split it off like any low value.
MISSING_VALUE = -999_999.0
MODEL_NAMES = ("gbt_subsampled", "gbt_large_leaf", "gbt_deep")
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class TreePreset:
    """One ``GBTClassifier`` setting."""

    max_iter: int
    max_depth: int
    step_size: float
    subsampling_rate: float = 1.0
    feature_subset: str = "all"
    min_instances: int = 1

    def estimator(self, seed: int = 42) -> GBTClassifier:
        return GBTClassifier(
            featuresCol="features", labelCol="target", weightCol="sample_weight",
            maxIter=self.max_iter, maxDepth=self.max_depth, stepSize=self.step_size,
            subsamplingRate=self.subsampling_rate, featureSubsetStrategy=self.feature_subset,
            minInstancesPerNode=self.min_instances, seed=seed,
        )


def _depth_for_leaves(leaves: int) -> int:
    return int(math.ceil(math.log2(leaves)))


# Every level of a tree is a distributed job, so the presets take few trees and large steps.
# Settings of the approval-rate study.
SWEEP_PRESETS: Mapping[str, TreePreset] = {
    "gbt_subsampled": TreePreset(20, 5, 0.2, 0.874, "0.617", 6),
    "gbt_large_leaf": TreePreset(20, _depth_for_leaves(66), 0.2, min_instances=109),
    "gbt_deep": TreePreset(20, 8, 0.15, min_instances=20),
}
# Settings of the repeated hold-out study, which fits each of them once per run.
ROBUSTNESS_PRESETS: Mapping[str, TreePreset] = {
    "gbt_subsampled": TreePreset(10, 4, 0.3, 0.854, "0.794", 6),
    "gbt_large_leaf": TreePreset(10, 5, 0.3, min_instances=98),
    "gbt_deep": TreePreset(10, 6, 0.2, min_instances=20),
}
# Trees that predict a loan's return instead of its default.
RETURN_PRESET = TreePreset(20, 5, 0.2, min_instances=50)
# Small models used only to rank features.
SELECTOR_PRESETS: Mapping[str, TreePreset] = {
    "gbt_subsampled": TreePreset(10, 4, 0.3),
    "gbt_large_leaf": TreePreset(10, _depth_for_leaves(31), 0.3),
    "gbt_deep": TreePreset(10, 6, 0.3),
}
# Search ranges per preset family: (trees), (depth), (rate), plus family-specific.
SEARCH_SPACE: Mapping[str, Mapping[str, tuple]] = {
    "gbt_subsampled": {"max_iter": (8, 16), "max_depth": (4, 6), "step_size": (0.1, 0.4),
                       "subsampling_rate": (0.7, 0.9), "feature_subset": (0.6, 0.8), "min_instances": (3, 7)},
    "gbt_large_leaf": {"max_iter": (8, 16), "leaves": (20, 60), "step_size": (0.1, 0.4),
                       "min_instances": (70, 120)},
    "gbt_deep": {"max_iter": (8, 16), "max_depth": (6, 8), "step_size": (0.1, 0.3)},
}


def feature_columns(frame: DataFrame, allow: Sequence[str] | None = None) -> list[str]:
    """Numeric columns that may be features: not leaking, not finance columns
    (except ``term``), not label or weight; optionally limited to ``allow``."""
    excluded = set(MODEL_LEAKAGE_COLUMNS) | set(PROTECTED_FINANCE_COLUMNS) | set(META_COLUMNS)
    excluded.discard("term")
    numeric = [f.name for f in frame.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    cols = [c for c in numeric if c not in excluded]
    if allow is not None:
        allowed = set(allow)
        cols = [c for c in cols if c in allowed]
    return cols


def model_frame(enriched: DataFrame, allow: Sequence[str] | None = None,
                fit_categories_on: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Features, label, weight and metadata for training; rows without an issue
    date are dropped. Category columns become ordinal codes first. Missing
    feature values become :data:`MISSING_VALUE`."""
    coded = encode_categories(enriched, CATEGORY_COLUMNS, fit_on=fit_categories_on)
    dated = coded.filter(F.col("issue_date").isNotNull())
    if "sample_weight" not in dated.columns:
        dated = dated.withColumn("sample_weight", F.lit(1.0))
    features = feature_columns(dated, allow)
    amount = F.coalesce(F.col("loan_amnt"), F.col("funded_amnt")) if "loan_amnt" in dated.columns \
        else F.col("funded_amnt")
    delivered = ["loaded_at"] if "loaded_at" in dated.columns else []
    frame = dated.withColumns(_filled(features)).select(
        "id", *delivered, "issue_date", F.col("target").cast("double").alias("target"), "sample_weight",
        "actual_irr", "risk_free_rate", amount.alias("amount"), *features,
    )
    return frame, features


def _filled(features: Sequence[str]) -> dict[str, Column]:
    return {c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING_VALUE)) for c in features}


def labeled_frame(loans: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Features, label, weight and the columns ``keep`` of cleaned, weighted loans, with categories coded by these loans alone."""
    coded = encode_categories(loans, CATEGORY_COLUMNS)
    features = feature_columns(coded)
    return coded.withColumns(_filled(features)).select(
        F.col("target").cast("double").alias("target"), "sample_weight", *keep, *features), features


def scoring_frame(loans: DataFrame, features: Sequence[str], fit_categories_on: DataFrame) -> DataFrame:
    """``id`` and features of cleaned loans without a label, coded as in the :func:`model_frame`
    whose categories were fitted on the same rows."""
    coded = encode_categories(loans, CATEGORY_COLUMNS, fit_on=fit_categories_on)
    return coded.withColumns(_filled(features)).select("id", *features)


def fit_default_model(train: DataFrame, features: Sequence[str], preset: TreePreset, seed: int = 42) -> PipelineModel:
    """Fit a weighted GBT on ``train`` (a :func:`model_frame`)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, preset.estimator(seed)]).fit(train)


def fit_return_model(train: DataFrame, features: Sequence[str], label: str, preset: TreePreset, seed: int = 42) -> PipelineModel:
    """Fit boosted regression trees that predict the column ``label``, such as a return, from the features."""
    trees = GBTRegressor(
        featuresCol="features", labelCol=label, maxIter=preset.max_iter, maxDepth=preset.max_depth, stepSize=preset.step_size,
        subsamplingRate=preset.subsampling_rate, featureSubsetStrategy=preset.feature_subset, minInstancesPerNode=preset.min_instances, seed=seed)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, trees]).fit(train)


def score_loans(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """``(model, id, prob)``: the default probability of every row."""
    scored = model.transform(rows)
    return scored.select(F.lit(name).alias("model"), "id",
                         vector_to_array(F.col("probability"))[1].alias("prob"))


def feature_importance(spark: SparkSession, model: PipelineModel, features: Sequence[str],
                       name: str | None = None) -> DataFrame:
    """``(feature, importance)`` sorted by importance, then name."""
    tree = model.stages[-1]
    values = tree.featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(features, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    if name is not None:
        df = df.withColumn("model", F.lit(name))
    return df.orderBy(F.col("importance").desc(), F.col("feature").asc())


def select_features(train: DataFrame, features: Sequence[str], preset: TreePreset, top_n: int = 30,
                    seed: int = 42) -> list[str]:
    """With more than ``top_n`` candidates, the ``top_n`` most important under a
    small weighted model fitted on ``train``; otherwise all of them."""
    if len(features) <= top_n:
        return list(features)
    model = fit_default_model(train, features, preset, seed)
    values = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(features, values), key=lambda fv: (-fv[1], fv[0]))
    return [f for f, _ in ranked[:top_n]]


def candidate_settings(family: str, trials: int, seed: int = 42) -> list[TreePreset]:
    """Seeded random candidates from the family's search space."""
    import numpy as np

    space = SEARCH_SPACE[family]
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        trees = int(rng.integers(space["max_iter"][0], space["max_iter"][1] + 1))
        rate = float(rng.uniform(*space["step_size"]))
        if family == "gbt_subsampled":
            out.append(TreePreset(trees, int(rng.integers(space["max_depth"][0], space["max_depth"][1] + 1)), rate,
                                  float(rng.uniform(*space["subsampling_rate"])),
                                  f"{float(rng.uniform(*space['feature_subset'])):.3f}",
                                  int(rng.integers(space["min_instances"][0], space["min_instances"][1] + 1))))
        elif family == "gbt_large_leaf":
            leaves = int(rng.integers(space["leaves"][0], space["leaves"][1] + 1))
            out.append(TreePreset(trees, _depth_for_leaves(leaves), rate,
                                  min_instances=int(rng.integers(space["min_instances"][0],
                                                                 space["min_instances"][1] + 1))))
        else:
            out.append(TreePreset(trees, int(rng.integers(space["max_depth"][0], space["max_depth"][1] + 1)), rate))
    return out


def expand_multiplicity(rows: DataFrame, bank: DataFrame) -> DataFrame:
    """Rows repeated by their resample multiplicity (leaf-size limits count
    rows, not weight, so repeats are materialized)."""
    return repeat_rows(rows.join(bank.select("id", "multiplicity"), "id"), F.col("multiplicity")).drop("multiplicity")


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Each row as often as ``times`` says; none where it is null."""
    drawn = rows.filter(times > 0)
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), times.cast("int")))).drop("_copy")
