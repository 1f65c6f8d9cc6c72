"""Cost-sensitive training weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import clip
from lendwise.operators.quantiles import exact_median

DEFAULT_PENALTY = 1.5


def cost_weights(rows: DataFrame, target_col: str = "target", amount_col: str | None = "loan_amnt",
                 penalty: float = DEFAULT_PENALTY, fit_on: DataFrame | None = None,
                 out_col: str = "sample_weight") -> DataFrame:
    """Weights that penalize defaults by log loan size, normalized to mean one.

    ``a = max(0, amount)`` with null as 0; ``m`` is the exact median of ``a``
    (1 when not positive). A default weighs ``penalty * clip(ln(1+a)/ln(1+m),
    0.5, 2)`` (a flat ``penalty`` without an amount column); other rows weigh 1.
    The median and the mean are evaluated once, as scalars, before the weights
    are attached. The median is a distributed exact order statistic, so no task
    holds every distinct amount and a hot amount collapses map-side.
    """
    basis = rows if fit_on is None else fit_on
    is_default = F.col(target_col) == 1
    if amount_col is not None and amount_col in rows.columns:
        amt = F.greatest(F.lit(0.0), F.coalesce(F.col(amount_col).cast("double"), F.lit(0.0)))
        median = exact_median(basis, amt)
        m = float(median) if median is not None and median > 0 else 1.0
        scaled = clip(F.log1p(amt) / F.lit(math.log1p(m)), 0.5, 2.0)
        raw = F.when(is_default, F.lit(penalty) * scaled).otherwise(F.lit(1.0))
    else:
        raw = F.when(is_default, F.lit(penalty)).otherwise(F.lit(1.0))
    with_raw = rows.withColumn("_raw_weight", raw)
    mean_raw = with_raw.select(F.avg("_raw_weight")).first()[0]
    return with_raw.withColumn(out_col, F.col("_raw_weight") / F.lit(float(mean_raw or 1.0))).drop("_raw_weight")
