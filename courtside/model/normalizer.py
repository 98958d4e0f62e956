"""Standardization of numeric features with population moments.

Moments are one aggregate pass (``avg`` and ``var_pop``, combined map-side);
the fitted state is one small row per feature, so it is applied as literals
and the standardization stays a native projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.sampling import bernoulli_sample

# Smallest standard deviation used as a divisor, so constant features give 0.
MIN_STDDEV = 1e-7


def complete(features: list[str]) -> Column:
    """True when every feature is neither NULL nor NaN."""
    ok = F.lit(True)
    for f in features:
        ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return ok


def moments(df: DataFrame, features: list[str]) -> DataFrame:
    """(feature, mean, variance, rows) over the complete rows of ``df``."""
    rows = df.where(complete(features))
    wide = rows.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.var_pop(F.col(f).cast("double")).alias(f"v{i}") for i, f in enumerate(features)],
        F.count(F.lit(1)).alias("_n"),
    )
    pairs = ", ".join(f"'{f}', m{i}, v{i}" for i, f in enumerate(features))
    return wide.select(
        F.expr(f"stack({len(features)}, {pairs}) AS (feature, mean, variance)"),
        F.col("_n").alias("rows"),
    )


def sampled_moments(df: DataFrame, features: list[str], fraction: float = 0.1, seed: int = 105) -> DataFrame:
    """Moments from a Bernoulli sample of the labelled complete rows."""
    eligible = df.where(F.col("team_1_won").isNotNull() & complete(features))
    return moments(bernoulli_sample(eligible, fraction, seed), features)


def collect_moments(m: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted state, one (mean, variance) per feature: a few dozen numbers."""
    return {r["feature"]: (r["mean"], r["variance"]) for r in m.collect()}


def standardized(feature: str, mean: float | None, variance: float | None) -> Column:
    """(x - mean) / max(sqrt(variance), 1e-7) as a native expression."""
    if mean is None or variance is None:
        return F.lit(None).cast("double")
    scale = max(variance ** 0.5, MIN_STDDEV)
    return (F.col(feature).cast("double") - F.lit(mean)) / F.lit(scale)


def normalized_array(features: list[str], state: dict[str, tuple[float, float]]) -> Column:
    """Array of standardized features in list order; NULL for incomplete rows."""
    arr = F.array(*[standardized(f, *state.get(f, (None, None))) for f in features])
    return F.when(complete(features), arr)
