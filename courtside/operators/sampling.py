"""Random selections of training rows: top-n by a random key, Bernoulli
samples and an 80/20 split. Each is one pass with a seeded per-row draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.columns import RANDOM_SEED


def random_rows(df: DataFrame, n: int = 500, seed: int | None = None) -> DataFrame:
    """``min(n, count)`` rows chosen at random.

    Ordering by a random key with a limit plans as a top-n: each task keeps at
    most ``n`` rows and only those are merged, so no full sort or shuffle runs.
    """
    key = F.rand(seed) if seed is not None else F.rand()
    return df.orderBy(key).limit(n)


def bernoulli_sample(df: DataFrame, fraction: float = 0.1, seed: int = RANDOM_SEED) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def random_split_column(test_fraction: float = 0.2, seed: int = RANDOM_SEED):
    """'test' with probability ``test_fraction``, else 'train', drawn per row."""
    return F.when(F.rand(seed) < test_fraction, "test").otherwise("train")


def train_test_split(df: DataFrame, test_fraction: float = 0.2, seed: int = RANDOM_SEED) -> DataFrame:
    """Every row once, with ``split`` set to train or test at random."""
    return df.withColumn("split", random_split_column(test_fraction, seed))
