"""Quality rules: fixed limits, then robust outliers among the statistics of texts.

Each text gives a vector of transformed statistics. For every language and source, the
half of its documents whose covariance has the least determinant tells what is usual
there, however odd up to half of the others are. That half is found in steps: measure
all documents, keep the nearest half, estimate again, until the determinant stops
falling. Documents too far from the usual, by Mahalanobis distance, are rejected.

A step is one aggregate: documents are added up by group and distance, so a group's
estimate comes from a few hundred sums, however many documents it has.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from courtside.llm.tables import read_table
from courtside.llm.words import WORD
from courtside.operators.joins import bounded_broadcast
from courtside.storage import cut_lineage

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
# Differences in the transformed statistics that never matter by themselves: word length
# (logarithm), then shares of symbols, of repeated words and of repeated lines (roots).
TOLERANCE = (0.05, 0.08, 0.15, 0.15)
SIZE = len(TOLERANCE)
# Distances are told apart by a factor of 2 ** (1 / FINENESS).
FINENESS = 8
ESTIMATE = "lang string, source string, start int, center array<double>, inverse array<double>, determinant double"


def repeated_words(words: list[str]) -> int:
    """How many words lie in a run of three that comes again in the text."""
    n, ids = len(words), {}
    if n < 4:
        return 0
    one = np.fromiter((ids.setdefault(w, len(ids)) for w in words), dtype=np.int64, count=n)
    pairs = np.unique(one[:-1] * n + one[1:], return_inverse=True)[1]
    runs, counts = np.unique(pairs[:-1] * n + one[2:], return_inverse=True, return_counts=True)[1:]
    again = counts[runs] > 1
    held = np.zeros(n, dtype=bool)
    for j in range(3):
        held[j : n - 2 + j] |= again
    return int(held.sum())


def count_all(text: str | None) -> tuple[int, ...]:
    """The counts named in COUNTS; a null text has none."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
        repeated_words(words),
    )


COUNT_TYPE = StructType()
for name in COUNTS:
    COUNT_TYPE = COUNT_TYPE.add(name, LongType())


@F.pandas_udf(COUNT_TYPE)
def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(count_all, texts)), columns=COUNTS)


def statistics_vector() -> list[Column]:
    """The transformed statistics, in units of their tolerance."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    found = (
        F.log(F.greatest("word_chars", F.lit(1)) / words), F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_repeat_words") / words), F.sqrt(F.col("n_dup_lines") / lines),
    )
    return [(x / scale).alias(f"x{i}") for i, (x, scale) in enumerate(zip(found, TOLERANCE))]


def chi_square(share: float) -> float:
    """The squared distance below which that share of normal vectors lies (Wilson and Hilferty)."""
    part = 2 / (9 * SIZE)
    return SIZE * (1 - part + NormalDist().inv_cdf(share) * part**0.5) ** 3


def groups_of(rows: DataFrame, least_rows: int) -> DataFrame:
    """(own_lang, own_source, lang, source): what each language and source is judged with.

    One with fewer than ``least_rows`` documents joins the language's other small
    ones (source null), and those join all others if they are too few as well.
    """
    sizes = rows.groupBy(F.col("lang").alias("own_lang"), F.col("source").alias("own_source")).agg(F.count("*").alias("n"))
    small = sizes.where(F.col("n") < least_rows).groupBy("own_lang").agg((F.sum("n") >= least_rows).alias("enough"))
    own = F.col("n") >= least_rows
    return (
        sizes.alias("s")
        .join(small.withColumnRenamed("own_lang", "small_lang"), F.col("own_lang").eqNullSafe(F.col("small_lang")), "left")
        .select(
            "own_lang",
            "own_source",
            F.when(own | F.col("enough"), F.coalesce(F.concat(F.lit("="), "own_lang"), F.lit(""))).otherwise("*").alias("lang"),
            F.when(own, F.coalesce(F.concat(F.lit("="), "own_source"), F.lit(""))).otherwise("*").alias("source"),
        )
    )


def squared_distance() -> Column:
    """From a row's vector to its group's center, by the group's inverse covariance."""
    off = [F.col(f"x{i}") - F.col("center")[i] for i in range(SIZE)]
    return sum(off[i] * off[j] * F.col("inverse")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE))


def sums_by_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per group, start and distance: the number of rows and the sums that moments need."""
    step = F.floor(F.log2(squared_distance() + 1e-3) * FINENESS).cast("int")
    products = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    return (
        rows.join(bounded_broadcast(estimates), ["lang", "source"])
        .groupBy("lang", "source", "start", step.alias("step"))
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(f"x{i}") for i in range(SIZE)]).alias("sums"),
            F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in products]).alias("products"),
        )
    )


def estimate(found: pd.DataFrame, limit: float | None) -> pd.DataFrame:
    """Center and covariance of a group's rows up to the squared distance ``limit``, or of
    its nearest half; what they tolerate adds to the covariance, so it can be inverted."""
    found = found.sort_values("step")
    total = found["n"].cumsum()
    if limit is None:
        last = int((total * 2 >= total.iloc[-1]).to_numpy().argmax())
    else:
        last = max(0, int((found["step"] <= np.floor(np.log2(limit) * FINENESS)).sum()) - 1)
    near = found.iloc[: last + 1]
    n = near["n"].sum()
    center = np.stack(near["sums"]).sum(0) / n
    covariance = np.zeros((SIZE, SIZE))
    covariance[np.triu_indices(SIZE)] = np.stack(near["products"]).sum(0) / n
    covariance = np.triu(covariance) + np.triu(covariance, 1).T - np.outer(center, center) + np.eye(SIZE)
    determinant = float(np.linalg.slogdet(covariance)[1])
    if limit is None:  # half of all rows spread less than all of them
        covariance *= max(1.0, 2 ** (found["step"].iloc[last] / FINENESS) / chi_square(0.5))
    row = [*found.iloc[0][["lang", "source", "start"]], center, np.linalg.inv(covariance).ravel(), determinant]
    return pd.DataFrame([row], columns=[c.split()[0] for c in ESTIMATE.split(", ")])


def usual_statistics(rows: DataFrame, most_steps: int = 30) -> DataFrame:
    """Center and inverse covariance per group of ``rows`` (lang, source, x0, x1, ...).

    The search starts once from the medians and once from the means of each group; the
    lesser determinant counts. What lies within reach of that half, as 97.5 % of normal
    vectors do, gives the final estimate.
    """
    group = rows.groupBy("lang", "source")
    unit = F.array(*[F.lit(float(i == j)) for i in range(SIZE) for j in range(SIZE)])
    starts = group.agg(
        F.array(*[F.percentile_approx(f"x{i}", 0.5) for i in range(SIZE)]).alias("medians"),
        F.array(*[F.avg(f"x{i}") for i in range(SIZE)]).alias("means"),
    )
    estimates = cut_lineage(
        starts.select("lang", "source", F.posexplode(F.array("medians", "means")).alias("start", "center"))
        .withColumn("inverse", unit)
        .withColumn("determinant", F.lit(float("inf")))
    )

    def estimated(limit: float | None) -> DataFrame:
        sums = sums_by_distance(rows, estimates)
        return sums.groupBy("lang", "source", "start").applyInPandas(lambda found: estimate(found, limit), ESTIMATE)

    before = None
    for _ in range(most_steps):
        estimates = cut_lineage(estimated(None))
        now = estimates.agg(F.sum("determinant")).first()[0]
        if now is None or before is not None and before - now < 1e-3:
            break
        before = now
    least = F.min_by(F.struct("start", "center", "inverse"), F.struct("determinant", "start"))
    best = estimates.groupBy("lang", "source").agg(least.alias("best"))
    estimates = cut_lineage(best.select("lang", "source", "best.*"))
    return cut_lineage(estimated(chi_square(0.975)).select("lang", "source", "center", "inverse"))


def judged_documents(
    docs: DataFrame,
    least_words: int = 50,
    most_repeated: float = 0.5,
    one_in: int = 1_000_000,
    least_rows: int = 200,
) -> DataFrame:
    """``docs`` (text, lang, source, ...) without the text, with its counts, ``base_failed``,
    ``distance`` and ``kept``.

    A document fails the fixed limits with fewer than ``least_words`` words, as null and
    empty texts do, or with a larger share of repeated words than ``most_repeated``. Of the others,
    those go that lie as far out as one in ``one_in`` of normally spread ones would;
    ``distance`` is null for those that failed before. Languages and sources may be null.
    Repeated rows count each time; columns named like the new ones are replaced.
    """
    given = [c for c in docs.columns if c != "text"]
    counted = cut_lineage(docs.select(F.struct(*given).alias("given"), text_counts("text").alias("counts")))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = counted.select("given", "counts.*").withColumn("base_failed", failed)
    passed = counted.where(~F.col("base_failed"))
    vectors = passed.select("given.lang", "given.source", *statistics_vector())
    groups = cut_lineage(groups_of(vectors, least_rows))

    def grouped(rows: DataFrame) -> DataFrame:
        own = F.col("own_lang").eqNullSafe(F.col("given.lang")) & F.col("own_source").eqNullSafe(F.col("given.source"))
        return rows.join(bounded_broadcast(groups), own, "left")

    usual = usual_statistics(cut_lineage(grouped(passed).select("lang", "source", *statistics_vector())))
    distance = F.when(~F.col("base_failed"), squared_distance()).alias("distance")
    new = [*COUNTS, "base_failed", "distance", "kept"]
    return (
        grouped(counted)
        .select("given", *COUNTS, "base_failed", "lang", "source", *statistics_vector())
        .join(bounded_broadcast(usual), ["lang", "source"], "left")
        .select("given", *COUNTS, "base_failed", distance)
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= chi_square(1 - 1 / one_in)))
        .select(*[F.col("given")[c].alias(c) for c in given if c not in new], *new)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its counts, whether it fails the fixed limits, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return judged_documents(docs).drop("lang", "source")
