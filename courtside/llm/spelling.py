"""Spelling variants: words that differ by one letter, and the form each stands for.

Two words one edit apart share the first or the last half of the shorter one, so
words meet in blocks of one half and two adjacent lengths. Within a block, a Gram
matrix of letter counts gives all squared distances at once: one edit changes them by
at most two. What stays is verified letter by letter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_table
from courtside.operators.joins import bounded_broadcast
from courtside.storage import cut_lineage

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters are counted in this many places; letters that share one only bring words closer.
LETTER_PLACES = 64
# Counts stop here, so that squared distances are exact; this too only brings words closer.
MOST_LETTERS = 255
# Words of a block that meet in one matrix; larger blocks are cut into parts.
PART_WORDS = 2048
# Rows of one matrix product.
MATRIX_ROWS = 1024


def text_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """(doc_id, word) for every run of at least ``shortest`` Latin letters, A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, SMALL))


def halves(word: Column) -> Column:
    """What a word shares with those one edit apart: for its own length and the one below
    as the shorter one's, the first and the last half of that length."""
    length = F.char_length(word)
    found = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        found += [
            F.struct(shorter.alias("shorter"), F.lit(side).alias("side"), F.call_function(side, word, half).alias("half"))
            for side in ("left", "right")
        ]
    return F.array(*found)


def letter_counts(words: list[str]) -> np.ndarray:
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4") % LETTER_PLACES
    at = np.repeat(np.arange(len(words)) * LETTER_PLACES, lengths) + letters
    counts = np.bincount(at, minlength=len(words) * LETTER_PLACES).reshape(-1, LETTER_PLACES)
    return np.minimum(counts, MOST_LETTERS).astype(np.float32)


def close_pairs(words: pd.DataFrame) -> pd.DataFrame:
    """(one, other) of ``words`` (word, block, part, shorter) whose letter counts are at most
    two apart, within a block, where one of the two has the block's shorter length."""
    words = words.reset_index(drop=True)
    text, part = words["word"].to_numpy(), words["part"].to_numpy()
    block = pd.factorize(words["block"])[0]
    longer = words["word"].str.len().to_numpy() > words["shorter"].to_numpy()
    counts = letter_counts(list(text))
    squares = (counts * counts).sum(1)
    found = []
    for start in range(0, len(words), MATRIX_ROWS):
        rows = slice(start, start + MATRIX_ROWS)
        distance = squares[rows, None] + squares[None, start:] - 2 * counts[rows] @ counts[start:].T
        one, other = np.nonzero((distance <= 2) & (block[rows, None] == block[None, start:]))
        one, other = one + start, other + start
        # Parts meet others once; a part meets itself in a block of its own.
        right = (one < other) & ~(longer[one] & longer[other]) & ((part[one] != part[other]) | (part[one] < 0))
        found.append(pd.DataFrame({"one": text[one[right]], "other": text[other[right]]}))
    return pd.concat(found)


def near_words(words: DataFrame) -> DataFrame:
    """(a, b), both ways, for all of the distinct ``words`` (word) that differ by exactly
    one inserted, deleted or replaced letter. One-letter words may be missed."""
    placed = words.select("word", F.explode(halves(F.col("word"))).alias("key"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("words")).where("words > 1")
    # A word with a half of its own meets nobody.
    placed = cut_lineage(placed.join(sizes, "key"))
    parts = F.ceil(F.col("words") / PART_WORDS).cast("int")
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    split = placed.select("word", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("met"))
    same = F.col("own") == F.col("met")
    blocks = split.select(
        "word",
        F.col("key.shorter").alias("shorter"),
        F.when(same, -1).otherwise(F.col("own")).alias("part"),
        F.xxhash64("key", F.least("own", "met"), F.greatest("own", "met")).alias("block"),
    )
    matrices = max(1, -(-placed.count() // PART_WORDS))

    met = (
        blocks.groupBy(F.pmod("block", F.lit(matrices)).alias("matrix"))
        .applyInPandas(close_pairs, "one string, other string")
        .where(F.levenshtein("one", "other") == 1)
        # Words that share both halves meet twice, in either order.
        .select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
        .distinct()
    )
    one, other = F.col("one"), F.col("other")
    both_ways = F.array(F.struct(one.alias("a"), other.alias("b")), F.struct(other.alias("a"), one.alias("b")))
    return met.select(F.inline(both_ways))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms ends. Each round
    doubles the steps taken; a form is much commoner than its word, so chains are short."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(roots.join(bounded_broadcast(ahead), "root", "left"))
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    words: DataFrame, shortest: int = 7, least_times: int = 2, commoner: int = 10
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the distinct words of ``words`` (word), one
    row for each occurrence, that have ``shortest`` letters and come ``least_times`` times.

    ``form`` is the commonest word one edit away (of equally common ones the first in
    code-point order), if it comes at least ``commoner`` times as often; null otherwise.
    ``root`` follows forms to the last. Null words are none; other columns are ignored.
    """
    counts = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counts = cut_lineage(counts.where(F.col("n") >= least_times))
    near = near_words(counts.select("word")).join(
        bounded_broadcast(counts.select(F.col("word").alias("b"), F.col("n").alias("near_n"))), "b"
    )
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form")))
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), first.alias("best"))
    is_form = -F.col("best.less") >= commoner * F.col("n")
    found = cut_lineage(
        counts.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_variants(text_words(read_table(spark, folder, "documents")))
