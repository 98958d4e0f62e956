"""Removing repeated and nearly repeated lines by an exact set-similarity join.

A line is the set of its runs of five words (a shorter line is one run). A line
goes when an earlier one, by document id and place, has a Jaccard similarity of
at least ``SIMILAR``. Equal lines collapse first, so what is joined has no copies. Two
similar sets must share one of their rarest runs: only those are joined on, with filters
by length, position and parity, and what remains is verified on the whole sets.

Every pair of similar lines is found. A copy is linked to the first line that equals
it, whose links are the copy's too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from courtside.llm.fingerprints import word_kmers
from courtside.llm.tables import read_table
from courtside.llm.words import split_words
from courtside.operators.joins import bounded_broadcast
from courtside.storage import cut_lineage

RUN_WORDS = 5
# The similarity, 4 / 5, as integers, so that bounds are exact.
SIMILAR, PARTS = 4, 5
# Run counts are kept in this many buckets: a bound on their size, not on texts.
COUNT_BUCKETS = 1 << 14
HASH_BITS = 43


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line): every line that has words, in lower case, of documents with an id."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line")
    )
    return lines.where(F.trim("line", F.lit(" \t\x0b\f\r")) != "")


def line_runs(line: Column) -> Column:
    """The line's distinct runs of words."""
    return F.array_distinct(word_kmers(line, RUN_WORDS))


def bucket_counts(runs: DataFrame) -> Column:
    """An array literal: how often the hashes in column ``run`` come in each bucket."""
    bucket = F.col("run").bitwiseAND(F.lit(COUNT_BUCKETS - 1)).alias("bucket")
    counts = dict(runs.groupBy(bucket).count().collect())
    listed = ",".join(str(min(counts.get(b, 0), (1 << 62 - HASH_BITS) - 1) << HASH_BITS) for b in range(COUNT_BUCKETS))
    return F.split(F.lit(listed), ",").cast("array<long>")


def run_counts(lines: DataFrame) -> Column:
    """How often the runs of each hash bucket come in ``lines``.

    One row per word keeps this in generated code. Shorter lines have one run,
    which needs no order.
    """
    words = lines.select(split_words(F.col("line")).alias("words"))
    placed = words.select("words", F.posexplode("words").alias("at", "word")).where(F.col("at") + RUN_WORDS <= F.size("words"))
    run = F.xxhash64(*[F.xxhash64(F.get("words", F.col("at") + j)) for j in range(RUN_WORDS)])
    return bucket_counts(placed.select(run.alias("run")))


def rarest_first(runs: Column, counts: Column) -> Column:
    """The runs as keys that sort by rarity, then by hash."""
    return F.sort_array(
        F.transform(
            runs,
            lambda run: F.get(counts, run.bitwiseAND(F.lit(COUNT_BUCKETS - 1)).cast("int")).bitwiseOR(
                run.bitwiseAND(F.lit((1 << HASH_BITS) - 1))
            ),
        )
    )


def parity(runs: Column) -> Column:
    """64 bits, of which each run flips one. Sets that differ in n runs differ in at most n bits."""
    one = F.lit(1).cast("long")
    return F.aggregate(
        runs,
        F.lit(0).cast("long"),
        lambda bits, run: bits.bitwiseXOR(F.call_function("shiftleft", one, run.bitwiseAND(F.lit(63)).cast("int"))),
    )


def may_match(a: str, b: str) -> Column:
    """Length, position and parity filters for two sets that share a run of their prefixes.

    The first run that two sets share has nothing shared before it, so they have
    no more in common than what follows it in either. Later shared runs may fail
    this test; the first doesn't if the sets are similar.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = F.least(size_a - F.col(f"{a}.at"), size_b - F.col(f"{b}.at"))
    apart = F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))
    return (
        (size_a * PARTS >= size_b * SIMILAR)
        & (size_b * PARTS >= size_a * SIMILAR)
        & (most * (PARTS + SIMILAR) >= (size_a + size_b) * SIMILAR)
        & (apart * (PARTS + SIMILAR) <= (size_a + size_b) * (PARTS - SIMILAR))
    )


def paired_sets(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """(doc_id, line_no, runs) for the lines in ``pairs``, and for a few whose hash is the same."""
    sides = F.array(F.xxhash64("doc_id", "line_no"), F.xxhash64("to_doc", "to_line"))
    wanted = pairs.select(F.explode(sides).alias("wanted")).distinct()
    return cut_lineage(
        lines.join(bounded_broadcast(wanted), F.xxhash64("doc_id", "line_no") == F.col("wanted"), "left_semi")
        .select("doc_id", "line_no", line_runs(F.col("line")).alias("runs"))
        .dropDuplicates(["doc_id", "line_no"])
    )


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs (doc_id, line_no, to_doc, to_line) whose whole sets are similar."""
    others = sets.select(
        F.col("doc_id").alias("to_doc"), F.col("line_no").alias("to_line"), F.col("runs").alias("to_runs")
    )
    shared = F.size(F.array_intersect("runs", "to_runs"))
    return (
        pairs.join(sets, ["doc_id", "line_no"])
        .join(others, ["to_doc", "to_line"])
        .where(shared * (PARTS + SIMILAR) >= (F.size("runs") + F.size("to_runs")) * SIMILAR)
        .select("doc_id", "line_no", "to_doc", "to_line")
    )


def line_matches(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, to_doc, to_line): every earlier similar line of each line to remove.

    Lines that equal an earlier one are linked to the first of these only. ``docs`` has (doc_id, text). Rows that share an id and a text count as one.
    """
    lines = text_lines(docs)
    keys = [F.xxhash64("line").alias("key_1"), F.xxhash64(F.lit(1), "line").alias("key_2")]
    counts = run_counts(lines)
    place = F.struct("doc_id", "line_no")
    prefix = F.slice(rarest_first(F.col("runs"), counts), F.lit(1), F.floor(F.size("runs") / PARTS).cast("int") + 1)
    first = cut_lineage(
        lines.select(*keys, place.alias("place"), line_runs(F.col("line")).alias("runs"))
        .select("key_1", "key_2", "place", F.size("runs").alias("size"), parity(F.col("runs")).alias("parity"), prefix.alias("prefix"))
        .groupBy("key_1", "key_2")
        .agg(F.min(F.struct("place", "size", "parity", "prefix")).alias("first"), F.count("*").alias("copies"))
        .select("key_1", "key_2", "copies", "first.place.*", "first.size", "first.parity", "first.prefix")
    )
    repeated = first.where("copies > 1").select("key_1", "key_2", place.alias("place"))
    copies = (
        lines.select("doc_id", "line_no", *keys)
        .join(bounded_broadcast(repeated), ["key_1", "key_2"])
        .where(place != F.col("place"))
        .select("doc_id", "line_no", F.col("place.doc_id").alias("to_doc"), F.col("place.line_no").alias("to_line"))
    )

    # Most runs have one member. The others are found from the runs alone, before lines are shuffled.
    common = cut_lineage(
        first.select(F.explode("prefix").alias("run"))
        .groupBy("run")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
        .select("run")
    )
    shared = cut_lineage(
        first.select("doc_id", "line_no", "size", "parity", F.posexplode("prefix").alias("at", "run"))
        .join(bounded_broadcast(common), "run")
    )
    # Both sides are the same columns, so that they are shuffled once.
    earlier = F.struct("a.doc_id", "a.line_no") < F.struct("b.doc_id", "b.line_no")
    pairs = cut_lineage(
        shared.alias("a")
        .join(shared.alias("b"), F.col("a.run") == F.col("b.run"))
        .where(earlier & may_match("a", "b"))
        .select("b.doc_id", "b.line_no", F.col("a.doc_id").alias("to_doc"), F.col("a.line_no").alias("to_line"))
        .distinct()
    )
    return copies.unionByName(verified(pairs, paired_sets(pairs, lines)))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later matches cut from ``text``; other columns stay.

    Adds ``lines`` (before the cut), ``removed_lines`` and ``matched_docs``, the
    ids of the documents that hold the earlier lines; columns that have these names
    already are replaced. Lines without words stay; a text whose lines all go is empty,
    a null text stays null. Different texts that share an id are compared as documents
    of their own, equal ones as one; those without an id are left as they are.
    """
    new = ["lines", "removed_lines", "matched_docs"]
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    others = F.struct(*[c for c in docs.columns if c != "text"])
    keyed = docs.select(others.alias("row"), key.alias("key"), "text")
    matches = cut_lineage(
        line_matches(keyed.select(F.col("key").alias("doc_id"), "text"))
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.collect_set("line_no").alias("gone"), F.array_sort(F.collect_set("to_doc.doc_id")).alias("matched_docs"))
    )
    lines = F.split("text", "\n")
    numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.transform(F.array_except(numbers, F.col("gone")), lambda i: F.get(lines, i))
    text = F.when(F.col("gone").isNull() | F.col("text").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    none = F.array().cast(ArrayType(docs.schema["doc_id"].dataType))
    return keyed.join(bounded_broadcast(matches), "key", "left").select(
        *[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in new],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"),
        F.coalesce("matched_docs", none).alias("matched_docs"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line resembles."""
    return without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
