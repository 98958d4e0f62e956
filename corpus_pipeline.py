"""From raw documents to training sequences, one written table per stage.

Toxic documents go, then lines that earlier lines resemble, then all but one of
each group of near duplicates. The rest is mixed to its sources' target weights
and packed into sequences. Every stage but the last returns the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import lines, mixing, near_duplicates, packing, toxicity
from courtside.llm.byte_pairs import default_vocabulary
from courtside.llm.tables import read_table
from courtside.operators.joins import bounded_broadcast
from courtside.storage import cut_lineage, fresh_name, shared_dir

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the threshold of toxicity."""
    score = toxicity.toxicity_score(docs, toxicity.learning_labels(read_table(spark, folder, "labels")))
    return docs.where(score("text") < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that an earlier line resembles."""
    others = [c for c in docs.columns if c != "text"]
    cut = lines.without_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("row")))
    n_chars = F.when(F.col("removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("text"), "n_chars": n_chars}
    return cut.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group, once; rows without an id stay.

    Different texts that share an id are documents of their own.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    keyed = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    keys = classes.groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("rows"), F.min("class_id").alias("class_id"))
    special = cut_lineage(keys.where("key <> class_id or rows > 1"))
    repeated = special.where("key = class_id").select("key")
    once = keyed.join(bounded_broadcast(special.select("key")), "key", "left_anti")
    again = keyed.join(bounded_broadcast(repeated), "key", "left_semi").dropDuplicates(["key"])
    return once.unionByName(again).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as the mix takes it.

    Rows are told apart by all their columns, as ids may be missing or shared.
    Equal rows are taken together, as often as the mix takes all of them.
    """
    values = [*docs.columns, *[F.isnull(c) for c in docs.columns]]  # hashes pass over nulls
    key = F.struct(F.xxhash64(*values).alias("key_1"), F.xxhash64(F.lit(1), *values).alias("key_2"))
    keyed = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    copies = cut_lineage(
        mixing.source_mix(keyed.select(F.col("key").alias("doc_id"), "row.source", "row.text"))
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"))
        .where("copies > 0")
    )
    single = keyed.join(bounded_broadcast(copies.where("rows = 1")), "key")
    equal = keyed.join(bounded_broadcast(copies.where("rows > 1")), "key").dropDuplicates(["key"])
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return single.unionByName(equal).select("row", times.alias("time")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences, one row per piece of a document."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each is written before the next reads it."""
    out = f"{shared_dir(spark)}/{fresh_name('corpus-')}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
