"""Made-up texts for the tests of this folder."""

import random

WORDS = [a + b + c for a in "bdfgklmnprst" for b in ("a", "e", "io", "u") for c in ("lan", "mor", "tis", "ven", "dra")]


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def edited(rng: random.Random, original: str, edits: int) -> str:
    words = original.split(" ")
    for at in rng.sample(range(len(words)), edits):
        words[at] = rng.choice(WORDS) + "x"
    return " ".join(words)


def write_table(spark, folder: str, name: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
