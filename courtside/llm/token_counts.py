"""Token counts by byte-pair merging, without making any token ids.

A word starts as one symbol per byte. Its adjacent pairs wait in a heap by
merge rank; the lowest is merged again and again, in a linked list of the
symbols still there. The count is the initial symbols less the merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.byte_pairs import (
    PIECE_STARTS,
    WORDS,
    Remembered,
    default_vocabulary,
    read_vocabulary,
    special_strings,
)
from courtside.llm.tables import read_table


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a vocabulary file: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeCounter:
    """Counts the tokens of a text under one vocabulary file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.letters = byte_letters()
        self.special = special_strings(spec)
        self.after_space = Remembered(lambda piece: self.piece(" " + piece))

    def word(self, word: str) -> int:
        symbols: list[str | None] = [self.letters[b] for b in word.encode("utf-8", "replace")]
        count, ranks = len(symbols), self.ranks
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        waiting = []
        for i in range(count - 1):
            pair = (symbols[i], symbols[i + 1])
            if pair in ranks:
                waiting.append((ranks[pair], i, pair))
        heapq.heapify(waiting)
        end, left = count, count
        while waiting:
            _, i, pair = heapq.heappop(waiting)
            j = after[i]
            if j >= end or (symbols[i], symbols[j]) != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair[0] + pair[1], None
            left -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (new := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(waiting, (ranks[new], i, new))
            if (h := before[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(waiting, (ranks[new], h, new))
        return left

    def piece(self, piece: str) -> int:
        return sum(map(self.word, WORDS.findall(piece)))

    def plain(self, text: str) -> int:
        first, *others = PIECE_STARTS.split(text)
        return self.piece(first) + sum(map(self.after_space.__getitem__, others))

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special and self.special.search(text):
            between = self.special.split(text)
            return len(between) - 1 + sum(map(self.plain, between))
        return self.plain(text)


def token_count(spark: SparkSession, vocabulary_path: str):
    """A column function: the number of tokens of a text (null or empty: 0).

    Special strings inside a text count as one token each; no token is added
    at its beginning or end, and texts of any length are counted whole.
    """
    content = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = MergeCounter(content.value)
        for texts in batches:
            yield pd.Series([counter.text(t) for t in texts], dtype="int64")

    return count


def document_token_counts(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    count = token_count(spark, vocabulary_path or default_vocabulary())
    return (
        read_table(spark, folder, "documents")
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            count("text").alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
