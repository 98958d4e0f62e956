"""Which tokens of two vocabularies cover the same bytes of a text.

Both token sequences end at some of the same bytes. Such a shared cut is located
near the middle of one sequence by bisecting the other, and both halves are
searched in turn; an interval without a shared cut inside is a group. A group's last
tokens end together, which links them. How often two ids are linked in all texts
tells which token of one vocabulary stands for which of the other.

Neither vocabulary has an entry that goes on past a space before a letter, so texts
are cut there, and what comes again is looked up instead of being encoded again.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.byte_pairs import LONGEST_REMEMBERED, default_vocabulary, read_vocabulary
from courtside.llm.tables import read_table
from courtside.operators.joins import bounded_broadcast
from courtside.storage import cut_lineage

# A space after another character than a space and before a letter or digit.
CUTS = re.compile(r"(?<=[^ ]) (?=[^\W_])")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"
# Results are larger than their texts, so they leave a task in small batches.
BATCH_ROWS = 500
# A link holds the id of the one vocabulary above these bits, the other's below.
ID_BITS = 32


def default_pieces() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shared_cuts(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places (i, j) where two rising lists with the same last number are equal, in order."""
    found, intervals = [], [(0, len(a), 0, len(b))]
    while intervals:
        a_low, a_high, b_low, b_high = intervals.pop()
        middle = (a_low + a_high - 1) // 2
        for step in range(a_high - a_low):
            # The middle, then one after it, one before it, two after it, ...
            i = middle + (step + 1) // 2 if step % 2 else middle - step // 2
            if not a_low <= i < a_high - 1:
                continue
            j = bisect_left(b, a[i], b_low, b_high - 1)
            if j < b_high - 1 and b[j] == a[i]:
                intervals += [(i + 1, a_high, j + 1, b_high), (a_low, i + 1, b_low, j + 1)]
                break
        else:
            found.append((a_high - 1, b_high - 1))
    return found


class Aligner:
    """Aligns the tokens of a byte-level vocabulary and of a sentence-piece model."""

    def __init__(self, vocabulary: str, pieces: bytes, most: int = 250_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        from courtside.llm.token_counts import byte_letters

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        letters = {letter: byte for byte, letter in byte_letters().items()}
        plain = {t["content"] for t in json.loads(vocabulary).get("added_tokens", [])}
        self.bytes_a = {
            i: entry.encode() if entry in plain else bytes(letters[c] for c in entry)
            for entry, i in self.tokenizer.get_vocab().items()
        }
        self.model = model = SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        ]
        self.known: dict[str, tuple | None] = {}
        self.before: dict[str, tuple | None] = {}
        self.most = most

    def learn(self, stretches: list[str]) -> None:
        """Encode and align stretches of text in one go, then cut the result apart.

        A stretch whose tokens don't spell it gives none.
        """
        text = "".join(stretches)
        a = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.model.encode(text[1:])  # which puts a space before it
        spelled = text.encode()
        parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(parts_a) != spelled or b"".join(parts_b) != spelled:
            if len(stretches) == 1:
                self.known[text] = None
            else:
                for stretch in stretches:
                    self.learn([stretch])
            return
        ends_a, ends_b = (np.cumsum([len(p) for p in parts]).tolist() for parts in (parts_a, parts_b))
        cuts = shared_cuts(ends_a, ends_b)
        groups, links, i, j = [], [], 0, 0
        for last_i, last_j in cuts:
            groups.append(f"{','.join(map(str, a[i : last_i + 1]))}|{','.join(map(str, b[j : last_j + 1]))}")
            links.append(a[last_i] << ID_BITS | b[last_j])
            i, j = last_i + 1, last_j + 1
        data = np.array(links, dtype=np.int64).tobytes()
        ends = np.cumsum([len(stretch.encode()) for stretch in stretches])
        places = np.searchsorted([ends_a[i] for i, _ in cuts], ends, side="right").tolist()
        low, i, j = 0, -1, -1
        for stretch, high in zip(stretches, places):
            last_i, last_j = cuts[high - 1]
            self.known[stretch] = (
                last_i - i, last_j - j, high - low, ";".join(groups[low:high]), data[8 * low : 8 * high]
            )
            low, i, j = high, last_i, last_j

    def text(self, text: str | None) -> tuple:
        """(n_a, n_b, n_groups, groups, links) of a space and the text; all
        empty when its tokens don't spell that."""
        none = (0, 0, 0, "", np.empty(0, np.int64))
        if not text:
            return none
        first, *others = CUTS.split(" " + text)
        stretches = [first, *map("".join, zip(repeat(" "), others))]
        if len(self.known) > self.most:  # what is used again soon is taken over
            self.known, self.before = {}, self.known
        new = [s for s in dict.fromkeys(stretches) if s not in self.known]
        self.known.update((s, self.before[s]) for s in new if s in self.before)
        if new := [s for s in new if s not in self.before]:
            self.learn(new)
        found = [self.known[s] for s in stretches]
        for stretch in new:
            if len(stretch) > LONGEST_REMEMBERED:
                del self.known[stretch]
        if None in found:
            return none
        n_a, n_b, n_groups = (sum(map(itemgetter(k), found)) for k in range(3))
        groups, links = ";".join(map(itemgetter(3), found)), b"".join(map(itemgetter(4), found))
        return n_a, n_b, n_groups, groups, np.frombuffer(links, dtype=np.int64)


@lru_cache(maxsize=1)
def aligner(vocabulary: str, pieces: bytes) -> Aligner:
    """One for all tasks of a worker process, so that it goes on remembering."""
    return Aligner(vocabulary, pieces)


def align_documents(docs: DataFrame, vocabulary_path: str, pieces_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links): the aligned tokens of a space and
    the text, for every row of ``docs`` (doc_id, text).

    ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``, ids of the byte-level vocabulary
    before those of the sentence-piece model. ``links`` has one number for each
    group, made of its last id of either. Special strings are plain text. A null or
    empty text has no tokens, nor has one that either vocabulary can't spell.
    """
    with open(pieces_path, "rb") as file:
        files = docs.sparkSession.sparkContext.broadcast((read_vocabulary(vocabulary_path), file.read()))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligned = aligner(*files.value).text
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[start : start + BATCH_ROWS]
                rows = pd.DataFrame(map(aligned, part["text"]), columns=["n_a", "n_b", "n_groups", "groups", "links"])
                rows.insert(0, "doc_id", part["doc_id"].astype("Int64").to_numpy())
                yield rows

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(align, ALIGNED)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with its column ``links`` replaced by figures on them.

    ``n_links`` is their number; ``count_sum`` adds up how often each link's two ids
    are linked in all rows; ``n_best`` is how many links are the commonest, or as
    common, for their id of the second vocabulary. Repeated rows count each time;
    columns that have these names already are replaced.
    """
    figures = ["n_links", "n_best", "count_sum"]
    values = F.struct(*[c for c in aligned.columns if c not in ("links", *figures)]).alias("values")
    row = F.monotonically_increasing_id().alias("row")  # fixed, as the rows are written
    aligned = cut_lineage(aligned.select(values, "links")).select(row, "values", "links")
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))
    counts = cut_lineage(counts)
    second = F.col("link").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("second")
    best = counts.groupBy(second).agg(F.max("times").alias("most"))
    rated = (
        counts.withColumn("second", second)
        .join(bounded_broadcast(best), "second")
        .select("link", "times", (F.col("times") == F.col("most")).cast("long").alias("best"))
    )
    # Pairs of ids stop growing with the texts, and a row's links add up in its own task.
    sums = (
        aligned.select("row", F.explode("links").alias("link"))
        .join(bounded_broadcast(rated), "link")
        .groupBy("row")
        .agg(F.sum("best").alias("n_best"), F.sum("times").alias("count_sum"))
    )
    return (
        aligned.select("row", "values", F.size("links").cast("long").alias("n_links"))
        .join(sums, "row", "left")
        .fillna(0, figures)
        .select("values.*", *figures)
    )


def aligned_documents(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None, pieces_path: str | None = None
) -> DataFrame:
    """For every document: its tokens in both vocabularies, their groups as a digest, and how usual its links are."""
    docs = read_table(spark, folder, "documents")
    tokens = align_documents(docs, vocabulary_path or default_vocabulary(), pieces_path or default_pieces())
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    return with_link_counts(tokens.withColumn("groups_sha256", digest).drop("groups"))
