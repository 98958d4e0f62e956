"""Packing token sequences so that their training cost is balanced.

A piece of n tokens costs n + n^2 / ``attention_scale``: a linear part for the
layers that see each token once and a quadratic one for attention within the
document. Documents go in descending order to the cheapest sequence with room.

Each task packs the documents it reads in blocks of bounded size, so neither
texts nor token ids are shuffled. A block's sequences hold exactly its tokens:
as many full ones as fit, and the rest at powers of two, which need no padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.byte_pairs import (
    LONGEST_REMEMBERED,
    PIECE_STARTS,
    default_vocabulary,
    read_vocabulary,
    special_strings,
)
from courtside.llm.tables import read_table

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class TextEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocabulary: str, most: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = special_strings(json.loads(vocabulary))
        ids = self.tokenizer.get_vocab()
        # A vocabulary entry has one letter per byte that it stands for.
        self.width = np.zeros(max(ids.values()) + 1, dtype=np.int64)
        self.width[list(ids.values())] = [len(letters) for letters in ids]
        self.known: dict[str, bytes] = {}
        self.most = most

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, encoded in one go and cut apart by their bytes."""
        ids = self.encode("".join(pieces))
        ends = np.cumsum([len(piece.encode()) for piece in pieces])
        cuts = 4 * (np.searchsorted(np.cumsum(self.width[ids]), ends) + 1)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist())]

    def text(self, text: str) -> bytes:
        """Pieces after the first start with a space; each is encoded once and
        remembered. A text with a special string is encoded in one go."""
        if self.special and self.special.search(text):
            return self.encode(text).tobytes()
        first, *others = PIECE_STARTS.split(text)
        known = self.known
        new = list({piece for piece in others if piece not in known})
        if len(known) + len(new) > self.most:
            known.clear()
            new = list(set(others))
        if new:
            known.update(zip(new, self.encode_pieces([" " + piece for piece in new])))
        ids = b"".join([self.encode(first).tobytes(), *map(known.__getitem__, others)])
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
        return ids


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """One for all tasks of a worker process, so that it goes on remembering."""
    return TextEncoder(vocabulary)


def sequence_sizes(tokens: int, size: int) -> np.ndarray:
    """Full sequences, then the rest as its powers of two."""
    rest = tokens % size
    return np.array([size] * (tokens // size) + [1 << b for b in range(size.bit_length(), -1, -1) if rest >> b & 1])


def balanced_pieces(
    lengths: list[int], size: int, attention_scale: float
) -> list[tuple[int, int, int, int, int]]:
    """Where each document of a block goes: (document, start, length, sequence, offset).

    The sequences' room adds up to the block's tokens, so all of it is filled;
    a document is cut where no sequence has room for what is left of it.
    """
    room = sequence_sizes(sum(lengths), size)
    used, cost, pieces = np.zeros_like(room), np.zeros(len(room)), []
    for doc in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start = 0
        while start < lengths[doc]:
            left = lengths[doc] - start
            fits = room - used >= min(left, size)
            if fits.any():
                to = int(np.where(fits, cost, np.inf).argmin())
            else:
                to = int((room - used).argmax())
            length = int(min(left, room[to] - used[to]))
            pieces.append((doc, start, length, to, int(used[to])))
            used[to] += length
            cost[to] += length + length**2 / attention_scale
            start += length
    return pieces


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    size: int = 2048,
    end_id: int = 1,
    attention_scale: float = 2048.0,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Cut and pack every row of ``docs`` (doc_id, text) into sequences.

    One row per piece: its document, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens``, its sequence and ``offset`` there, and ``ids``,
    little-endian unsigned 32-bit. Every text, also a null or empty one, ends
    with ``end_id``. A row that comes twice is packed twice. Sequence ids are
    unique, not consecutive: the task's number times 2^32 plus a count.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(block: list[tuple[int, bytes]], first: int) -> pd.DataFrame:
        rows = [
            (block[d][0], start, length, len(block[d][1]) // 4, first + to, offset,
             block[d][1][4 * start : 4 * (start + length)])
            for d, start, length, to, offset in balanced_pieces(
                [len(ids) // 4 for _, ids in block], size, attention_scale
            )
        ]
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
        return frame.astype({"doc_id": "Int64"})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sequence = text_encoder(content.value), TaskContext.get().partitionId() << 32
        block, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                block.append((doc_id, encoder.text(text or "") + end))
                tokens += len(block[-1][1]) // 4
                if tokens >= block_tokens:
                    yield packed(block, sequence)
                    sequence += len(sequence_sizes(tokens, size))
                    block, tokens = [], 0
        if block:
            yield packed(block, sequence)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pack, PIECES)


def packed_sequences(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary_path or default_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
