"""Token counts and packed sequences against the tokenizer library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtside.llm.byte_pairs import default_vocabulary
from courtside.llm.packing import pack_documents
from courtside.llm.token_counts import token_count
from tests.llm.texts import text

SCHEMA = "doc_id long, text string"


def corpus():
    rng = random.Random(9)
    odd = ["", " ", "  \n\n  x", "a<|endoftext|> b<|endoftext|>", "It's  we'll\tgo 12 345,6 -- ok!? ", "naïve café 東京 🙂🙂",
           "x y z \u0085 q", "²³ ½ x_y _a  _", "́ á ​", "a" * 3000, "\x00\x1c\x1f a", "  'S 's '", "=" * 500]
    letters = "ab é_1.'\n\t - 　東🙂"
    odd += ["".join(rng.choices(letters, k=40)) for _ in range(300)]
    return list(enumerate([*odd, None, text(rng, 40_000), *(text(rng, rng.randint(1, 400)) for _ in range(100))]))


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return {d: tokenizer.encode(t or "", add_special_tokens=False).ids for d, t in corpus()}


def test_counts_equal_the_library(spark, ids):
    count = token_count(spark, default_vocabulary())
    found = spark.createDataFrame(corpus(), SCHEMA).select("doc_id", count("text").alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {d: len(x) for d, x in ids.items()}


def test_packed_pieces_hold_every_token_once(spark, ids):
    docs = spark.createDataFrame(corpus(), SCHEMA).repartition(3)
    pieces = pack_documents(docs, default_vocabulary(), block_tokens=30_000).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(own) == p.length and p.start == len(texts.setdefault(p.doc_id, []))
        texts[p.doc_id] += own
        assert p.doc_tokens == len(ids[p.doc_id]) + 1
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert texts == {d: [*x, 1] for d, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0  # no padding


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], SCHEMA)
    found = pack_documents(rows, default_vocabulary()).collect()
    assert sum(p.length for p in found) == 7 and {p.doc_id for p in found} == {1, None}
    assert pack_documents(rows.where("doc_id > 3"), default_vocabulary()).count() == 0
