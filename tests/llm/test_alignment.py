"""Aligned tokens against a plain search for bytes where both vocabularies end."""

import random
from collections import Counter

from courtside.llm.alignment import Aligner, align_documents, default_pieces, shared_cuts, with_link_counts
from courtside.llm.byte_pairs import default_vocabulary, read_vocabulary
from tests.llm.texts import text

# Made up to be awkward: white space in odd places, special strings, other scripts.
ODD = [
    None, "", " ", "   ", "  a  b ", "a\n b", "\n\n x\n\n  y \t z  ", "a ▁ b", "▁", "<|endoftext|> x <s></s>",
    "日本語 テスト 🙂🙂 é", "\0a", "a  ", "don't  stop 12 ab's", "ab" * 20_000, "x " * 5_000,
]


def plain_alignment(aligner, value):
    """(n_a, n_b, groups, links) by listing every token's last byte."""
    if not value:
        return 0, 0, "", []
    a = aligner.tokenizer.encode(" " + value, add_special_tokens=False).ids
    b = aligner.model.encode(value)
    ends, whole = [], (" " + value).encode()
    for ids, spelled in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        at, own = 0, []
        for i in ids:
            at += len(spelled[i])
            own.append(at)
        if b"".join(spelled[i] for i in ids) != whole:
            return 0, 0, "", []
        ends.append(own)
    groups, links, i, j = [], [], 0, 0
    ends_b = {end: place for place, end in enumerate(ends[1])}
    for place, end in enumerate(ends[0]):
        if end in ends_b:
            last = ends_b[end]
            groups.append(",".join(map(str, a[i : place + 1])) + "|" + ",".join(map(str, b[j : last + 1])))
            links.append((a[place], b[last]))
            i, j = place + 1, last + 1
    return len(a), len(b), ";".join(groups), links


def test_shared_cuts():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (sorted({*rng.sample(range(1, 60), rng.randint(0, 40)), 60}) for _ in range(2))
        assert [a[i] for i, _ in shared_cuts(a, b)] == [b[j] for _, j in shared_cuts(a, b)] == sorted({*a} & {*b})


def test_documents(spark):
    rng = random.Random(5)
    texts = ODD + [text(rng, rng.randint(1, 300)) for _ in range(40)]
    texts += texts[-3:]  # repeated rows count again
    vocabulary, pieces = default_vocabulary(), default_pieces()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in with_link_counts(align_documents(docs, vocabulary, pieces)).collect()}

    with open(pieces, "rb") as file:
        aligner = Aligner(read_vocabulary(vocabulary), file.read())
    wanted = [plain_alignment(aligner, t) for t in texts]
    times = Counter(link for *_, links in wanted for link in links)
    most = Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    for i, (n_a, n_b, groups, links) in enumerate(wanted):
        row = got[i]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups), texts[i]
        assert row.n_groups == row.n_links == len(links)
        assert row.count_sum == sum(times[link] for link in links)
        assert row.n_best == sum(times[link] == most[link[1]] for link in links)
    assert len(got) == len(texts)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(align_documents(docs, default_vocabulary(), default_pieces())).count() == 0
