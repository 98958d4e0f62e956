"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from courtside.llm import spelling
from courtside.llm.spelling import spelling_variants, text_words


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_variants(words: list[str]) -> dict:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[word] = [form, n, len(near), counts.get(form)]
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        rows[word].insert(1, root)
    return {word: tuple(row) for word, row in rows.items()}


def made_up_words(seed: int) -> list[str]:
    """Few letters, so that many words are near others, and common ones get misspelled."""
    rng, words = random.Random(seed), []
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(6, 10)))
        words += [word] * rng.choice([1, 2, 3, 30, 400])
        for _ in range(8):
            at = rng.randrange(len(word))
            typo = word[:at] + rng.choice(["", "a", "bc", "é", word[at] + word[at]]) + word[at + 1 :]
            words += [typo] * rng.choice([1, 2, 3, 25])
    return words


def found(spark, words):
    rows = spark.createDataFrame([(w, 0) for w in words] + [(None, 0)], "word string, n int").repartition(3)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(rows).collect()}


def test_all_pairs(spark):
    words = made_up_words(1)
    assert found(spark, words) == plain_variants(words)


def test_large_blocks_are_cut(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 3)
    words = made_up_words(2)
    assert found(spark, words) == plain_variants(words)


def test_words_of_texts(spark):
    texts = [(1, "Zeitung, ZEITUNGEN über-setzen Übersetzen x9abcdefgh"), (2, None), (3, ""), (4, "kurz")]
    rows = text_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [tuple(r) for r in rows] == [(1, "zeitung"), (1, "zeitungen"), (1, "Übersetzen"), (1, "abcdefgh")]
    assert found(spark, []) == {}


def test_rows_come_in_any_order(spark, monkeypatch):
    plain = spelling.close_pairs

    def mixed_up(words):
        return plain(words.sample(frac=1, random_state=int(words["block"].iloc[0]) % 1000))

    monkeypatch.setattr(spelling, "PART_WORDS", 3)
    monkeypatch.setattr(spelling, "close_pairs", mixed_up)
    words = made_up_words(3)
    assert found(spark, words) == plain_variants(words)


def test_very_long_words(spark):
    words = ["ab" * 4000, "ab" * 4000 + "b", "ba" * 4001] * 2
    assert found(spark, words) == plain_variants(words)
