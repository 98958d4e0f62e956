"""Order MinHash fingerprints, which tell texts apart by edit distance.

A text's k-mers of words are numbered by occurrence, so repeats count. For each
of ``hashes`` orders, the two least k-mers are put back in text order and hashed
together: two texts agree in a place when they share those k-mers in the same order.

The orders go round one circle of hashes, each from a start of its own. So all k-mers
are sorted once, with the starts among them, and the two that follow a start are its
least. All of it is built-in array functions within one row.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.llm.words import split_words

# The low bits of a k-mer's key hold its place in the text, the others its hash.
PLACE_BITS = 28


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def starts(hashes: int) -> list[int]:
    """Where the orders begin, ascending, with no place in a text."""
    draw = random.Random(hashes)
    return sorted((draw.getrandbits(64 - PLACE_BITS) << PLACE_BITS) - (1 << 63) for _ in range(hashes))


def word_kmers(text: Column, k: int) -> Column:
    """A hash for the k-mer at each word; a text of fewer than k words is one k-mer."""
    words = F.transform(split_words(text), lambda w: F.xxhash64(w))
    return let(
        words,
        lambda w: F.when(F.size(w) < k, F.array(F.xxhash64(w))).otherwise(
            F.transform(
                F.slice(w, F.lit(1), F.greatest(F.size(w) - (k - 1), F.lit(0))),
                lambda first, i: F.xxhash64(first, *[F.get(w, i + j) for j in range(1, k)]),
            )
        ),
    )


def numbered(kmers: Column) -> Column:
    """A key for every k-mer: a hash of it and its number among equal ones, then its place from 1.

    K-mers are sorted with their places, so equal ones are runs to number from 0.
    """

    def runs(found: Column) -> Column:
        begins = F.filter(
            F.sequence(F.lit(0), F.size(found) - 1),
            lambda i: (i == 0) | (F.get(found, i)["kmer"] != F.get(found, F.greatest(i - 1, F.lit(0)))["kmer"]),
        )
        return let(
            begins,
            lambda s: F.flatten(
                F.transform(
                    s,
                    lambda start, r: F.transform(
                        F.slice(found, start + 1, F.coalesce(F.get(s, r + 1), F.size(found)) - start),
                        lambda x, number: F.shiftleft(F.xxhash64(x["kmer"], number), PLACE_BITS).bitwiseOR(
                            F.least(x["place"] + 1, F.lit((1 << PLACE_BITS) - 1)).cast("long")
                        ),
                    ),
                )
            ),
        )

    return let(F.sort_array(F.transform(kmers, lambda x, i: F.struct(x.alias("kmer"), i.alias("place")))), runs)


def fingerprint(text: Column, k: int = 3, hashes: int = 64) -> Column:
    """The fingerprint as an array of ``hashes`` integers; null is an empty text.

    Every k-mer of the whole text takes part in every order. Texts with equal words
    have equal fingerprints.
    """
    place = F.lit((1 << PLACE_BITS) - 1).cast("long")

    def in_order(first: Column, second: Column) -> Column:
        swapped = first.bitwiseAND(place) > second.bitwiseAND(place)
        a, b = F.shiftrightunsigned(first, PLACE_BITS), F.shiftrightunsigned(second, PLACE_BITS)
        both = F.when(swapped, F.xxhash64(b, a)).otherwise(F.xxhash64(a, b))
        return both.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")

    def least_two(circle: Column) -> Column:
        is_start = F.transform(circle, lambda key: key.bitwiseAND(place) == 0)
        begins = let(is_start, lambda s: F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: F.get(s, i)))
        keys = F.filter(circle, lambda key: key.bitwiseAND(place) != 0)
        # As many starts as its number come before a start; the rest before it are k-mers.
        return let(
            keys,
            lambda all_keys: F.transform(
                begins,
                lambda at, number: in_order(
                    F.get(all_keys, (at - number) % F.size(all_keys)), F.get(all_keys, (at - number + 1) % F.size(all_keys))
                ),
            ),
        )

    orders = F.array(*[F.lit(s).cast("long") for s in starts(hashes)])
    return let(F.sort_array(F.concat(numbered(word_kmers(text, k)), orders)), least_two)


def likeness(one: Column, other: Column) -> Column:
    """The share of places where two fingerprints agree, from 0 to 1."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.size(one)


def as_text(found: Column) -> Column:
    """Eight hexadecimal digits for each integer of a fingerprint."""
    digits = F.transform(found, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))
