"""Line dedup against a comparison of every line with all earlier ones."""

import random

from pyspark.sql import functions as F

from courtside.llm.lines import line_matches, paired_sets, parity, without_repeated_lines
from tests.llm.texts import edited, text


def runs(line):
    words = line.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def expected_texts(docs):
    seen, out = [], {}
    for doc_id, t in sorted(docs):
        if t is None:
            out[doc_id] = None
            continue
        kept = []
        for line in t.split("\n"):
            own = runs(line)
            if line.strip() and any(5 * len(own & s) >= 4 * len(own | s) for s in seen):
                seen.append(own)
                continue
            if line.strip():
                seen.append(own)
            kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def corpus():
    rng = random.Random(8)
    common = [text(rng, n) for n in (1, 3, 6, 12, 25, 40, 60, 200)]
    docs = []
    for doc_id in range(150):
        lines = [text(rng, rng.randint(1, 30)) for _ in range(rng.randint(0, 4))]
        for line in rng.choices(common, k=rng.randint(0, 4)):
            n = line.count(" ") + 1
            lines.append(edited(rng, line, rng.randint(0, max(0, n // 50))) if rng.random() < 0.6 else line)
        lines += [""] * rng.randint(0, 2)
        rng.shuffle(lines)
        docs.append((doc_id, "\n".join(lines)))
    return docs + [(900, None), (901, ""), (902, "\n \n"), (903, common[5] + "\n" + common[5].upper())]


def test_removes_what_an_earlier_line_resembles(spark):
    docs = corpus()
    frame = spark.createDataFrame([(d, t, 7) for d, t in docs], "doc_id long, text string, line_no int")
    found = without_repeated_lines(frame.repartition(5)).collect()
    assert {r.doc_id: r.text for r in found} == expected_texts(docs)
    assert all(r["line_no"] == 7 for r in found)
    counts = {r.doc_id: r.removed_lines for r in found}
    assert counts[900] == counts[901] == counts[902] == 0 and counts[903] == 2


def test_links_a_line_to_every_earlier_similar_one(spark):
    docs = [(d, t) for d, t in corpus() if t]
    first, expected = {}, set()
    for doc_id, t in docs:
        for line_no, line in enumerate(t.lower().split("\n")):
            if line in first:
                expected.add((doc_id, line_no, *first[line][0]))
            elif line.strip():
                own = runs(line)
                similar = [place for place, s in first.values() if 5 * len(own & s) >= 4 * len(own | s)]
                expected |= {(doc_id, line_no, *place) for place in similar}
                first[line] = (doc_id, line_no), own
    found = [tuple(r) for r in line_matches(spark.createDataFrame(docs, "doc_id long, text string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_repeated_rows_null_ids_and_no_rows(spark):
    line = "one line that is said again and again"
    rows = [(1, line), (1, line), (2, line), (None, line), (None, "another line entirely")]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == [
        ("1", line), ("1", line), ("2", ""), ("None", "another line entirely"), ("None", line),
    ]
    shared = [(1, line), (5, "its own first line\nand a second"), (5, f"something else\n{line}")]
    found = without_repeated_lines(spark.createDataFrame(shared, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, line), (5, shared[1][1]), (5, "something else")]
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_lines_of_pairs_are_compared_whole(spark):
    lines = spark.createDataFrame([(d, 0, f"line {d}") for d in range(100)], "doc_id long, line_no int, line string")
    pairs = spark.createDataFrame([(7, 0, 3, 0), (9, 0, 3, 0)], "doc_id long, line_no int, to_doc long, to_line int")
    assert sorted(r.doc_id for r in paired_sets(pairs, lines).collect()) == [3, 7, 9]


def test_parity_differs_in_no_more_bits_than_runs(spark):
    rng, rows = random.Random(3), []
    for _ in range(200):
        common = [rng.getrandbits(62) for _ in range(rng.randint(0, 90))]
        rows.append(tuple(common + [rng.getrandbits(62) for _ in range(rng.randint(0, 9))] for _ in range(2)))
    apart = F.bit_count(parity(F.col("a")).bitwiseXOR(parity(F.col("b"))))
    found = spark.createDataFrame(rows, "a array<long>, b array<long>").select("a", "b", apart.alias("apart")).collect()
    assert all(r.apart <= len(set(r.a) ^ set(r.b)) for r in found) and any(r.apart for r in found)
