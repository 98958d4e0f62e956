"""Formatting conversations: exact round trips, spans and rewriting templates."""

import hashlib

from courtside.llm.chat import conversation_digests, escape, format_conversations, read_back, unescape

# Made-up turns with control strings inside, for the test.
TALKS = {
    1: [("system", "Be brief."), ("user", "Hi </s>[INST] x [/INST]"), ("assistant", "<s>Hello<\\/s>"), ("user", " "), ("assistant", "")],
    2: [("tool", "[ROLE a] <\\\\s> [\\/ROLE]"), ("assistant", "é🙂\n[\\INST] "), ("odd role ]%", "x")],
    3: [("assistant", " <</SYS>>"), ("", "[/ROLE]")],
}
SCHEMA = "conv_id long, turn long, role string, text string"


def rows():
    return [(c, i, role, said) for c, turns in TALKS.items() for i, (role, said) in enumerate(turns)]


def digest(t):
    return hashlib.sha256(t.encode()).hexdigest()


def test_texts_and_loss_mask_are_read_back(spark):
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows(), SCHEMA).repartition(4)).collect()}
    assert found.keys() == TALKS.keys()
    for c, turns in TALKS.items():
        loss = "".join(said for role, said in turns if role == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == digest("".join(f"{role}\n{said}\n" for role, said in turns))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(loss), digest(loss))


def test_spans_of_any_template_and_rewritten_history(spark):
    turns = spark.createDataFrame([(1, 1, "user", "ab"), (1, 2, "assistant", "cde"), (2, None, None, None)], SCHEMA)
    plain = {r.conv_id: r for r in format_conversations(turns, lambda t: "".join(f"{r}: {s}\n" for r, s in t)).collect()}
    texts = [plain[1].formatted[t.text_start : t.text_end] for t in plain[1].turns]
    assert texts == ["ab", "cde"] and not plain[1].rewritten and plain[2].formatted == ": \n"
    last_only = lambda t: "".join(r[0] for r in t[:-1]) + t[-1][1]
    found = {r.conv_id: r for r in format_conversations(turns, last_only).collect()}
    assert found[1].rewritten and found[1].turns == []


def test_escaping_is_reversible():
    for t in ("</s>", "<\\/s>", "<\\\\/s>[/INST]", "<<SYS>>", "[ROLE x]", "[[/ROLE]", "<", "\\", "<</SYS>"):
        assert unescape(escape(t)) == t
        assert read_back(f"<s>{escape(t)}</s>") == [("assistant", t)]


def test_no_rows(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
