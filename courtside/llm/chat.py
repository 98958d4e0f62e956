"""Chat formatting with any template, and a loss mask over what assistants say.

A template is a black box that turns a list of turns into text. It is run on
growing prefixes of a conversation: where the next output goes on from the last
one is the new turn's span. If an output doesn't continue the one before it, the
template rewrites history and no span can be trusted, so the row says so. Inside
a turn's span, a run with a marker in place of its text shows where the text is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_table

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# A private-use character that stands for a turn's text while it is located.
MARKER = "\ue000"

# How the instruction template marks each role; others are named in their marks.
ROLE_MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s>", "</s>"),
}
CONTROL = r"<<SYS>>|<</SYS>>|\[/?INST\]|</?s>|\[ROLE [^\]\s]*\]|\[/ROLE\]"
# A backslash after a control string's first character makes it plain text. One
# more is put into text that already looks so, which makes the change reversible.
LIKE_CONTROL = re.compile(
    r"([<\[])(\\*)(?=<SYS>>|</SYS>>|/?INST\]|/?s>|ROLE [^\]\s]*\]|/ROLE\])"
)
ESCAPED = re.compile(LIKE_CONTROL.pattern.replace(r"(\\*)", r"\\(\\*)"))
TURNS = re.compile(
    r"<<SYS>>(?P<system>.*?)<</SYS>>|\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<assistant>.*?)</s>"
    r"|\[ROLE (?P<role>[^\]\s]*)\](?P<other>.*?)\[/ROLE\]",
    re.DOTALL,
)


def escape(text: str) -> str:
    return LIKE_CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def instruction_template(turns: list[Turn]) -> str:
    """Marks every turn and escapes control strings inside texts."""
    marks = ((ROLE_MARKS.get(r) or (f"[ROLE {quote(r, safe='')}]", "[/ROLE]"), text) for r, text in turns)
    return "".join(f"{before}{escape(text)}{after}" for (before, after), text in marks)


def read_back(formatted: str) -> list[Turn]:
    """The turns that ``instruction_template`` formatted."""
    turns = []
    for found in TURNS.finditer(formatted):
        role = found.lastgroup
        if role == "other":
            turns.append((unquote(found["role"]), unescape(found["other"])))
        else:
            turns.append((role, unescape(found[role])))
    return turns


def locate(template: Template, turns: list[Turn]) -> tuple[str, list[dict], bool]:
    """The formatted conversation, a span per turn, and whether history was rewritten.

    A span has the turn's role, its ``start`` and ``end``, and ``text_start`` and
    ``text_end``, the part that depends on its text.
    """
    last, spans, rewritten = "", [], False
    for i, (role, text) in enumerate(turns):
        now = template(turns[: i + 1])
        marked = template([*turns[:i], (role, MARKER)])
        at = marked.find(MARKER, len(last))
        tail = len(marked) - at - len(MARKER)
        rewritten |= (
            not now.startswith(last) or at < 0 or now[:at] != marked[:at] or now[len(now) - tail :] != marked[at + 1 :]
        )
        spans.append({"role": role, "start": len(last), "end": len(now), "text_start": at, "text_end": len(now) - tail})
        last = now
    return last, ([] if rewritten else spans), rewritten


FORMATTED = (
    "formatted string, rewritten boolean, "
    "turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>"
)


def format_conversations(turns: DataFrame, template: Template = instruction_template) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    ``formatted`` is the text, ``turns`` where each turn lies in it, in
    characters; it is empty where the template rewrites history. Turns go by
    number, a null number first, equal ones by role and text; repeated rows are
    repeated turns. A null role or text is an empty one.
    """

    @F.pandas_udf(FORMATTED)
    def render(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for conversations in batches:
            rows = [locate(template, [(t["role"], t["text"]) for t in c]) for c in conversations]
            yield pd.DataFrame(
                {"formatted": [r[0] for r in rows], "rewritten": [r[2] for r in rows], "turns": [r[1] for r in rows]}
            )

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    in_order = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"]))
    return turns.groupBy("conv_id").agg(in_order.alias("said")).select("conv_id", render("said").alias("f")).select(
        "conv_id", "f.*"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as digests.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the
    texts of assistants, which alone count for the training loss.
    """

    @F.pandas_udf("said string, n_turns long")
    def turns_read(formatted: pd.Series) -> pd.DataFrame:
        read = [read_back(f) for f in formatted]
        return pd.DataFrame(
            {"said": ["".join(f"{role}\n{text}\n" for role, text in r) for r in read], "n_turns": [len(r) for r in read]}
        )

    @F.pandas_udf("string")
    def loss_text(formatted: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            [
                "".join(unescape(f[t["text_start"] : t["text_end"]]) for t in s if t["role"] == "assistant")
                for f, s in zip(formatted, spans)
            ],
            dtype="object",
        )

    read = format_conversations(turns).select(
        "conv_id", "formatted", turns_read("formatted").alias("read"), loss_text("formatted", "turns").alias("loss")
    )
    return read.select(
        "conv_id",
        F.col("read.n_turns").alias("n_turns"),
        F.sha2(F.col("read.said").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every formatted conversation of the folder."""
    return conversation_digests(read_table(spark, folder, "conversations"))
