"""Byte-level byte-pair vocabularies: cutting text into words and reading the file.

A vocabulary file is read once on the driver and its text, a few megabytes
whatever the corpus, goes to the tasks; executors need no copy of the file.
"""

from __future__ import annotations

import json
import os
import re

import regex

# How byte-level BPE vocabularies of this family split text before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A space before a letter or digit always starts a word, so text can be cut
# there and each piece tokenized, and remembered, by itself.
PIECE_STARTS = re.compile(r" (?=[^\W_])")
# Longer pieces rarely come twice and aren't remembered.
LONGEST_REMEMBERED = 48


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    """The file's text, after checking that pieces can be tokenized apart."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    splitter = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return content


def special_strings(spec: dict) -> regex.Pattern | None:
    """What finds the vocabulary's special strings inside a text, longest first."""
    found = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
    return regex.compile("|".join(map(regex.escape, found))) if found else None


class Remembered(dict):
    """Results by piece, worked out on first use; starts over when full."""

    def __init__(self, work_out, most: int = 300_000):
        super().__init__()
        self.work_out, self.most = work_out, most

    def __missing__(self, piece: str):
        value = self.work_out(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= self.most:
                self.clear()
            self[piece] = value
        return value
