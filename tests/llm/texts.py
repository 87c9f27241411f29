"""Shared test documents and text helpers. All texts are synthetic."""

import random
import re
import string

from pyspark.sql.functions import lit

from tests.support import frame

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = [
    "text_key",
    "fingerprint",
    "kept",
    "score",
    "label",
    "length",
    "rank",
    "row",
    "leader",
    "ids",
    "key",
]


def prose(seed, words, syllables=("ka", "lo", "mi", "ten", "ru", "sha", "o", "ber")):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\nTHREE",
    "one two three",
    "onetwothree",
    "ÉCOLE école e\u0301cole ß İ \xa0no-break\u2003em\x85next\x1cfile",
    "日本語のテキスト 🌱🌱 \U0001f469\u200d\U0001f4bb\ufe0f",
    "nul\x00inside\x00",
    "it's they're I'M we'll've ''s 's\n'd 12,345.60 x2",
    "before <|endoftext|> after<|endoftext|><|endoftext|>'s <|endoftext <s> </s> <unk>",
    "1234 !!! ...",
    "x" * 3000,
    prose(0, 70_000),
]
# Includes null IDs, a duplicate row, and an ID shared by two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, "one"),
    (3, "one"),
    (4, "another text"),
    (-(2**62), "o n e"),
]


def documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows, plus columns that collide with internal names."""
    docs = frame(spark, rows, "doc_id long, text string")
    return docs.coalesce(3).withColumns(
        {name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def shingles(text, width):
    words = split_words(text)
    return [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
