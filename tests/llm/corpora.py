"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from loanscope.sources.tables import small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "ÀB c 😀\x00 İ x",
    "\n\nword\n \nword\n",
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def random_prose(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba ko ré mi tu sel dra ñu po the an or",
) -> str:
    parts = syllables.split()
    words = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)]
    return (
        " ".join(
            word + rng.choice(["", "", "", "", "", ",", "."]) for word in words
        ).capitalize()
        + "."
    )


def documents(spark, texts, ids=None, sources=None):
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (i, text, "en", source, text and len(text) or None)
        for i, text, source in zip(ids, texts, sources)
    ]
    return small_table(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df, *names: str):
    """Add columns that collide with an operator's internal column names, plus one whose name requires quoting."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in (*names, "a.b c")))
