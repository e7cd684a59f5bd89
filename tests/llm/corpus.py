"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.rows import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Two synthetic languages, each defined as (common words, syllables used to build other words).
LANGUAGES = {
    "aa": ("ka lo mi tu".split(), "ka lo mi tu na pe wi ho la ku".split()),
    "zz": ("szé drz brr vy".split(), "szé drz brr vy gch żó czy fr bd zg".split()),
}

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed: object, words: int = 120, language: str = "aa") -> str:
    """Generate seeded text in a synthetic language, about a third of it common words."""
    rng, (common_words, syllables) = Random(str(seed)), LANGUAGES[language]
    tokens = [
        (
            rng.choice(common_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12 345 !!",
    "same same same same same same same same same same same same",
    "a line\n\na line\n \n \na line\r\na line",
    "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301 \u212aelvin 漢字 😀😀 it's I'LL",
    "no\u00a0break\u2003em\u3000wide \u00a0 \x1c\x85 nul\x00byte \ufeff\ufffd",
    "two  spaces   and <|endoftext|>  <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>  ",
    "trailing space ",
    "q" * 3000 + "an" * 500,
    prose("long", 30_000),
]

# Covers null IDs, a duplicate row, one ID with two texts, and nulls in all remaining columns.
EDGE_CASE_ROWS = [
    *(
        (i, text, "aa", "web", len(text or ""))
        for i, text in enumerate(EDGE_CASE_TEXTS, 900)
    ),
    *[(950, prose("twice"), "aa", "web", 1)] * 2,
    (951, prose("one"), None, None, None),
    (951, prose("another"), "aa", "", 0),
    (None, prose("unnamed"), "aa", "web", 1),
    (None, None, None, None, None),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "aa"
) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    rows = [(i, text, lang, "web", len(text or "")) for i, text in enumerate(texts)]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one that needs quoting."""
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "odd.name"], lit("clash"))
    )


def assert_matches_sql(actual: DataFrame, docs: DataFrame, query: str) -> None:
    """Assert that `actual` matches a DuckDB query over `documents` on the query's columns."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.register("documents", docs.toArrow())
        expected = connection.sql(query)
        assert_same_rows(actual.select(*expected.columns), expected.fetchall())
