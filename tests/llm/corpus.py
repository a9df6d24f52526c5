"""Synthetic text generators and pure-Python reference helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.reshape import create_literal_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé".split()
# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "_row",
    "result",
    "key",
    "doc",
    "tag",
    "data",
    "it",
    "label",
    "text_tag",
    "_salt",
    "_match_0",
    "a.b",
]


def generate_words(generator: random.Random, num_words: int) -> list[str]:
    return [
        "".join(generator.choices(SYLLABLES, k=generator.randint(1, 3)))
        for _ in range(num_words)
    ]


def generate_text(generator: random.Random, num_words: int) -> str:
    return " ".join(generate_words(generator, num_words))


def replace_random_words(generator: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in generator.sample(range(len(words)), num_edits):
        words[index] = f"new{generator.randrange(10**6)}"
    return " ".join(words)


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with sequential IDs starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows covering nulls, empty and very long texts, and duplicate rows and IDs."""
    generator = random.Random(5)
    duplicate_text = generate_text(generator, 120)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \n\n!!\n", "a"),
        (4, generate_text(generator, 200_000), "b"),
        (5, "x" * 300_000, "b"),
        (6, duplicate_text, "a"),
        (6, duplicate_text, "a"),
        (7, generate_text(generator, 90), "a"),
        (7, generate_text(generator, 80), "b"),
        (None, generate_text(generator, 70), None),
        (None, None, None),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``make_edge_case_rows`` plus the ``CONFLICTING_COLUMNS``, each filled with its own name."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            "source string",
            *[f"`{name}` string" for name in CONFLICTING_COLUMNS],
        ]
    )
    return create_literal_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()], schema
    )


def assert_input_preserved(rows: Sequence) -> None:
    """Assert that ``rows`` match ``make_edge_case_documents``, ignoring row order and appended result columns."""
    input_values = [tuple(row)[: 3 + len(CONFLICTING_COLUMNS)] for row in rows]
    assert sorted(input_values, key=repr) == sorted(
        [(*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()], key=repr
    )
