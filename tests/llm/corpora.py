"""Small test corpora. All text here and in the tests is synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldseries.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "version",
    "host",
    "count",
    "label_",
    "part",
    "root",
    "working_0",
    "WORKING_1",
    "odd.name",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sé", "vor", "ni"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "\n\nÄÖ  ü x y 　z 漢字 🙂🙂 a\x00b \x1c c\r\n",
    "▁ ▁▁literal <|endoftext|>  <|endoftext|> <s> it's  're 12 345 ",
    "12 34 -- #*$",
    "la " * 300,
    "x" * 3000,
]
# Longer than the chunk of text that a task processes at a time.
VERY_LONG_TEXT = generate_text(99, 170_000)


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None, *CONFLICTING_COLUMNS)
        for row in rows
    ]
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return create_small_dataframe(spark, padded_rows, schema).coalesce(partitions)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_extra_columns_unchanged(rows: Sequence[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
