"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from cartwright.llm.tables import SCHEMAS
from tests.support import make_df, to_arrow

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "words",
    "hash",
    "group",
    "start",
    "block",
    "count",
    "tag",
    "a.b",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_text(seed: object, n_words: int, word_length: int = 5) -> str:
    """Generate random words, unlikely to repeat elsewhere, with a period after every seventh."""
    rng = random.Random(str(seed))
    lengths = (word_length + rng.randint(-1, 1) for _ in range(n_words))
    words = ("".join(rng.choices(ascii_lowercase, k=length)) for length in lengths)
    return " ".join(
        word + "." * (position % 7 == 0) for position, word in enumerate(words, 1)
    )


def edge_case_texts(first_id: int = 9000) -> list[tuple]:
    """Return (id, text) edge cases: null, empty, blank, non-ASCII, long, duplicate and null ID."""
    blank = " \t\n\x0b\x0c\r"
    non_ascii = "İI ıi É\u00a0é 😀 字\u2028x"
    texts = [None, "", blank, non_ascii, "x" * 50_000, random_text("long", 20_000)]
    duplicate = (first_id - 1, random_text("twin", 35))
    id_edge_cases = [
        (first_id - 1, random_text("same id", 35)),
        (None, random_text("no id", 35)),
        (None, None),
    ]
    return [*enumerate(texts, first_id), duplicate, duplicate, *id_edge_cases]


def document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Expand (id, text) tuples, with optional language and source, to full ``documents`` rows."""
    with_defaults = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    return [(*row, None if row[1] is None else len(row[1])) for row in with_defaults]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(
        make_df(spark, SCHEMAS["documents"], document_rows(rows))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    # Map columns cannot be compared or hashed, so operators must pass them through unchanged.
    return df.select(
        "*", *(create_map(lit(1), lit(name)).alias(name) for name in CLASHING_COLUMNS)
    )


def assert_keeps_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes[: len(input_df.columns)] == input_df.dtypes


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        arrow_table = to_arrow(StructType.fromDDL(ddl), tables.get(name, []))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
