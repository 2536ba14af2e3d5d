"""Locale-independent text expressions that operate on code points."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    collate,
    lit,
    lower,
    regexp_extract_all,
)


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode's default case mapping.

    Plain ``lower`` uses the JVM locale, which maps ``I`` to a dotless i under a Turkish
    locale. The root collation gives the same result everywhere.
    """
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def ngrams(text: Column | str, width: int) -> Column:
    """Return the distinct n-grams of ``width`` code points; empty if the text is shorter."""
    # Use a single lookahead pass: ``substring`` would rescan the UTF-8 bytes for every position.
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{width}}}))."), 1))


def like_contains_pattern(substring: str) -> str:
    """Build a ``LIKE`` pattern that matches ``substring`` anywhere, escaping its wildcards."""
    return "%" + re.sub(r"([%_\\])", r"\\\1", substring) + "%"
