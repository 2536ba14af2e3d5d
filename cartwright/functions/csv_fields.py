"""Strict parsing of CSV records and their typed fields.

``from_csv`` and plain casts are permissive: they accept stray quotes, padded numbers and dates
without a time. A bulk load has to reject those, so every value must match a pattern first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from cartwright.functions.money import AMOUNT_TYPE

# One RFC 4180 field. The quantifiers are possessive, so a long field needs no backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_DIGITS_PATTERN = r"\A[0-9]+\z"
# Captures up to ten integer digits and three decimals; later decimals cannot affect the rounding.
_AMOUNT_PATTERN = r"\A0*([0-9]{1,10}(?:\z|\.[0-9]{1,3}))[0-9]*\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))\z"
)


def split_record(record: Column) -> Column:
    """Split a record into an array of fields, or return null if its quoting is malformed.

    An unquoted empty field is null and a quoted one is an empty string. Nothing is trimmed.
    """
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.rlike(_RECORD_PATTERN), transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def as_id(field: Column) -> Column:
    """Parse ASCII digits as a bigint; return null for any other input or on overflow."""
    return when(field.rlike(_DIGITS_PATTERN), field.try_cast("bigint"))


def as_amount(field: Column) -> Column:
    """Parse an unsigned decimal, rounded half up to cents; null if malformed or too large."""
    return regexp_extract(field, _AMOUNT_PATTERN, 1).try_cast(AMOUNT_TYPE)


def as_instant(field: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z`` or ``[+-]HH:MM``; null if invalid."""
    return when(field.rlike(_TIMESTAMP_PATTERN), field.try_cast("timestamp"))
