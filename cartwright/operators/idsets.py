"""Exact set operations on integer ids, packed into 64-bit bitmaps before any shuffle.

Sequential ids are dense, so map-side packing shrinks a table's keys by up to 64x. Sparse ids do not
benefit and cost the same as a plain ``distinct``. In a composite key, the first column is the id.
Null ids are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, zeroifnull

from cartwright.operators.joins import prefilter_by_keys


def bitmap_word_index(id_col: str) -> Column:
    """Return the index of the bitmap ``word`` that contains the id."""
    return expr(f"`{id_col}` >> 6 AS word")


def bitmap_bit_mask(id_col: str) -> Column:
    """Return the id's bit mask within its word."""
    return expr(f"1L << int(`{id_col}` & 63)")


def pack_bitmaps(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ids into ``bits`` per ``word`` and remaining key columns, with any ``extra_aggs``."""
    bits = bit_or(bitmap_bit_mask(key_cols[0])).alias("bits")
    return df.groupBy(bitmap_word_index(key_cols[0]), *key_cols[1:]).agg(
        bits, *extra_aggs
    )


def id_count() -> Column:
    """Return an aggregate expression that counts the ids in packed bitmaps."""
    return zeroifnull(F.sum(bit_count("bits")))


def intersect_keys(
    keys_df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``keys_df`` that exist in ``stored_df``."""
    return _combine_bitmaps(keys_df, stored_df, key_cols, "bits & stored_bits")


def subtract_keys(
    keys_df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``keys_df`` that are missing from ``stored_df``."""
    return _combine_bitmaps(
        keys_df, stored_df, key_cols, "bits & ~coalesce(stored_bits, 0L)"
    )


def unpack_bitmaps(bitmaps: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Expand bitmaps into one key row per set bit."""
    return (
        bitmaps.filter("bits != 0")
        .withColumn("offset", expr("explode(sequence(0, 63))"))
        .filter("bit_get(bits, offset) = 1")
        .selectExpr(f"(word << 6) + offset AS `{key_cols[0]}`", *key_cols[1:])
    )


def _combine_bitmaps(
    keys_df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str], bits_expr: str
) -> DataFrame:
    stored_bitmaps = pack_bitmaps(
        prefilter_by_keys(stored_df.select(*key_cols), keys_df, key_cols), key_cols
    )
    stored_bitmaps = stored_bitmaps.withColumnRenamed("bits", "stored_bits")
    joined = pack_bitmaps(keys_df, key_cols).join(
        stored_bitmaps, ["word", *key_cols[1:]], "left"
    )
    return unpack_bitmaps(joined.withColumn("bits", expr(bits_expr)), key_cols)
