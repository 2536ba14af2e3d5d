"""Helpers for passing rows through an operator regardless of their ids and extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartwright.operators.frames import union_all
from cartwright.operators.joins import join_dimension
from cartwright.operators.sizing import broadcast_limit, fits_broadcast
from cartwright.session import preferring
from cartwright.sources.scratch import materialize

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each row is a whole document, so keep batches small to limit Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Each key sets four bits in one 64-bit word. Four keys per word give a 0.5% false positive rate.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_BYTES_PER_WORD = 16


def row_key(*other_columns: str) -> Column:
    """Build a key from ``doc_id`` and a text ``digest``, since ids may be null or duplicated."""
    values = [col(name) for name in ("text", *other_columns)]
    digest = xxhash64(*values, *(value.isNull() for value in values))
    return struct("doc_id", digest.alias("digest"))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. ``columns`` replace fields of the same name or are appended."""
    names = df.schema["row"].dataType.names
    fields = {name.lower(): col("row")[name].alias(name) for name in names}
    fields |= {name: column.alias(name) for name, column in columns.items()}
    return df.select(*fields.values())


def unpack_with_text(df: DataFrame, text: Column, **columns: Column) -> DataFrame:
    """Unpack rows with a new ``text``, recomputing ``n_chars`` (if present) where it changed."""
    df = df.withColumn("text", text)
    new_text = col("text")
    row_schema = df.schema["row"].dataType
    if "n_chars" not in row_schema.names:
        return unpack_rows(df, text=new_text, **columns)
    when_unchanged = when(new_text.eqNullSafe(col("row.text")), col("row.n_chars"))
    n_chars = when_unchanged.otherwise(
        length(new_text).cast(row_schema["n_chars"].dataType)
    )
    return unpack_rows(df, text=new_text, n_chars=n_chars, **columns)


def join_annotations(
    docs: DataFrame, key: Column, annotations: DataFrame, how: str
) -> DataFrame:
    """Pack the documents and join ``annotations`` on ``key``, minimizing shuffled text.

    If the annotations are too large to broadcast, a Bloom filter of their keys is broadcast
    instead, and only the documents that may match are shuffled.

    Args:
        docs: The documents.
        key: The expression that computes a document's join key.
        annotations: One row per ``key``, with any other columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    annotations = store(annotations)
    packed_docs = pack_rows(docs, key=key)
    if fits_broadcast(annotations):
        return packed_docs.join(broadcast(annotations), "key", how)
    candidates, unmatched = _split_by_bloom_filter(packed_docs, annotations)
    joined = join_dimension(
        candidates, annotations, "key", how, spread_by=["key"], repeats=True
    )
    return union_all([joined, unmatched]) if how in ("left", "left_anti") else joined


def exclude_keys(docs: DataFrame, key: Column, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose key is in ``exclusions``, whose ``key`` column must be unique."""
    return unpack_rows(
        join_annotations(docs, key, exclusions.select("key"), "left_anti")
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a step's result to shared storage and let Spark clean up its shuffle files."""
    with preferring(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def _split_by_bloom_filter(
    docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the annotation keys."""
    max_words = broadcast_limit(annotations.sparkSession) // _BYTES_PER_WORD
    n_words = max(1, min(annotations.count() // _KEYS_PER_WORD, max_words))
    word_index = pmod(xxhash64("key"), lit(n_words)).alias("word")
    mask = expr(
        " | ".join(f"shiftleft(1L, hash({seed}, key))" for seed in range(_BITS_PER_KEY))
    )
    bloom_filter = annotations.groupBy(word_index).agg(bit_or(mask).alias("marked"))

    probed = docs.select("*", word_index).join(broadcast(bloom_filter), "word", "left")
    is_candidate = zeroifnull("marked").bitwiseAND(mask) == mask
    return (
        probed.filter(is_candidate)[docs.columns],
        probed.filter(~is_candidate)[docs.columns],
    )
