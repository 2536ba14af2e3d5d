"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word n-grams are broadcast, and every document n-gram is looked up in
them during the scan. Only candidate matches are kept, and they are then verified word for word, so
hash collisions cause no false positives.

Text is compared after ASCII lowercasing, with ASCII punctuation treated as whitespace. An item
shorter than the window is a single n-gram. Null and empty texts have no words and match nothing.
Items that share an ``item_id`` count as one item; an item without an id still matches but is not
listed. Duplicate documents are kept and get the same result. Other columns are ignored, or
preserved by functions that return documents.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartwright.llm.arrays import bind_once, total, ngram_hashes
from cartwright.llm.rows import (
    join_annotations,
    row_key,
    store,
    unpack_with_text,
    exclude_keys,
)
from cartwright.llm.text import (
    BARE_WORD_PATTERN,
    ascii_lower,
    find_match_spans,
    merge_spans,
    replace_spans,
    words,
)
from cartwright.operators.frames import union_all
from cartwright.operators.joins import join_dimension


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    hashes_per_pass: int = 4_000_000,
) -> DataFrame:
    """Return one row for each distinct document that contains a benchmark n-gram.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        benchmark: Rows with ``item_id`` and ``text``.
        window: The n-gram size in words.
        min_percent: Minimum percentage of matched words for a document to be contaminated.
        hashes_per_pass: Limits the broadcast size. A larger benchmark takes several scans.

    Returns:
        ``key``, the matched ``spans`` as word offsets, ``n_hit``, the ``items`` sorted as strings,
        and ``contaminated``.
    """
    index = store(_build_benchmark_index(benchmark, window))
    index_size, widths = index.agg(count("*"), collect_set("width")).first()
    num_passes = max(1, math.ceil(index_size / hashes_per_pass))
    windows = _explode_windows(_tokenize(docs, key=row_key()), lit(widths or [window]))

    def find_candidates(pass_index: int) -> DataFrame:
        hashes = index.select("hash").filter(
            pmod("hash", lit(num_passes)) == pass_index
        )
        matched = windows.join(broadcast(hashes), "hash", "left_semi")
        return store(
            matched.select("key", size("words").alias("n_words"), *_window_columns())
        )

    candidates = union_all(map(find_candidates, range(num_passes)))
    hits = join_dimension(
        candidates, index.select("phrase", "items"), "phrase", repeats=True
    )
    span = struct("start", (col("start") + col("width")).alias("end"))
    passages = hits.groupBy("key", "n_words").agg(
        merge_spans(collect_set(span)).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
    )
    n_hit = total(transform("spans", lambda hit: hit["end"] - hit["start"]))
    is_contaminated = 100 * col("n_hit") >= min_percent * col("n_words").cast("long")
    return passages.withColumn("n_hit", n_hit).select(
        "key", "spans", "n_hit", "items", is_contaminated.alias("contaminated")
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` per document."""
    n_words = size(words("text", BARE_WORD_PATTERN)).cast("long")
    word_counts = docs.select(row_key().alias("key"), n_words.alias("n_words"))
    passages = store(
        find_contaminated_passages(docs, benchmark, **options).drop("spans")
    )
    return join_dimension(word_counts, passages, "key", "left", repeats=True).select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("items", array()).alias("items"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop contaminated documents and return the rest unchanged."""
    return exclude_keys(
        docs,
        row_key(),
        find_contaminated_passages(docs, benchmark, **options).filter("contaminated"),
    )


def remove_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return all documents with each matched passage removed, from its first word to its last."""
    passages = find_contaminated_passages(docs, benchmark, **options).select(
        "key", "spans"
    )
    text = col("row.text")

    def to_char_spans(word_offsets: Column) -> Column:
        def convert_span(span: Column) -> Column:
            start = word_offsets[span["start"]]["start"]
            end = word_offsets[span["end"] - 1]["end"]
            return struct(
                start.alias("start"), end.alias("end"), lit("").alias("filler")
            )

        return transform("spans", convert_span)

    char_spans = when(
        col("spans").isNotNull(),
        bind_once(find_match_spans(text, BARE_WORD_PATTERN), to_char_spans),
    )
    annotated = join_annotations(docs, row_key(), passages, "left")
    return unpack_with_text(annotated, replace_spans(text, char_spans))


def _build_benchmark_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Build an inverted index from each benchmark n-gram to the ``items`` that contain it."""
    items = _tokenize(benchmark, key=col("item_id").cast("string"))
    width = greatest(least(size("words"), lit(window)), lit(1))
    windows = _explode_windows(items, array(width)).select(
        "key", "hash", *_window_columns()
    )
    item_ids = sort_array(collect_set("key"))
    return windows.groupBy("hash", "width", "phrase").agg(item_ids.alias("items"))


def _tokenize(df: DataFrame, key: Column) -> DataFrame:
    df = df.select(
        key.alias("key"), words(ascii_lower("text"), BARE_WORD_PATTERN).alias("words")
    )
    return df.withColumn("hashes", ngram_hashes(col("words"), 1))


def _explode_windows(tokenized: DataFrame, widths: Column) -> DataFrame:
    """Explode to one row per ``width`` and ``start``. Codegen iterates them without copying."""
    last_start = size("words") - col("width")
    return (
        tokenized.withColumn("width", explode(widths))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("hash", xxhash64(F.slice("hashes", col("start") + 1, col("width"))))
    )


def _window_columns() -> list[Column]:
    phrase = array_join(F.slice("words", col("start") + 1, col("width")), " ")
    return [col("start"), col("width"), phrase.alias("phrase")]
