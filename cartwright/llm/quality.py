"""Quality filters with thresholds derived from the corpus, per language and source.

Fixed thresholds do not generalize: code has more symbols than prose, and German has longer words
than English. Each signal is summarized in a quantile sketch per language and source, and a
document is rejected if it falls outside its group's interquartile range (IQR) fences. Unlike a
percentile cutoff, this rejects nothing from a group with no outliers.

The sketch is DDSketch (Masson, Rim and Lee, VLDB 2019), which stores counts in logarithmic buckets.
Sketches merge by adding counts, so thresholds do not depend on partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_entries,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from cartwright.llm.arrays import bind_once, total, ngram_hashes
from cartwright.llm.rows import row_key, store, exclude_keys
from cartwright.llm.text import NON_WHITESPACE_PATTERN, null_to_empty, words
from cartwright.operators.joins import join_dimension

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum distance from quartile to outlier threshold, per signal. If most documents in a group
# have no symbols, the IQR is zero, and a single symbol must not make a document an outlier.
SIGNAL_MARGINS = {
    "word_length": 1.0,
    "symbols_per_word": 0.1,
    "capital_share": 0.15,
    "punctuation_share": 0.1,
    "repeated_line_share": 0.5,
}

_MIN_WORDS = 20
_MAX_REPEAT_PERCENT = 30
_REPEAT_WINDOW = 8
# Averages over fewer words than this are noisy, so their thresholds are widened to compensate.
_STABLE_SIGNAL_WORDS = 100

# Buckets are sized for 1% relative error. Values below the minimum are clamped to it.
_BUCKET_RATIO = 1.01 / 0.99
_MIN_SKETCH_VALUE = 1e-4


def evaluate_quality(
    docs: DataFrame,
    *,
    iqr_multiplier: float = 3.0,
    margins: Mapping[str, float] = SIGNAL_MARGINS,
    min_docs: int = 50,
) -> DataFrame:
    """Evaluate the quality rules for each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    A text with fewer than 20 words, or over 30% of its words in repeated 8-grams, is flagged as
    ``base_failed``: it is always rejected and excluded from threshold estimation. Null text has no
    words. A null language or source forms its own group. Duplicate rows each count and get the
    same result, and a value exactly on a threshold passes. Other columns are ignored.

    Args:
        docs: Input documents.
        iqr_multiplier: Distance from the quartiles to the outlier thresholds, in IQRs.
        margins: Signals to evaluate, each with its minimum distance from quartile to threshold.
        min_docs: Minimum group size. Smaller groups fall back to the merged sketch for their
            language, then for the whole corpus.

    Returns:
        ``key``, ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``, and ``outliers``,
        the names of the signals outside their thresholds.
    """
    metrics = store(compute_text_metrics(docs))
    sketches = store(build_quantile_sketches(metrics.filter(~col("base_failed"))))
    quartiles = store(group_quartiles(sketches, min_docs))
    with_quartiles = join_dimension(metrics, quartiles, "group", "left", repeats=True)
    noise_factor = sqrt(
        greatest(try_divide(lit(_STABLE_SIGNAL_WORDS), "n_words"), lit(1.0))
    )

    def flag_outlier(name: str) -> Column:
        value, q1, q3 = _quality_signals()[name], *(
            col("quartiles")[name][i] for i in (0, 1)
        )
        tolerance = (
            greatest(iqr_multiplier * (q3 - q1), lit(margins[name])) * noise_factor
        )
        return when(greatest(q1 - value, value - q3) > tolerance, name)

    outliers = array_compact(array(*map(flag_outlier, margins)))
    passes_checks = ~col("base_failed") & (size("outliers") == 0)
    return with_quartiles.withColumn("outliers", outliers).select(
        "key",
        "key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_checks.alias("kept"),
        "outliers",
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    rejected = evaluate_quality(docs, **options).filter(~col("kept"))
    return exclude_keys(
        docs, row_key("lang", "source"), rejected.select("key").distinct()
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, ``group``, raw signal counts and ``base_failed`` flag."""
    lines = F.filter(
        split(null_to_empty("text"), "\n"),
        lambda line: line.rlike(NON_WHITESPACE_PATTERN),
    )
    tokenized = docs.select(
        row_key("lang", "source").alias("key"),
        struct("lang", "source").alias("group"),
        "text",
        words("text").alias("words"),
        lines.alias("lines"),
    )

    def count_chars(pattern: str) -> Column:
        return length(array_join(words("text", f"{pattern}+"), ""))

    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_punctuation": count_chars(r"\p{Punct}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind_once(
            ngram_hashes(col("words"), _REPEAT_WINDOW), _count_repeated_words
        ),
    }
    is_too_short = col("n_words") < _MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > _MAX_REPEAT_PERCENT * col("n_words")
    return tokenized.select(
        "key",
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    ).withColumn("base_failed", is_too_short | is_repetitive)


def build_quantile_sketches(metrics: DataFrame) -> DataFrame:
    """Count documents per ``group``, ``signal`` and DDSketch ``bucket``."""
    entries = (
        item
        for name, value in _quality_signals().items()
        for item in (lit(name), value)
    )
    values = metrics.select(
        "group", explode(create_map(*entries)).alias("signal", "value")
    )
    bucket = ceil(
        log(greatest("value", lit(_MIN_SKETCH_VALUE))) / math.log(_BUCKET_RATIO)
    )
    return values.groupBy("group", "signal", bucket.alias("bucket")).count()


def group_quartiles(sketches: DataFrame, min_docs: int) -> DataFrame:
    """Return each ``group`` with a ``quartiles`` map from signal to first and third quartile."""
    sketches = sketches.withColumn("language", struct("group.lang"))
    # Safe to collect: the corpus-level result has one row per signal.
    corpus_quartiles = {
        row.signal: row.ends for row in _quartiles(sketches, []).collect()
    }
    fallback = create_map(
        *(lit(item) for entry in corpus_quartiles.items() for item in entry)
    )

    def build_quartile_map(group_cols: Sequence[str], output_col: str) -> DataFrame:
        by_signal = map_from_entries(collect_list(struct("signal", "ends")))
        has_min_docs = F.min("n_docs") >= min_docs
        return (
            _quartiles(sketches, group_cols)
            .groupBy(*group_cols)
            .agg(when(has_min_docs, by_signal).alias(output_col))
        )

    by_group = build_quartile_map(["group", "language"], "own")
    by_language = build_quartile_map(["language"], "merged")
    joined = join_dimension(
        by_group, by_language, "language", keys_like=sketches, spread_by=["group"]
    )
    quartiles = coalesce("own", "merged", fallback.cast("map<string, array<double>>"))
    return joined.select("group", quartiles.alias("quartiles"))


def _quartiles(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols`` and estimate Q1 and Q3. Windows hold one row per bucket."""
    merged = sketches.groupBy(*group_cols, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )
    sketch_window = Window.partitionBy(*group_cols, "signal")
    rank = F.sum("count").over(sketch_window.orderBy("bucket")) / F.sum("count").over(
        sketch_window
    )
    bucket_value = 2 * F.pow(_BUCKET_RATIO, "bucket") / (_BUCKET_RATIO + 1)
    quartiles = array(
        *(F.min(when(col("rank") >= q, bucket_value)) for q in (0.25, 0.75))
    )
    ranked = merged.withColumn("rank", rank).groupBy(*group_cols, "signal")
    return ranked.agg(quartiles.alias("ends"), F.sum("count").alias("n_docs"))


def _quality_signals() -> dict[str, Column]:
    return {
        "word_length": try_divide("word_chars", "n_words"),
        "symbols_per_word": try_divide("n_symbols", "n_words"),
        "capital_share": try_divide("n_capitals", "word_chars"),
        "punctuation_share": try_divide("n_punctuation", "word_chars"),
        "repeated_line_share": try_divide("n_dup_lines", "n_lines"),
    }


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once in ``windows``."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                *(get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(_REPEAT_WINDOW))

        return total(transform(starts, count_new_words))

    ngrams = transform(
        windows,
        lambda ngram_hash, index: struct(
            ngram_hash.alias("hash"), index.alias("start")
        ),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind_once(
            bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
    )
