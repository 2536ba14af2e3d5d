"""Weighted sampling of sources to exact word budgets.

Each document gets a hash-based sampling key. Each source is range-partitioned and sorted by that
key, and prefix sums of document sizes locate the cutoff where its budget is exhausted. A budget
larger than the source is filled with full epochs first. The sampling plan has one row per source,
and document text is never sorted.

Sizes are word counts, with 0 for null text. A null source is treated as its own source.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cartwright.llm.rows import pack_rows, store, unpack_rows, unpack_with_text
from cartwright.llm.text import words
from cartwright.operators.frames import literal_rows
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import number_rows

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, defaulting to 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a weight cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = literal_rows(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(lookup, col("source").eqNullSafe(col("name")), "left")
        return joined.drop("name").fillna({"weight": 0.0})

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin in source name order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((col("position") - 1) % len(weights)).cast("int")
        ranked = number_rows(sources, [asc_nulls_last("source")])
        return ranked.withColumn("weight", lit(list(map(float, weights)))[index]).drop(
            "position"
        )

    return add_weights


def allocate_word_budget(
    docs: DataFrame,
    weighting: Weighting,
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``text`` and ``source``.

    Each source contributes its target, rounded half up to a whole word. It can fall short only
    when the cutoff lands on duplicate rows, which share a sampling key and get equal allocations.
    The shortfall is under one word per duplicate. Sampling is deterministic for given rows and
    seed.

    Args:
        docs: Input documents. Columns are preserved unless one of the four new ones replaces them.
        weighting: Function that assigns a weight to each source.
        total_share: Size of the mix relative to the input corpus.
        max_epochs: Maximum number of passes over a source. Any excess budget is redistributed to
            the other sources by weight.
        seed: Seed for the sampling order within each source.

    Returns:
        The input rows with ``size``, ``source_size``, the source's ``target``, and ``taken``, the
        number of words sampled.
    """
    keyed_docs = pack_rows(
        docs,
        group=struct("source"),
        draw=xxhash64(lit(seed), "doc_id", "text"),
        size=F.size(words("text")).cast("long"),
    )
    key_counts = store(
        keyed_docs.groupBy("group", "draw").agg(
            F.sum("size").alias("words"), count("*").alias("rows")
        )
    )
    sources = store(
        key_counts.groupBy("group.source").agg(F.sum("words").alias("source_size"))
    )
    plan = _compute_sampling_cutoffs(
        key_counts,
        _compute_source_targets(store(weighting(sources)), total_share, max_epochs),
    )

    size = col("size")
    sampling_key = col("draw")
    cutoff = col("cut")
    partial_epoch_words = (
        when(sampling_key < cutoff, size)
        .when(sampling_key == cutoff, least(size, "part"))
        .otherwise(0)
    )
    return unpack_rows(
        join_dimension(
            keyed_docs, store(plan), "group", spread_by=["draw"], repeats=True
        ),
        size=size,
        source_size=col("source_size"),
        target=col("target"),
        taken=col("epochs") * size + partial_epoch_words,
    )


def mix_corpus(docs: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Build the mixed corpus, with one row per document and epoch from ``allocate_word_budget``.

    ``epoch`` starts at 1, and ``taken`` becomes the word count of each output row. The document at
    a source's cutoff is truncated to that count. Documents with no words are dropped.
    """
    size = col("size")
    sampled_words = col("taken")
    epochs = when(
        sampled_words > 0, sequence(lit(1), ceil(sampled_words / size).cast("int"))
    )
    samples = allocate_word_budget(docs, weighting, **options).withColumn(
        "epoch", explode(epochs)
    )
    samples = samples.withColumn(
        "taken", least(size, sampled_words - (col("epoch") - 1) * size)
    )

    row = col("row")
    prefix = F.slice(words(row["text"], r"\G\s*+\S++"), 1, row["taken"].cast("int"))
    text = when(row["taken"] < row["size"], array_join(prefix, "")).otherwise(
        row["text"]
    )
    return unpack_with_text(pack_rows(samples), text)


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_before``, the exclusive prefix sum of each value column within its group.

    Range partitioning spreads a large group across partitions. One window sums within each
    partition, and another computes offsets from the partition totals.
    """
    partitioned = store(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "block", spark_partition_id()
        )
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(*group_cols).orderBy("block").rowsBetween(*preceding_rows)
    )
    local_window = (
        Window.partitionBy(*group_cols, "block")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_rows)
    )

    def sum_preceding(name: str, window: Window) -> Column:
        return coalesce(F.sum(name).over(window), lit(0))

    totals = partitioned.groupBy(*group_cols, "block").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offset = struct(
        *(sum_preceding(name, offset_window).alias(name) for name in value_cols)
    )
    with_offsets = partitioned.join(
        totals.select(*group_cols, "block", offset.alias("offset")),
        [*group_cols, "block"],
    )
    sums = {
        f"{name}_before": col("offset")[name] + sum_preceding(name, local_window)
        for name in value_cols
    }
    return with_offsets.withColumns(sums).drop("block", "offset")


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget in proportion to weight, capping each source at its limit.

    Uses water-filling: sources saturate in order of limit / weight. Each possible prefix of
    saturated sources implies a words-per-weight rate for the rest, and the maximum is the solution.
    """
    weight = col("weight")
    sources = sources.withColumn("limit", max_epochs * col("source_size"))
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum(weight)).fillna(0).first()
    )
    running_totals = prefix_sums(
        sources.filter(weight > 0),
        [],
        [col("limit") / weight, "source"],
        ["limit", "weight"],
    )
    remaining_words = total_share * total_words - col("limit_before")
    remaining_weight = greatest(total_weight - col("weight_before"), weight)
    rate = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = least(col("limit").cast("double"), rate * weight)
    return sources.select(
        struct("source").alias("group"), "source_size", target.alias("target")
    )


def _compute_sampling_cutoffs(key_counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full ``epochs``, cutoff key (``cut``) and words per cutoff row (``part``)."""
    budget = F.round("target").cast("long")
    size = greatest("source_size", lit(1))
    budgets = targets.withColumns(
        {"epochs": _integer_divide(budget, size), "rest": budget % size}
    )
    running_totals = prefix_sums(key_counts, ["group"], ["draw"], ["words"])
    remaining_words = col("rest") - col("words_before")
    cutoffs = (
        join_dimension(
            running_totals,
            budgets.select("group", "rest"),
            "group",
            keys_like=key_counts,
        )
        .filter((remaining_words > 0) & (remaining_words <= col("words")))
        .select(
            "group",
            col("draw").alias("cut"),
            _integer_divide(remaining_words, "rows").alias("part"),
        )
    )
    return budgets.join(cutoffs, "group", "left").drop("rest")


def _integer_divide(dividend: Column, divisor: Column | str) -> Column:
    return call_function("div", dividend, divisor)
