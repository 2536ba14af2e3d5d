import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from cartwright.llm.mixing import (
    allocate_word_budget,
    cyclic_weights,
    fixed_weights,
    mix_corpus,
)
from tests.llm.support import (
    assert_keeps_columns,
    make_documents_df,
    edge_case_texts,
    random_text,
    split_words,
)
from tests.support import collect_multiset


def round_half_up(value):
    return math.floor(value + 0.5)


def redistribute_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sizes.total() - sum(3 * sizes[source] for source in capped)
        rate = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sizes if rate * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * sizes[source], rate * weights[source])
                for source in sizes
            }
        capped |= over_cap


def test_fills_each_source_budget_in_hash_order(spark, configure, as_if_large):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    counts = {"Z": 150, "a": 1, "b": 12, "c": 20, "é": 30, None: 25}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, random_text(n, n % 50), "en", source) for n, source in enumerate(sources, 1)
    ]
    docs_df = make_documents_df(spark, rows)
    allocated_df = allocate_word_budget(docs_df, cyclic_weights([1, 2, 3]), seed=7)
    assert_keeps_columns(allocated_df, docs_df)

    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_targets(sizes, dict(zip(counts, [1, 2, 3, 1, 2, 3])))
    assert targets["b"] == 3 * sizes["b"] and targets["Z"] < sizes["Z"]
    remaining = {
        source: round_half_up(target) % sizes[source]
        for source, target in targets.items()
    }
    result = allocated_df.orderBy(xxhash64(lit(7), "doc_id", "text")).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        partial_epoch_words = min(remaining[row.source], row.size)
        remaining[row.source] -= partial_epoch_words
        assert (
            row.taken
            == round_half_up(row.target) // row.source_size * row.size
            + partial_epoch_words
        )


def test_mixed_word_counts_match_allocated_budgets(spark):
    sources = ["large"] * 40 + ["small"] * 10 + ["unlisted"] * 2
    rows = [
        (n, "\n " + random_text(n, 31), "en", source)
        for n, source in enumerate(sources)
    ]
    mixed_rows = mix_corpus(
        make_documents_df(spark, rows), fixed_weights({"large": 5, "small": 4})
    ).collect()
    word_counts = Counter()
    epochs_by_doc = defaultdict(list)
    for row in mixed_rows:
        assert rows[row.doc_id][1].startswith(row.text) and row.n_chars == len(row.text)
        assert row.taken == len(row.text.split()) > 0
        word_counts[row.source] += row.taken
        epochs_by_doc[row.doc_id].append(row.epoch)
    assert word_counts == {
        "large": round_half_up(52 * 31 * 5 / 9),
        "small": round_half_up(52 * 31 * 4 / 9),
    }
    assert all(
        sorted(epochs) == list(range(1, len(epochs) + 1))
        for epochs in epochs_by_doc.values()
    )


def test_handles_edge_cases_and_duplicates_at_budget_cutoff(spark):
    rows = [
        *edge_case_texts(),
        *[(1, random_text(1, 1000), None, "copies")] * 10,
        (2, None, None, "empty"),
    ]
    allocated_df = allocate_word_budget(
        make_documents_df(spark, rows), cyclic_weights([1])
    )
    assert collect_multiset(allocated_df.select("doc_id", "text")) == Counter(
        row[:2] for row in rows
    )
    for source, target, taken in (
        allocated_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert 0 <= round_half_up(target) - taken < 10 and (taken > 0) == (
            source != "empty"
        )


def test_empty_input(spark):
    assert (
        mix_corpus(make_documents_df(spark, []), cyclic_weights([1, 2])).collect() == []
    )
