import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwright.llm import jaccard
from cartwright.llm.divide_skip import InvertedIndex, merge_skip
from cartwright.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    make_documents_df,
    lower,
    edge_case_texts,
    random_text,
    split_words,
)
from tests.support import collect_multiset


def mutate_text(text, seed, num_edits):
    """Randomly replace or delete words. Some replacements are shared between edits."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 9)] = rng.choice(
            ["", "common", f"own{rng.random()}"]
        )
    return " ".join(words)


def make_corpus():
    texts = [random_text(seed, 60) for seed in range(10)]
    for family, length in enumerate([45, 120, 200]):
        base = random_text(f"family {family}", length)
        texts += [
            mutate_text(base, f"{family} {variant}", variant % 6)
            for variant in range(30)
        ]
    chain = random_text("chain", 160).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 60, 4)]
    texts += [
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "two one",
        "a a a a",
        "a a a a a a a",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_texts(), (None, texts[0]), (8000, "")]


def brute_force(rows, width, percent):
    def get_shingles(text):
        words = split_words(lower(text))
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    shingles = [get_shingles(text) for _, text in rows]
    degrees = Counter()
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update([a, b])
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(label):
        ids = (
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        )
        return min(ids, default=None)

    return [
        (row[0], len(shingles[i]), get_min_doc_id(labels[i]), degrees[i])
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "chunk"), [(3, 90, 500_000), (5, 80, 4000)]
)
def test_clusters_match_brute_force(spark, width, percent, chunk):
    options = {"shingle_words": width, "min_percent": percent, "chunk_shingles": chunk}
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, make_corpus()), block_bytes=9000, **options
    )
    expected = Counter(row[:3] for row in brute_force(make_corpus(), width, percent))
    assert collect_multiset(clusters_df.drop("key", "first")) == expected


def test_counts_each_edge_once_across_hubs_and_chunks(spark, as_if_large):
    options = {
        "shingle_words": 3,
        "min_percent": 85,
        "chunk_shingles": 6000,
        "count_links": True,
    }
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, make_corpus()), **options
    )
    assert collect_multiset(clusters_df.drop("key", "first")) == Counter(
        brute_force(make_corpus(), 3, 85)
    )


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = random_text("edge", 12).split()
    below_threshold = random_text("below", 11).split()
    texts = map(
        " ".join,
        [at_threshold, at_threshold[:-1], below_threshold, below_threshold[:-1]],
    )
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), shingle_words=3, min_percent=90
    )
    assert collect_multiset(clusters_df.drop("key", "first")).keys() == {
        (0, 10, 0),
        (1, 9, 0),
        (2, 9, 2),
        (3, 8, 3),
    }


def test_large_cluster_avoids_all_pairs_chunk_comparison(spark, monkeypatch):
    original_search, row_counts = jaccard._search, []

    def search_spy(*args):
        result_df = original_search(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(jaccard, "_search", search_spy)
    rows = [
        (doc_id, mutate_text(random_text("crowd", 600), doc_id, 3))
        for doc_id in range(400)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), chunk_shingles=10_000
    )
    assert collect_multiset(clusters_df.select("component_id")) == {(0,): 400}
    # Comparing all pairs of 40 chunks would replicate every document 40 times per hub.
    assert sum(row_counts) < 10 * len(rows)


def test_keeps_one_row_per_cluster(spark):
    base = random_text("base", 200)
    rows = [
        (3, base),
        (1, mutate_text(base, 1, 1)),
        (2, base.upper()),
        (None, base),
        *edge_case_texts(),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        {rows[1], *edge_case_texts()}
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (2, " ")]])
def test_keeps_all_null_and_blank_documents(spark, rows):
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(rows)


SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=12)


@settings(deadline=None)
@given(SETS, st.integers(1, 6))
def test_merge_skip_finds_values_meeting_count_threshold(posting_lists, threshold):
    postings = [value for values in posting_lists for value in sorted(values)]
    matches = merge_skip(postings, list(accumulate(map(len, posting_lists))), threshold)
    assert list(matches) == sorted(
        pair for pair in Counter(postings).items() if pair[1] >= threshold
    )


@settings(deadline=None)
@given(SETS, st.integers(1, 8))
def test_divide_skip_finds_sets_meeting_overlap_threshold(token_sets, min_overlap):
    tokens = np.array([token for token_set in token_sets for token in token_set])
    index = InvertedIndex(
        tokens, np.array([len(token_set) for token_set in token_sets])
    )
    thresholds = min_overlap + np.arange(len(token_sets)) % 2
    candidate_mask = np.arange(len(token_sets)) > 0
    expected = [
        i
        for i in range(1, len(token_sets))
        if len(token_sets[0] & token_sets[i]) >= thresholds[i]
    ]
    assert list(index.search(0, thresholds, candidate_mask)) == expected
