import math
import re
from collections import Counter

import pytest

from cartwright.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    group_quartiles,
    evaluate_quality,
    compute_text_metrics,
    build_quantile_sketches,
)
from cartwright.llm.queries import quality_verdicts
from cartwright.llm.tables import read_corpus_table
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    random_text,
    split_words,
)
from tests.support import collect_multiset


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words),
    )


def with_symbols(text):
    return text.replace(" ", "& ")


def test_counts_match_reference_implementation(spark):
    repeated_phrase = random_text("refrain", 15)
    texts = [
        "ha " * 8,
        "ha " * 9,
        "a b " * 3000,
        "x\n \n \nx\nx \n\nx\r\nx <#>",
        f"{repeated_phrase} {random_text(1, 70)} {repeated_phrase}",
        f"{repeated_phrase} {random_text(1, 69)} {repeated_phrase}",
        random_text(2, 19),
        random_text(2, 20),
    ]
    rows = [*enumerate(texts), *edge_case_texts()]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    expected = Counter((doc_id, *counts(text)) for doc_id, text in rows)
    assert (
        collect_multiset(quality_df.select("doc_id", *COUNT_COLUMNS, "base_failed"))
        == expected
    )
    assert quality_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_applies_thresholds_per_language_and_source(spark, as_if_large):
    clean_rows = [(n, random_text(n, 100), "en", "web") for n in range(60)]
    clean_rows += [
        (n, with_symbols(random_text(n, 100)), "en", None) for n in range(60, 75)
    ]
    clean_rows += [
        (n, random_text(n, 100, word_length=10), None, "web") for n in range(75, 90)
    ]
    # Single-document groups fall back to language-level thresholds, then to corpus-level ones.
    clean_rows += [
        (90, random_text(90, 100, word_length=10), None, "rare"),
        (91, random_text(91, 100), "xx", "web"),
    ]
    low_quality_rows = [
        (100, with_symbols(random_text(100, 100)), "en", "web"),
        (101, random_text(101, 100, word_length=10), "en", "web"),
        (102, random_text(102, 100).upper(), "en", "rare"),
        (103, random_text(103, 100, word_length=10), "yy", "web"),
        (60, with_symbols(random_text(60, 100)), "en", "web"),
        (None, None, None, None),
    ]
    docs_df = make_documents_df(spark, [*clean_rows, clean_rows[0], *low_quality_rows])
    filtered_df = drop_low_quality(docs_df, min_docs=10)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(
        filtered_df.select("doc_id", "text", "lang", "source")
    ) == Counter([*clean_rows, clean_rows[0]])


def test_sketch_quartiles_are_within_one_percent_of_exact(spark):
    rows = [(n, random_text(n, 25, word_length=2 + n % 37)) for n in range(200)]
    lengths = sorted(counts(text)[1] / 25 for _, text in rows)
    (group,) = group_quartiles(
        build_quantile_sketches(compute_text_metrics(make_documents_df(spark, rows))),
        min_docs=1,
    ).collect()
    exact = [lengths[math.ceil(quantile * len(rows)) - 1] for quantile in (0.25, 0.75)]
    assert group.quartiles["word_length"] == pytest.approx(exact, rel=0.01)


def test_unsupervised_thresholds_agree_with_labels(spark, sample_dir):
    quality_df = quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled_df = quality_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(labelled_df.select("quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_empty_input(spark):
    assert drop_low_quality(make_documents_df(spark, [])).collect() == []
