import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cartwright.llm.language_model import score_texts
from cartwright.llm.queries import language_model_scores
from tests.llm.support import make_documents_df, lower, edge_case_texts, split_words

BEGIN, END = object(), object()


class KneserNey:
    """In-memory reference implementation of recursive, interpolated Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.mass = Counter()
        self.followers = Counter()
        self.discount = {}
        for length, counts in self.counts.items():
            count_freqs = Counter(counts.values())
            can_estimate = count_freqs[1] and count_freqs[2]
            self.discount[length] = (
                count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                if can_estimate
                else 0.75
            )
            for ngram, count in counts.items():
                self.mass[ngram[:-1]] += count
                self.followers[ngram[:-1]] += 1

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_words(lower(text)) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if not self.mass[context]:
            return lower_order_prob
        discount = self.discount[len(ngram)]
        discounted_count = max(self.counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * self.followers[context] * lower_order_prob
        ) / self.mass[context]

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def make_corpus():
    rng = random.Random(1)
    vocabulary = ["the", "The", "of", "end", "begin", *(f"w{i}" for i in range(60))]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = (
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(40)))
        for _ in range(90)
    )
    return [*enumerate(texts), *edge_case_texts()]


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 4 != 0


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 2**20), (3, 1500), (4, 4000)])
def test_scores_match_reference_model(spark, order, block_bytes):
    rows = make_corpus()
    training_texts = [text for doc_id, text in rows if is_training_doc(doc_id)]
    model = KneserNey(training_texts, order)
    token_counts = Counter(
        ngram[-1] for text in training_texts for ngram in model.grams(text)
    )
    denominator = token_counts.total() + 0.1 * (len(token_counts) + 1)

    def build_expected_row(doc_id, text):
        counts = [token_counts[ngram[-1]] for ngram in model.grams(text)]
        unigram_score = sum(math.log10((count + 0.1) / denominator) for count in counts)
        n_known = sum(map(bool, counts))
        return (
            doc_id,
            is_training_doc(doc_id),
            len(counts),
            n_known,
            token_counts.total(),
            unigram_score,
            model.score(text),
        )

    def sort_rows(scored_rows):
        return sorted(
            map(tuple, scored_rows), key=lambda row: (row[0] or -1, row[2], row[-1])
        )

    train_filter = col("doc_id") % 4 != 0
    scores_df = score_texts(
        make_documents_df(spark, rows),
        train_filter,
        order=order,
        block_bytes=block_bytes,
    )
    expected = sort_rows(build_expected_row(*row) for row in rows)
    assert sort_rows(scores_df.collect()) == [pytest.approx(row) for row in expected]


def test_reference_probabilities_sum_to_one_for_any_context():
    model = KneserNey([text for _, text in make_corpus()[:90]], 3)
    words = [word for (word,) in model.counts[1]] + ["never seen"]
    for context in [
        (BEGIN, BEGIN),
        ("the", "of"),
        ("never seen", "the"),
        ("of", "never seen"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_log_probability_is_zero_without_training_data(spark):
    scores = score_texts(
        make_documents_df(spark, [(1, None), (2, "")]), lit(False), order=2
    ).collect()
    assert [(row.n_tokens, row.n_known, row.score) for row in scores] == [
        (1, 0, 0.0)
    ] * 2


def test_empty_input(spark):
    assert score_texts(make_documents_df(spark, []), lit(True)).collect() == []
