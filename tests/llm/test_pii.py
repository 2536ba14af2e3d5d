"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from cartwright.llm.label_model import estimate_accuracies, fit_logistic, soft_labels
from cartwright.llm.pii import SpanModel, fit_span_model, mask_pii
from cartwright.llm.queries import personal_data_spans
from tests.llm.support import (
    write_corpus,
    document_rows,
    make_documents_df,
    edge_case_texts,
    random_text,
)
from tests.support import collect_multiset


def is_valid_card_number(digits):
    scaled = (int(digit) * (1 + i % 2) for i, digit in enumerate(digits[::-1]))
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in scaled) % 10 == 0
    )


def find_high_confidence_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: is_valid_card_number(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        *"a_.@+-( 😀\n",
        *("b@c.de", "1.2", ".255", ".256", ".0007", "10.0.0.1", "+44 20", "7946 0000"),
        *("4111 1111 1111 1111", "4111-1111-1111-1112", "000"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    corpus_dir = write_corpus(
        tmp_path, documents=document_rows(enumerate([*texts, None]))
    )
    rows = personal_data_spans(spark, corpus_dir).collect()
    totals = Counter()
    assert len(rows) == len(texts) + 1
    for row in rows:
        expected = find_high_confidence_spans([*texts, ""][row.doc_id])
        kind_counts = Counter(span.split(":")[0] for span in expected)
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        totals += kind_counts
    assert len(totals) == 4 and min(totals.values()) > 20


def sentences(seed):
    """Return (text, expected masked text) pairs: PII examples first, then hard negatives."""
    rng = random.Random(seed)

    def random_digits(count):
        return "".join(rng.choices("12345", k=count - 1)) + "7"

    key = f"a1{rng.getrandbits(152):038x}"
    pii_cases = [
        (
            "write to {} today",
            f"user{random_digits(2)} [at] example [dot] org",
            "email",
        ),
        ("the server has ip {} now", f"2001:db8::{random_digits(4)}", "ip"),
        ("call {} after six", f"({random_digits(3)}) 555-{random_digits(4)}", "phone"),
        (
            "my ssn is {}",
            f"{random_digits(3)}-{random_digits(2)}-{random_digits(4)}",
            "ssn",
        ),
        ("was born on {} in town", f"19{random_digits(2)}-03-14", "birth_date"),
        ("date of birth: {}", f"March 14, 19{random_digits(2)}", "birth_date"),
        ("pay to iban {} soon", "DE89 3704 0044 0532 0130 00", "iban"),
        ("my amex card {} expired", "378282246310005", "card"),
        ('set token = "{}"', key, "secret"),
        ("who lives at {} now", f"{random_digits(3)} Maple Street", "address"),
        (
            "please ask {} about it",
            f"{rng.choice(['Maria', 'John'])} Quillfeather",
            "name",
        ),
        ("signed by Dr. {} here", "Zorblat Quux", "name"),
    ]
    hard_negatives = [
        f"see commit {key}",
        f"your order {random_digits(10)} was sent",
        f"released on 20{random_digits(2)}-03-14",
        "flights to New York at 12:30:45",
        "the General Public License",
        "a Quiet Evening",
    ]
    pii_pairs = [
        (template.format(value), template.format(f"[{kind}]"))
        for template, value, kind in pii_cases
    ]
    return pii_pairs + [(text, text) for text in hard_negatives]


def test_classifier_separates_pii_from_hard_negatives_on_held_out_texts(spark):
    training_texts = [text for seed in range(20) for text, _ in sentences(seed)]
    model = fit_span_model(make_documents_df(spark, enumerate(training_texts)))
    texts, expected = zip(*(pair for seed in range(20, 25) for pair in sentences(seed)))
    masked_df = mask_pii(make_documents_df(spark, enumerate(texts)), model)
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == list(expected)


def test_masks_number_failing_luhn_check_only_with_card_context(spark):
    # The numbers are synthetic. Both cards pass the Luhn check with a check digit of 4.
    cards = ["5555555555554444", "2223003122003214"]
    prefixes = [*(card[:-1] for card in cards), "980791576280449", "000768719910195"]
    serials = [
        f"box {prefix}{check_digit} left" for prefix in prefixes for check_digit in "01"
    ]
    mistyped = "my card 5555 5555 5555 4441 left"
    texts = [*serials, *(f"box {card} left" for card in cards * 4)] * 20 + [mistyped]
    masked_df = mask_pii(make_documents_df(spark, enumerate(texts)))
    expected = {*serials, "box [card] left", "my card [card] left"}
    assert {row.text for row in masked_df.collect()} == expected


def test_masking_handles_edge_case_and_adversarial_texts(spark):
    many_emails = " ".join(f"é{random_text(i, 2)} a{i}@b.co" for i in range(3000))
    adversarial_texts = [
        "1 " * 30_000,
        "a." * 30_000 + "@",
        "9" * 60_000,
        "Aa " * 5000 + "Aa",
    ]
    unchanged_rows = [*enumerate(adversarial_texts, 10), *edge_case_texts()]
    rows = [
        (1, many_emails),
        (2, "😀 10.0.0.1@b.co!"),
        (3, "a@b" + ".c" * 30_000),
        *unchanged_rows,
    ]
    docs_df = make_documents_df(spark, rows)
    masked_df = mask_pii(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    expected = [
        (1, re.sub(r"a\d+@b\.co", "[email]", many_emails)),
        (2, "😀 [ip]!"),
        (3, "[email]"),
    ]
    assert collect_multiset(masked_df.select(docs_df.columns[:5])) == Counter(
        document_rows(expected + unchanged_rows)
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.97, 0.9, 0.75, 0.72])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = true_labels * np.where(rng.random((40_000, 4)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    estimated = estimate_accuracies(patterns, counts)
    assert estimated == pytest.approx(accuracies, abs=0.015)
    weights = fit_logistic(patterns, soft_labels(patterns, estimated), counts)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0))
    assert (
        np.mean((votes @ weights > 0) == (true_labels[:, 0] > 0))
        > majority_vote_accuracy + 0.03
    )


def test_empty_input(spark):
    assert fit_span_model(make_documents_df(spark, [])) == SpanModel({}, {})
    assert mask_pii(make_documents_df(spark, []), SpanModel({}, {})).collect() == []
