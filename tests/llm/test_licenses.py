import random
from collections import Counter

import pytest

from cartwright.llm.license_texts import TEMPLATES
from cartwright.llm.licenses import (
    WINDOW_SIZE,
    bands_needed,
    find_licenses,
    jaccard_lower_bound,
)
from tests.llm.support import make_documents_df, edge_case_texts, random_text
from tests.support import collect_multiset


def test_detects_every_template_at_every_offset(spark):
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    rows, expected = [], []
    for name, text in templates:
        for offset in range(5):
            doc_id = len(rows)
            suffix = random_text(-doc_id, 11 * (offset % 2))
            rows.append((doc_id, f"{random_text(doc_id, offset)} {text} {suffix}"))
            expected.append((doc_id, name, 1.0))
    matches_df = find_licenses(
        make_documents_df(spark, [*rows, rows[0], *edge_case_texts()])
    )
    assert collect_multiset(matches_df.drop("near_word")) == Counter(expected)


def test_matches_equal_exact_containment_on_reworded_templates(spark):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(3)
    templates = {
        f"L{size}": random_text(size, size).replace(".", "").split()
        for size in (4, 17, 40, 90)
    }
    rows, expected = [], {}
    for doc_id in range(200):
        name = rng.choice(sorted(templates))
        words = [word if rng.random() > 0.05 else "changed" for word in templates[name]]
        rows.append(
            (
                doc_id,
                f"{random_text(-doc_id, rng.randrange(30))} {'; '.join(words).upper()}",
            )
        )
        containment = len(get_shingles(words) & get_shingles(templates[name])) / len(
            get_shingles(templates[name])
        )
        if containment >= 0.8:
            expected[doc_id, name] = containment

    template_texts = {name: [" ".join(words)] for name, words in templates.items()}
    matches = find_licenses(make_documents_df(spark, rows), template_texts).collect()
    assert {row[:2]: row.containment for row in matches} == pytest.approx(expected)
    assert 80 < len(expected) < 190 and min(expected.values()) < 0.85


def test_detects_notices_at_start_and_end_of_long_text(spark):
    text = f"All rights reserved. {random_text('long', 20_000)} Released under the MIT License."
    matches = (
        find_licenses(make_documents_df(spark, [(None, text)]))
        .orderBy("near_word")
        .collect()
    )
    assert [row[:2] for row in matches] == [
        (None, "all-rights-reserved"),
        (None, "MIT"),
    ]
    assert abs(matches[1].near_word - 20_004) <= WINDOW_SIZE


@pytest.mark.parametrize("band_rows", [1, 2])
@pytest.mark.parametrize("shingles", [1, 2, 5, 100])
def test_band_count_is_minimal_for_target_false_negative_rate(shingles, band_rows):
    similarity = jaccard_lower_bound(shingles, 0.8)
    bands = bands_needed(similarity, band_rows, 1e-4)
    band_miss_prob = 1 - similarity**band_rows
    assert band_miss_prob**bands <= 1e-4 < band_miss_prob ** (bands - 1)


def test_empty_input_and_invalid_templates(spark):
    assert find_licenses(make_documents_df(spark, [])).collect() == []
    assert (
        find_licenses(
            make_documents_df(spark, [(1, "All rights reserved")]), {}
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(make_documents_df(spark, []), {"short": ["MIT License"]})
