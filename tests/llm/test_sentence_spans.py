import random
from collections import Counter

from cartwright.llm.sentence_spans import SpanRule, remove_duplicate_spans
from tests.llm.support import (
    assert_keeps_columns,
    make_documents_df,
    edge_case_texts,
    random_text,
)
from tests.support import collect_multiset


def brute_force(sentence_lists, rule):
    """Yield each sentence list as text, removing minimal qualifying spans that occurred earlier."""

    def meets_min_length(span):
        n_words = len(" ".join(span).split())
        return (
            n_words >= rule.enough_words
            or len(span) >= rule.sentences
            and n_words >= rule.min_words
        )

    seen = set()
    for sentences in sentence_lists:
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = sentences[start:end]
                if meets_min_length(span) and not (
                    meets_min_length(span[1:]) and meets_min_length(span[:-1])
                ):
                    words = tuple(" ".join(span).lower().split())
                    removed.update(range(start, end) if words in seen else ())
                    seen.add(words)
        yield "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )


def test_span_deduplication_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    pool = [
        random_text(seed, rng.choice([1, 3, 8, 14, 33])).replace(".", "")
        for seed in range(25)
    ]

    def sample_sentences():
        starts = (rng.randrange(len(pool)) for _ in range(rng.randrange(1, 4)))
        sampled = [
            sentence
            for start in starts
            for sentence in pool[start : start + rng.randrange(1, 7)]
        ]
        terminators = [". ", ".\n", ".  "]
        return [
            rng.choice([sentence, sentence.upper()]) + rng.choice(terminators)
            for sentence in sampled
        ]

    sentence_lists = [sample_sentences() for _ in range(60)]
    deduplicated_df = remove_duplicate_spans(
        make_documents_df(spark, enumerate(map("".join, sentence_lists)))
    )
    expected = [
        (
            doc_id,
            remaining_text,
            len(remaining_text),
            len("".join(sentence_lists[doc_id])) - len(remaining_text),
        )
        for doc_id, remaining_text in enumerate(brute_force(sentence_lists, SpanRule()))
    ]
    assert collect_multiset(
        deduplicated_df.select("doc_id", "text", "n_chars", "n_removed")
    ) == Counter(expected)
    assert 10 < sum(row[-1] > 0 for row in expected) < 60


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = random_text("passage", 56)
    long_sentence = random_text("long one", 55).replace(".", "")
    intro = "😀 " + random_text("intro", 700)
    rows = [
        (5, f"{intro}\n{passage}\nThe end."),
        (-7, f"{passage}\n{long_sentence}"),
        (None, passage),
        (6, f"Hello.\n{long_sentence}"),
        (7, "Yes. No. Maybe."),
        (8, "Yes. No. Maybe."),
    ]
    docs_df = make_documents_df(spark, [*rows, *edge_case_texts()])
    deduplicated_df = remove_duplicate_spans(docs_df)
    assert_keeps_columns(deduplicated_df, docs_df)
    expected = [
        (5, f"{intro}\nThe end."),
        rows[1],
        (None, ""),
        (6, "Hello.\n"),
        *rows[4:],
    ]
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [*expected, *edge_case_texts()]
    )


def test_empty_input(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []
