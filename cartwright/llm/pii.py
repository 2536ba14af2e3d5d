"""PII detection and masking with weak supervision.

High-recall regexes generate candidate spans. Four labeling functions vote on each, using strict
formats, checksums, gazetteers and the preceding context. The first scan counts vote patterns
across the corpus. From these counts, expectation-maximization estimates each labeler's accuracy
per PII kind, and the resulting soft labels train a logistic regression span classifier. A second
scan applies the classifier as a column expression. No text is shuffled.

Rule-based matches for emails, IP addresses, card numbers and phone numbers are always reported,
regardless of the classifier. Null text has no spans and stays null. Duplicate rows are preserved,
and each counts in training. Only ``text`` is read; other columns pass through unless an output
column replaces them.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    exp,
    inline,
    lit,
    right,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from cartwright.llm.arrays import bind_once, sorted_distinct
from cartwright.llm.label_model import estimate_accuracies, fit_logistic, soft_labels
from cartwright.llm.pii_kinds import (
    RULE_BASED_KINDS,
    KINDS,
    EvidencePatterns,
    PiiKind,
    Test,
)
from cartwright.llm.rows import pack_rows, unpack_rows, unpack_with_text
from cartwright.llm.text import find_match_spans, merge_spans, replace_spans

LABELERS = ("layout", "checksum", "gazetteer", "context")
KIND_ORDER = list(dict.fromkeys([*RULE_BASED_KINDS, *(kind.name for kind in KINDS)]))

_CONTEXT_CHARS = 32
_ANY_KIND_PATTERN = "|".join(kind.candidate for kind in KINDS)
# No PII kind starts with a plain word, so most words can be skipped without trying every pattern.
_PLAIN_WORD_PATTERN = r"\p{L}\p{Ll}*+[,.]?\s(?![\[(\d\p{Lu}]|at )"
_CANDIDATE_PATTERN = rf"(?<![\p{{L}}\d_])(?=\S)(?!{_PLAIN_WORD_PATTERN})(?:{_ANY_KIND_PATTERN})(?![\p{{L}}\d_])"


@dataclass(frozen=True)
class SpanModel:
    """Labeler accuracies and classifier weights for each PII kind with candidates in the corpus."""

    accuracies: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, list[float]]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model on all candidates in ``docs``. Kinds with no candidates are never predicted."""
    candidates = docs.select(inline(_find_candidate_spans(col("text"))))
    # Safe to collect: at most 3^4 vote patterns times 2^4 feature combinations per kind.
    pattern_counts = sorted(
        candidates.groupBy("kind", "votes", "traits").count().collect()
    )
    accuracies, weights = {}, {}
    for kind in {row.kind for row in pattern_counts}:
        kind_rows = [row[1:] for row in pattern_counts if row.kind == kind]
        votes, span_features, counts = (
            np.array(column, float) for column in zip(*kind_rows)
        )
        labeler_accuracies = estimate_accuracies(votes, counts)
        features = np.column_stack(
            [np.ones(len(kind_rows)), votes, np.abs(votes), span_features]
        )
        accuracies[kind] = dict(zip(LABELERS, labeler_accuracies.tolist()))
        weights[kind] = fit_logistic(
            features, soft_labels(votes, labeler_accuracies), counts
        ).tolist()
    return SpanModel(accuracies, weights)


def detect_pii(
    docs: DataFrame, model: SpanModel | None = None, *, min_probability: float = 0.65
) -> DataFrame:
    """Add ``certain_spans`` (rule-based matches) and ``spans`` (those plus predicted spans).

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are sorted by
    ``KIND_ORDER``, then by start, and may overlap. If ``model`` is omitted, one is fit on ``docs``.
    """
    annotated = _with_spans(docs, model or fit_span_model(docs), min_probability)
    all_spans = concat("certain", "predicted")
    return unpack_rows(
        annotated, certain_spans=col("certain"), spans=_sort_spans_by_kind(all_spans)
    )


def mask_pii(
    docs: DataFrame, model: SpanModel | None = None, *, min_probability: float = 0.65
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[email]``.

    Overlapping spans are merged and use the kind of the first span.
    """

    def add_placeholder(span: Column) -> Column:
        return span.withField("filler", concat(lit("["), span["kind"], lit("]")))

    annotated = _with_spans(docs, model or fit_span_model(docs), min_probability)
    replacements = transform(
        merge_spans(concat("certain", "predicted")), add_placeholder
    )
    return unpack_with_text(annotated, replace_spans(col("row.text"), replacements))


def _with_spans(docs: DataFrame, model: SpanModel, min_probability: float) -> DataFrame:
    text = col("text")
    accepted = F.filter(
        _find_candidate_spans(text),
        lambda span: _predict_probability(span, model) >= min_probability,
    )
    predicted = transform(accepted, lambda span: _build_span(span, span["kind"]))
    rule_based = concat(
        *(
            _find_rule_based_spans(text, kind, *rule)
            for kind, rule in RULE_BASED_KINDS.items()
        )
    )
    return pack_rows(docs, certain=rule_based, predicted=predicted)


def _build_span(match: Column, kind: Column) -> Column:
    return struct(
        match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind")
    )


def _find_rule_based_spans(
    text: Column, kind: str, pattern: str, is_valid: Test
) -> Column:
    # The email regex is attempted at every word, so skip texts that contain no "@".
    search_text = when(text.contains("@"), text) if kind == "email" else text
    valid_matches = F.filter(
        find_match_spans(search_text, pattern), lambda match: is_valid(match["value"])
    )
    return transform(valid_matches, lambda match: _build_span(match, lit(kind)))


def _sort_spans_by_kind(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return struct(array_position(lit(KIND_ORDER), span["kind"]), span.alias("span"))

    return sorted_distinct(transform(spans, add_sort_key))["span"]


def _find_candidate_spans(text: Column) -> Column:
    """Return candidate spans with their labeler ``votes`` and additional features (``traits``)."""

    def annotate_match(match: Column) -> Column:
        value = match["value"]

        def build_candidate(left_context: Column) -> Column:
            def match_kind(kind: PiiKind) -> Column:
                votes = _labeler_votes(kind, value, left_context)
                span = _build_span(match, lit(kind.name)).withField("votes", votes)
                return when(value.rlike(f"^(?:{kind.candidate})$"), span)

            return coalesce(*map(match_kind, KINDS)).withField(
                "traits", _extract_features(value, left_context)
            )

        return bind_once(right(match["before"], lit(_CONTEXT_CHARS)), build_candidate)

    return transform(find_match_spans(text, _CANDIDATE_PATTERN), annotate_match)


def _labeler_votes(kind: PiiKind, value: Column, left_context: Column) -> Column:
    def vote(evidence: EvidencePatterns, matches: Callable[[str], Column]) -> Column:
        return (
            when(matches(evidence.con), -1).when(matches(evidence.pro), 1).otherwise(0)
        )

    return array(
        vote(kind.layout, value.rlike),
        when(kind.checksum(value), 1).otherwise(-1) if kind.checksum else lit(0),
        vote(kind.gazetteer, value.rlike),
        vote(kind.context, lambda pattern: left_context.rlike(f"(?i){pattern}")),
    )


def _extract_features(value: Column, left_context: Column) -> Column:
    """Extract features the labelers do not use, so the classifier can generalize beyond them."""
    has_separator = value.rlike("[ .:/-]")
    has_mixed_alnum = value.rlike(r"\d\p{L}|\p{L}\d")
    is_assignment = left_context.rlike("[:=][ \"']*$")
    starts_sentence = left_context.rlike(r"(?:[.!?] |\n)\z")
    return array(has_separator, has_mixed_alnum, is_assignment, starts_sentence).cast(
        "array<int>"
    )


def _predict_probability(candidate: Column, model: SpanModel) -> Column:
    weights_by_kind = create_map(
        *(lit(item) for entry in model.weights.items() for item in entry)
    )
    weights = try_element_at(
        weights_by_kind.cast("map<string, array<double>>"), candidate["kind"]
    )
    votes = candidate["votes"]
    features = concat(lit([1]), votes, transform(votes, F.abs), candidate["traits"])
    terms = zip_with(features, weights, lambda feature, weight: feature * weight)
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))
