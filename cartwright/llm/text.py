"""Column expressions for tokenizing text, manipulating spans and parsing URLs.

A span is a struct whose first fields are the zero-based offsets ``start`` and ``end`` (exclusive).
"""

import operator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from cartwright.llm.arrays import bind_once, prefix_scan

# Any characters except space and the control characters from tab to carriage return.
NON_WHITESPACE_PATTERN = r"\S+"
# ASCII letters and digits, and all non-ASCII characters.
BARE_WORD_PATTERN = r"[\p{Alnum}\x80-\x{10FFFF}]+"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_CHUNK_SIZE = 512


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Extract all matches of ``pattern`` in order. Null text yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def url_host(url: Column | str) -> Column:
    """Return the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; else empty."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Return the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def find_match_spans(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with code point offsets.

    Each span holds the match in ``value`` and the text since the previous match in ``before``.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                gaps[i].alias("before"),
            )

        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(lengths, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        split_text = when(size(matches) > 0, split(text, pattern))
        return bind_once(split_text, lambda gaps: build_spans(matches, gaps))

    return bind_once(words(text, pattern), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge overlapping ones, keeping the first span's other fields."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, i: Column) -> Column:
            return when((i == 0) | (span["start"] >= get(max_ends, i - 1)), i)

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(span_index: Column, group_index: Column) -> Column:
                next_start = coalesce(
                    get(group_starts, group_index + 1), size(max_ends)
                )
                return sorted_spans[span_index].withField(
                    "end", max_ends[next_start - 1]
                )

            return transform(group_starts, merge_group)

        return bind_once(
            F.filter(
                transform(sorted_spans, mark_group_start), lambda i: i.isNotNull()
            ),
            merge_groups,
        )

    def scan_and_merge(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        )

    return bind_once(sort_array(spans), scan_and_merge)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``filler``. Spans must be sorted and disjoint."""

    def rewrite(edits: Column, chunks: Column) -> Column:
        def build_segment(i: Column) -> Column:
            start = coalesce(get(edits, i - 1)["end"], lit(0))
            end = coalesce(get(edits, i)["start"], size(chunks) * _CHUNK_SIZE)
            chunk_indices = sequence(
                (start / _CHUNK_SIZE).cast("int"), (end / _CHUNK_SIZE).cast("int")
            )
            chunk_text = array_join(
                transform(chunk_indices, lambda j: get(chunks, j)), ""
            )
            unchanged_text = substring(chunk_text, start % _CHUNK_SIZE + 1, end - start)
            return concat(unchanged_text, null_to_empty(get(edits, i)["filler"]))

        return array_join(transform(sequence(lit(0), size(edits)), build_segment), "")

    def apply_edits(edits: Column) -> Column:
        # ``substring`` scans code points from the start, so pass it only the chunks it needs.
        rewritten = bind_once(
            words(text, f"(?s).{{1,{_CHUNK_SIZE}}}"),
            lambda chunks: rewrite(edits, chunks),
        )
        return when(size(edits) > 0, rewritten).otherwise(text)

    return bind_once(spans, apply_edits)
