"""Passage-level deduplication using a sliding window of sentences.

Each span of consecutive sentences is hashed. An aggregation finds the first occurrence of each
hash, so even a passage in a third of all documents is combined into one row per map task. A join
then flags all later occurrences, and the sentences they cover are removed from their documents.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    struct,
    transform,
)

from cartwright.llm.rows import join_annotations, row_key, store, unpack_with_text
from cartwright.llm.text import merge_spans, replace_spans
from cartwright.operators.joins import join_dimension

# A sentence ends at a newline, a CJK terminator, or one of .!? followed by optional closing
# quotes or brackets and then whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?\n。！？](?:(?<=[.!?])["')\]»”’]*+\s|(?<![.!?]))\s*+"""
)
_SPAN_ARROW_TYPES = {"hash": pa.int64(), "start": pa.int32(), "end": pa.int32()}
_BATCH_SIZE = 256


@dataclass(frozen=True)
class SpanRule:
    """Size thresholds for grouping consecutive sentences into spans.

    Attributes:
        sentences: The target number of sentences per span.
        min_words: A span is extended until it has this many words, since short spans repeat
            by chance.
        enough_words: A span ends early once it has this many words, so that long passages with
            little punctuation are still detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Return the hash, start and end of the spans that begin or end at each sentence.

        The hash ignores differences in case and whitespace.
        """
        bounds = [0, *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text))]
        if bounds[-1] < len(text):
            bounds.append(len(text))
        sentences = [
            text[start:end].lower().split() for start, end in zip(bounds, bounds[1:])
        ]
        word_offsets = [0, *accumulate(map(len, sentences))]
        sentences = list(map(" ".join, sentences))

        windows = set()
        for i, offset in enumerate(word_offsets):
            end = max(
                i + self.sentences, bisect_left(word_offsets, offset + self.min_words)
            )
            windows.add(
                (i, min(end, bisect_left(word_offsets, offset + self.enough_words)))
            )
            start = min(
                i - self.sentences,
                bisect_right(word_offsets, offset - self.min_words) - 1,
            )
            windows.add(
                (
                    max(
                        start,
                        bisect_right(word_offsets, offset - self.enough_words) - 1,
                    ),
                    i,
                )
            )
        return [
            (
                xxhash.xxh3_64_intdigest(" ".join(sentences[a:b])) - 2**63,
                bounds[a],
                bounds[b],
            )
            for a, b in sorted(windows)
            if a >= 0 and b < len(bounds)
        ]


def find_duplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each affected document's ``key`` and duplicate ``spans``, as code point offsets."""

    def hash_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_SIZE):
                chunk = batch.slice(offset, _BATCH_SIZE)
                spans = [rule.spans(text or "") for text in chunk["text"].to_pylist()]
                column = pa.array(spans, pa.list_(pa.struct(_SPAN_ARROW_TYPES)))
                yield pa.record_batch({"key": chunk["key"], "spans": column})

    texts = docs.select(row_key().alias("key"), "text")
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, spans array<struct<hash: long, start: int, end: int>>"
    spans = store(texts.mapInArrow(hash_spans, schema)).select("key", inline("spans"))

    # Most spans are unique. Filter them out by counting hashes before comparing positions.
    duplicate_hashes = store(
        spans.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    occurrences = store(
        join_dimension(spans, duplicate_hashes, "hash", "left_semi", repeats=True)
    )
    position = struct(col("key.doc_id").isNull().alias("lacks_id"), "key", "start")
    first_positions = store(
        occurrences.groupBy("hash").agg(F.min(position).alias("first"))
    )
    duplicates = join_dimension(
        occurrences, first_positions, "hash", repeats=True
    ).filter(position != col("first"))
    merged_spans = merge_spans(collect_set(struct("start", "end")))
    return duplicates.groupBy("key").agg(merged_spans.alias("spans"))


def remove_duplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence spans from each row's ``text``, keeping the first occurrence.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text.
    Duplicates within a single document also count. A sentence is removed with its trailing
    whitespace, and a text that loses all its sentences becomes empty. Null texts stay null. Rows
    with the same id and text are treated as one document and all get the same result.

    Returns:
        All input rows with updated ``text`` and ``n_chars``, and ``n_removed`` in code points.
        Other columns are preserved.
    """
    annotated = join_annotations(
        docs, row_key(), find_duplicate_spans(docs, rule), "left"
    )
    text = col("row.text")
    deletions = transform("spans", lambda span: span.withField("filler", lit("")))
    annotated = annotated.withColumn("rest", replace_spans(text, deletions))
    n_removed = coalesce(length(text) - length("rest"), lit(0)).cast("long")
    return unpack_with_text(annotated, col("rest"), n_removed=n_removed)
