"""Document scoring with a Kneser-Ney n-gram model trained on the corpus itself.

The model is unpruned, so it is about as large as the corpus and is never collected on one node.
Counts are exchanged between blocks of documents from the highest order down, since each order
determines the counts of the next lower one. Each block then builds the part of the backoff
automaton that is reachable from its own texts, and uses it to score them.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log10, struct

from cartwright.llm.automaton import NgramAutomaton, NgramLevel
from cartwright.llm.blocks import (
    BLOCK_BYTES,
    REQUEST_SCHEMA,
    Block,
    BlockedCorpus,
    build_count_requests,
    census,
    extend_hashes,
    decode_count_responses,
)
from cartwright.operators.frames import union_all

# EOS and BOS tokens. The leading space prevents collisions with real words.
_BOUNDARY_TOKEN_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(token) for token in (" end", " begin")], np.uint64
)
_PSEUDOCOUNT = 0.1
_DEFAULT_DISCOUNT = 0.75
_SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, score double"


def score_texts(
    docs: DataFrame, train: Column, *, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the documents where ``train`` is true, then score all documents.

    To score one corpus against another, union the two. A text is tokenised into its words, with A
    to Z lowercased, plus one EOS token; a null text has only the EOS token. Duplicate rows are each
    used for training and scored. A null ``train`` value is treated as false. With no training data,
    every score is 0. Columns other than ``doc_id`` and ``text`` are ignored.

    Args:
        docs: The input documents.
        train: A boolean column that selects the training rows.
        order: The maximum n-gram length, at least 2.
        block_bytes: See ``BlockedCorpus``. Does not affect the scores.

    Returns:
        ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``score`` (the text's log10 probability), and ``unigram_score``, a
        baseline computed from word frequencies with add-0.1 smoothing.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of at least 2")
    is_training = coalesce(train, lit(False)).alias("trained")
    corpus = BlockedCorpus(docs, struct("doc_id", is_training), block_bytes)

    requests_df = corpus.map(
        partial(_request_highest_order_counts, order, corpus.fan_out), REQUEST_SCHEMA
    )
    responses = {order: corpus.answer(requests_df)}
    for length in range(order - 1, 0, -1):
        request_counts = partial(
            _request_continuation_counts, order, length, corpus.fan_out
        )
        responses[length] = corpus.answer(
            corpus.map_answered(responses[length + 1], request_counts, REQUEST_SCHEMA)
        )
    count_stats = {length: census(df) for length, df in responses.items()}

    scores_df = corpus.map_answered(
        union_all(
            df.withColumn("length", lit(length)) for length, df in responses.items()
        ),
        partial(_score_block, order, count_stats),
        f"tag {corpus.tag_type}, {_SCORE_SCHEMA}",
    )
    train_tokens = count_stats[order]["total"]
    smoothed_total = train_tokens + _PSEUDOCOUNT * (count_stats[1]["keys"] + 1)
    unigram_score = col("log_counts") - col("n_tokens") * log10(lit(smoothed_total))
    return scores_df.select(
        "tag.*",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        unigram_score.alias("unigram_score"),
        "score",
    )


class _Ngrams(NamedTuple):
    """The distinct n-grams of one length, as sorted ``keys`` with one end position in ``place``.

    ``ending_at`` maps each token position to the index of the n-gram that ends there.
    """

    keys: np.ndarray
    place: np.ndarray
    ending_at: np.ndarray


class _TokenSequence:
    """A block's concatenated texts, each padded with ``order - 1`` BOS tokens and one EOS token."""

    def __init__(self, block: Block, order: int) -> None:
        eos_id = len(block.vocabulary)
        self.begin = len(block.vocabulary) + 1
        padded_lengths = block.lengths + order
        self.starts = padded_lengths.cumsum() - padded_lengths
        self.words = np.full(padded_lengths.sum(), self.begin, np.int32)
        pad_offsets = np.repeat(
            np.arange(1, len(padded_lengths) + 1) * order - 1, block.lengths
        )
        self.words[np.arange(len(block.words)) + pad_offsets] = block.words
        self.words[self.starts + padded_lengths - 1] = eos_id
        self.scored = self.words != self.begin
        is_training = block.tags.field("trained").to_numpy(zero_copy_only=False)
        self._trained = self.scored & np.repeat(is_training, padded_lengths)
        self._vocabulary = np.concatenate([block.vocabulary, _BOUNDARY_TOKEN_HASHES])

    def grams(self, length: int) -> _Ngrams:
        if length == 1:
            keys, unigram_ids = np.unique(self._vocabulary, return_inverse=True)
            ngram_ids = unigram_ids[self.words]
        else:
            hashes = word_hashes = self._vocabulary[self.words]
            for _ in range(length - 1):
                hashes = extend_hashes(hashes, word_hashes)
            keys, ngram_ids = np.unique(hashes, return_inverse=True)
        positions = np.empty(len(keys), np.int32)
        positions[ngram_ids] = np.arange(len(ngram_ids), dtype=np.int32)
        return _Ngrams(keys, positions, ngram_ids.astype(np.int32))

    def training_counts(self, ngrams: _Ngrams) -> np.ndarray:
        return np.bincount(ngrams.ending_at[self._trained], minlength=len(ngrams.keys))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(self.scored, values, 0), self.starts)


def _request_highest_order_counts(order: int, ranges: int, block: Block) -> pa.Table:
    tokens = _TokenSequence(block, order)
    ngrams = tokens.grams(order)
    return build_count_requests(
        block.number, ranges, ngrams.keys, [tokens.training_counts(ngrams)]
    )


def _request_continuation_counts(
    order: int, length: int, ranges: int, block: Block, answers: pa.Table
) -> pa.Table:
    """Count each longer n-gram towards its prefix and suffix, only in the block that owns it.

    The continuation count of a shorter n-gram is the number of distinct words that precede it.
    """
    tokens = _TokenSequence(block, order)
    owner_flags, ngram_counts = decode_count_responses(answers)[:2]
    is_owned = (owner_flags > 0) & (ngram_counts > 0)
    positions = tokens.grams(length + 1).place[is_owned]
    ngrams = tokens.grams(length)
    prefix_ids = ngrams.ending_at[positions - 1]
    suffix_ids = ngrams.ending_at[positions]
    bincount = partial(np.bincount, minlength=len(ngrams.keys))
    counts = [
        bincount(suffix_ids),
        bincount(prefix_ids, ngram_counts[is_owned]),
        bincount(prefix_ids),
    ]
    if length == 1:
        counts.append(tokens.training_counts(ngrams))
    return build_count_requests(block.number, ranges, ngrams.keys, counts)


def _estimate_discount(count_stats: Mapping[str, int]) -> float:
    """Estimate the discount (Ney, Essen and Kneser 1994), or use the default for a tiny corpus."""
    n1, n2 = count_stats["once"], count_stats["twice"]
    return n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT


def _score_block(
    order: int,
    tallies: Mapping[int, Mapping[str, int]],
    block: Block,
    answers: pa.Table,
) -> pa.Table:
    tokens = _TokenSequence(block, order)

    def get_global_counts(length: int) -> list[np.ndarray]:
        return decode_count_responses(
            answers.filter(pc.equal(answers["length"], length))
        )[1:]

    def build_levels():
        lower_order_ids = np.zeros(len(tokens.words), np.int32)
        for length in range(1, order + 1):
            _, positions, ngram_ids = tokens.grams(length)
            counts, *context_stats = get_global_counts(length)
            context_totals, n_successors = (
                context_stats[:2] or [np.zeros(len(counts), np.int8)] * 2
            )
            ngram_parts = (
                tokens.words[positions],
                lower_order_ids[positions - 1],
                lower_order_ids[positions],
            )
            yield NgramLevel(
                *ngram_parts,
                counts,
                context_totals,
                n_successors,
                _estimate_discount(tallies[length]),
            )
            lower_order_ids = ngram_ids

    automaton = NgramAutomaton(
        build_levels(), tallies[1]["total"], tallies[1]["keys"], tokens.begin
    )
    frequency = get_global_counts(1)[-1][tokens.grams(1).ending_at]
    return pa.table(
        {
            "tag": block.tags,
            "n_tokens": block.lengths + 1,
            "n_known": tokens.sum_by_text(frequency > 0),
            "log_counts": tokens.sum_by_text(np.log10(frequency + _PSEUDOCOUNT)),
            "score": tokens.sum_by_text(automaton.read(tokens.words)),
        }
    )
