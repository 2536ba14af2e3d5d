"""Corpus-wide n-gram counts, joined back to the documents that contain the n-grams.

One row per n-gram would shuffle many times the size of the corpus. Instead, documents are packed
into dictionary-encoded blocks of a few megabytes. Each block sends its distinct n-gram hashes and
local counts to the shards that own their hash ranges. Each shard sums the counts and responds to
every block with the totals, in request order. A hot n-gram therefore takes one entry per block,
and no task holds more than one block or one shard.

The numbers of blocks and shards both grow with the corpus, so all-to-all messaging would grow
quadratically. Each task therefore writes to at most ``MAX_FAN_OUT`` others. With more shards than
that, requests go through relays: each merges a few blocks' requests for a wide range, forwards
them to its subranges as if it were a block itself, and passes the totals back. Two tiers of relays
are enough for petabytes.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cartwright.llm.rows import store
from cartwright.llm.text import null_to_empty

BLOCK_BYTES = 5 * 2**20
MAX_FAN_OUT = 1024
REQUEST_SCHEMA = "block long, shard long, payload binary"

_ENCODED_BLOCK_SCHEMA = "lengths binary, words binary, vocabulary binary, size long"
_RESPONSE_SCHEMA = f"{REQUEST_SCHEMA}, census array<long>"
_COUNT_STATS_FIELDS = ("total", "keys", "once", "twice")
_BYTES_PER_ROW = 32


class Block(NamedTuple):
    """A batch of documents: their ``tags``, ``lengths`` in words, and concatenated ``words``.

    Each word is an index into ``vocabulary``, which holds 64-bit hashes.
    """

    number: int
    tags: pa.Array
    lengths: np.ndarray
    words: np.ndarray
    vocabulary: np.ndarray


class BlockedCorpus:
    """A corpus stored as blocks of words, ASCII-lowercased and split on ASCII whitespace.

    Args:
        docs: Rows with a ``text`` column; null text has no words.
        tag: Metadata to keep with each document.
        block_bytes: Target size of the text in a block; longer documents are not split. A task
            needs about 40 times as much memory. Larger blocks produce fewer, larger messages.

    Attributes:
        fan_out: The number of hash ranges a block must partition its requested keys into.
    """

    def __init__(
        self, docs: DataFrame, tag: Column, block_bytes: int = BLOCK_BYTES
    ) -> None:
        texts = docs.select(tag.alias("tag"), null_to_empty("text").alias("text"))
        self.tag_type = texts.schema["tag"].dataType.simpleString()
        encoded_blocks = texts.mapInArrow(
            lambda batches: map(_encode_block, _rebatch(batches, block_bytes)),
            f"tags array<{self.tag_type}>, {_ENCODED_BLOCK_SCHEMA}",
        )
        self.rows = store(
            encoded_blocks.withColumn("block", monotonically_increasing_id())
        )
        total_bytes = self.rows.agg(F.sum("size")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(total_bytes / block_bytes), min(parallelism, MAX_FAN_OUT)
        )
        self._hops = next(
            hops for hops in itertools.count(1) if MAX_FAN_OUT**hops >= num_shards
        )
        self.fan_out = math.ceil(num_shards ** (1 / self._hops))

    def map(self, step: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``step`` to each block and return the resulting rows."""

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield from step(_decode_block(batch.slice(i, 1))).to_batches()

        return self.rows.mapInArrow(map_batches, schema)

    def answer(self, questions: DataFrame) -> DataFrame:
        """Sum each requested key's counts across all blocks and materialize the responses."""
        return _resolve_count_requests(questions, self.fan_out, 1, self._hops)

    def map_answered(
        self,
        answers: DataFrame,
        step: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``step`` to each block and its count responses, and return the resulting rows."""
        cogrouped = self.rows.groupBy("block").cogroup(
            answers.drop("census").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, responses: step(_decode_block(block), responses), schema
        )


def extend_hashes(prefix_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute (n+1)-gram hashes from the hashes of the n-grams ending at each position."""
    mixed = np.roll(prefix_hashes, 1)
    # SplitMix64 finalizer.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31) ^ words


def build_count_requests(
    block: int, num_shards: int, keys: np.ndarray, counts: Sequence[np.ndarray]
) -> pa.Table:
    """Build ``REQUEST_SCHEMA`` rows from a block's sorted, distinct keys and their counts."""
    shard_ids, starts = np.unique(((keys >> 32) * num_shards) >> 32, return_index=True)
    payloads = [
        _compress_columns(
            np.diff(keys[part], prepend=np.uint64(0)),
            *(count[part] for count in counts),
        )
        for part in map(slice, starts, [*starts[1:], len(keys)])
    ]
    return _build_message_table([block] * len(shard_ids), shard_ids, payloads)


def census(answers: DataFrame) -> dict[str, int]:
    """Return summary statistics for the first count column.

    ``total`` is its sum. ``keys``, ``once`` and ``twice`` are the numbers of keys whose count is
    positive, exactly 1 and exactly 2.
    """
    sums = (
        F.sum(col("census")[i]).alias(name)
        for i, name in enumerate(_COUNT_STATS_FIELDS)
    )
    return answers.agg(*sums).fillna(0).first().asDict()


def decode_count_responses(answers: pa.Table) -> list[np.ndarray]:
    """Decode a block's responses into per-key arrays: an ownership flag, then each total.

    The flag is set in exactly one block per key.
    """
    parts = [
        _decompress_columns(payload) for payload in answers.sort_by("shard")["payload"]
    ]
    return [np.concatenate(column).view(np.int64) for column in zip(*parts)]


def _resolve_count_requests(
    questions: DataFrame, fan_out: int, hop: int, num_hops: int
) -> DataFrame:
    """Return materialized responses to requests partitioned into ``fan_out ** hop`` ranges."""
    if hop == num_hops:
        return store(
            questions.groupBy("shard").applyInArrow(
                _aggregate_requests, _RESPONSE_SCHEMA
            )
        )
    relay = pmod(xxhash64("block"), lit(fan_out ** (num_hops - hop)))
    # Requests derive from materialized blocks, so the return path recomputes rather than stores them.
    grouped_requests = questions.withColumn("relay", relay).groupBy("relay", "shard")
    forwarded = grouped_requests.applyInArrow(
        lambda group: _forward_requests(group, fan_out ** (hop + 1)), REQUEST_SCHEMA
    )
    responses = _resolve_count_requests(forwarded, fan_out, hop + 1, num_hops)
    grouped_responses = responses.withColumn(
        "wider", expr(f"shard DIV {fan_out}")
    ).groupBy("block", "wider")
    return store(
        grouped_requests.cogroup(grouped_responses).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        )
    )


class _ShardCounts:
    """Merged requests for one hash range: the sorted ``keys`` and their summed ``counts``."""

    def __init__(self, questions: pa.Table) -> None:
        self._questions = questions.sort_by("block")
        key_deltas, *counts = zip(*map(_decompress_columns, self._questions["payload"]))
        requested_keys = np.concatenate([part.cumsum() for part in key_deltas])
        self.keys, self._firsts, key_indices = np.unique(
            requested_keys, return_index=True, return_inverse=True
        )
        self.counts = [
            np.bincount(key_indices, np.concatenate(parts)).astype(np.int64)
            for parts in counts
        ]
        self._places = key_indices
        self._ends = np.cumsum([len(part) for part in key_deltas])

    def reply(
        self, flags: np.ndarray | int, totals: Sequence[np.ndarray], stats: list[int]
    ) -> pa.Table:
        """Build one response per requesting block.

        Each key's flag goes only to its first requester, and ``stats`` only on the first row.
        """
        owner_flags = np.zeros(len(self._places), np.uint8)
        owner_flags[self._firsts] = flags
        payloads = [
            _compress_columns(
                owner_flags[part], *(total[self._places[part]] for total in totals)
            )
            for part in map(slice, [0, *self._ends], self._ends)
        ]
        block_ids, shard_ids = (
            self._questions[name].to_numpy() for name in ("block", "shard")
        )
        stats_column = pa.array([stats, *[None] * (len(payloads) - 1)])
        return _build_message_table(block_ids, shard_ids, payloads).append_column(
            "census", stats_column
        )


def _aggregate_requests(questions: pa.Table) -> pa.Table:
    shard = _ShardCounts(questions)
    count = shard.counts[0]
    stats = [int(values.sum()) for values in (count, count > 0, count == 1, count == 2)]
    return shard.reply(1, shard.counts, stats)


def _forward_requests(questions: pa.Table, num_shards: int) -> pa.Table:
    shard = _ShardCounts(questions)
    return build_count_requests(
        questions["relay"][0].as_py(), num_shards, shard.keys, shard.counts
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    flags, *totals = decode_count_responses(answers)
    stats = (
        pc.list_flatten(answers["census"])
        .to_numpy()
        .reshape(-1, len(_COUNT_STATS_FIELDS))
    )
    return _ShardCounts(questions).reply(flags, totals, stats.sum(axis=0).tolist())


def _build_message_table(
    block_ids: Sequence[int], shard_ids: Sequence[int], payloads: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "block": pa.array(block_ids, pa.int64()),
            "shard": pa.array(shard_ids, pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _rebatch(batches: Iterable[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    """Split and merge record batches into tables of about ``block_bytes``."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
            )
            num_rows = min(
                int(cumulative_bytes.searchsorted(remaining_bytes)) + 1, batch.num_rows
            )
            buffered.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], block_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)
    # The Python worker is reused across tasks, and Arrow's pool would otherwise retain the memory.
    pa.default_memory_pool().release_unused()


def _encode_block(docs: pa.Table) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"].combine_chunks()))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    lengths = np.bincount(
        tokens.value_parent_indices().filter(is_word), minlength=len(docs)
    )
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    # Assign the smallest ids to the most frequent words for better compression.
    word_ids = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(word_ids), kind="stable")
    return pa.record_batch(
        {
            "tags": pa.ListArray.from_arrays(
                [0, len(docs)], docs["tag"].combine_chunks()
            ),
            "lengths": [_compress_columns(lengths)],
            "words": [_compress_columns(np.argsort(by_frequency)[word_ids])],
            "vocabulary": [_compress_columns(vocabulary[by_frequency])],
            "size": [docs["text"].nbytes + _BYTES_PER_ROW * len(docs)],
        }
    )


def _decode_block(row: pa.Table | pa.RecordBatch) -> Block:
    lengths, words, vocabulary = (
        _decompress_columns(row[name][0])[0]
        for name in ("lengths", "words", "vocabulary")
    )
    block_id = row["block"][0].as_py()
    tags = row["tags"][0].values
    return Block(
        block_id, tags, lengths.view(np.int64), words.view(np.int64), vocabulary
    )


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers, one byte plane at a time."""
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(columns[0])
    )
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for plane in column.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]:
            chunks.append(stream.compress(plane.tobytes()))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def _decompress_columns(cell: pa.Scalar) -> list[np.ndarray]:
    payload = cell.as_py()
    widths = payload[1 : 1 + payload[0]]
    planes = np.frombuffer(zstandard.decompress(payload[1 + payload[0] :]), np.uint8)
    planes = planes.reshape(sum(widths), len(planes) // sum(widths))
    columns = []
    for width in widths:
        column = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_index in range(width):
            column[:, byte_index] = planes[byte_index]
        columns.append(column.view("<u8").ravel())
        planes = planes[width:]
    return columns
