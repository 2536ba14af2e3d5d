"""Main text extraction by diffing each web page against its nearest neighbour on the same host.

Pages with similar paths share a template. Pages are therefore sorted by host and path, each is
aligned with an adjacent page using the longest common subsequence of their lines, and the shared
lines are removed. Diffing cannot detect boilerplate that varies between pages, such as adverts and
comments, so lines that the markup identifies as boilerplate are removed afterwards.

Each page is parsed once, and only its text is shuffled. Range partition bounds are computed from
the URLs alone, so a large host spans many tasks. A page on a range boundary is replicated to the
adjacent partition, which makes the result independent of the partitioning.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, repeat
from os.path import commonprefix
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwright.llm.html_lines import CONTENT, FURNITURE, MAIN, PLAIN, parse_page
from cartwright.llm.text import url_host, url_path
from cartwright.operators.sizing import shuffle_partitions

Page = dict[str, Any]

_SORT_COLUMNS = ("host", "path", "tie")
_PARSED_PAGE_SCHEMA = (
    "title long, hashes array<int>, zones binary, slots array<int>, text string"
)
_EXTRACTED_TEXT_SCHEMA = "text string, neighbour_url string, n_shared_lines long"
_BATCH_SIZE = 256
# A neighbour with the same title and at least this fraction of the text is a near duplicate, so it
# cannot be used to identify the template.
_NEAR_DUPLICATE_THRESHOLD = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from rows of ``page_id``, ``url`` and ``html``, one line per block.

    A shared line is retained if it is one of the article's paragraphs, such as a quotation.
    Extraction uses the markup alone if a page has no neighbour, has only near-duplicate neighbours,
    or has a URL that is null or lacks a host. Null HTML produces empty text. Duplicate rows are
    preserved and get the same result. Ties between equally close neighbours go to the earlier one.
    Other columns are ignored.

    Returns:
        ``page_id``, ``url``, ``text``, ``n_chars``, ``neighbour_url`` (nullable), and
        ``n_shared_lines``, the number of lines removed because they also occur in that neighbour.
    """
    keyed_df = pages.select(
        struct("page_id", "url").alias("page"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        xxhash64("url", "page_id").alias("tie"),
        "html",
    )
    page_ddl = f"page {keyed_df.schema['page'].dataType.simpleString()}"
    ranges = _compute_range_bounds(keyed_df)
    parsed_df = _map_partitions(
        keyed_df,
        partial(_parse_and_route_pages, ranges),
        f"{page_ddl}, host string, path string, tie long, part int, is_own boolean, {_PARSED_PAGE_SCHEMA}",
    )
    sorted_df = parsed_df.repartitionById(
        max(len(ranges), 1), "part"
    ).sortWithinPartitions("part", *_SORT_COLUMNS, "title", "hashes", "zones", "slots")
    extracted_df = _map_partitions(
        sorted_df, _diff_adjacent_pages, f"{page_ddl}, {_EXTRACTED_TEXT_SCHEMA}"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page.*", "text", n_chars, "neighbour_url", "n_shared_lines"
    )


def longest_common_subsequence(
    left: np.ndarray, right: np.ndarray, offset: int = 0
) -> list[int]:
    """Return the indices in ``left`` of an LCS, computed in linear space (Hirschberg 1975)."""
    min_length = min(len(left), len(right))
    prefix_length = int(
        np.argmin(np.append(left[:min_length] == right[:min_length], False))
    )
    indices = list(range(offset, offset + prefix_length))
    left = left[prefix_length:]
    right = right[prefix_length:]
    offset = offset + prefix_length
    if len(left) < 2 or len(right) == 0:
        return indices + [offset] * bool(len(left) and left[0] in right)

    def lcs_lengths(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        dp = np.zeros(len(columns) + 1, np.int32)
        for value in rows:
            dp[1:] = np.maximum.accumulate(
                np.where(columns == value, dp[:-1] + 1, dp[1:])
            )
        return dp

    mid = len(left) // 2
    totals = (
        lcs_lengths(left[:mid], right)
        + lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(totals.argmax())
    indices += longest_common_subsequence(left[:mid], right[:split], offset)
    return indices + longest_common_subsequence(left[mid:], right[split:], offset + mid)


def _compute_range_bounds(keyed_df: DataFrame) -> list[tuple[tuple, tuple]]:
    """Return each range's min and max sort key, with at most one range per shuffle partition."""
    n_partitions = shuffle_partitions(keyed_df.sparkSession)
    sort_keys_df = keyed_df.select(*_SORT_COLUMNS).repartitionByRange(
        n_partitions, *_SORT_COLUMNS
    )
    key = struct(*_SORT_COLUMNS)
    bounds = (
        sort_keys_df.groupBy(spark_partition_id()).agg(F.min(key), F.max(key)).collect()
    )
    return sorted((tuple(lower), tuple(upper)) for _, lower, upper in bounds)


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable[Page]], Iterator[Page]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming its rows as dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_chunks = (
            batch.slice(offset, _BATCH_SIZE).to_pylist()
            for batch in batches
            for offset in range(0, len(batch), _BATCH_SIZE)
        )
        indexed_rows = enumerate(func(chain.from_iterable(input_chunks)))
        for _, chunk in groupby(indexed_rows, lambda item: item[0] // _BATCH_SIZE):
            yield pa.RecordBatch.from_pylist([row for _, row in chunk], arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)


def _parse_and_route_pages(
    ranges: Sequence[tuple[tuple, tuple]], pages: Iterable[Page]
) -> Iterator[Page]:
    """Parse pages and assign partitions, replicating boundary pages to the adjacent partition."""
    for page in pages:
        title, lines = parse_page(page.pop("html") or "")
        page["title"] = crc32(title.encode())
        page["hashes"] = [crc32(line.text.encode()) - 2**31 for line in lines]
        page["zones"] = bytes(line.zone for line in lines)
        page["slots"] = [line.slot for line in lines]
        page["text"] = "\n".join(
            "" if line.zone == FURNITURE else line.text for line in lines
        )

        key = tuple(page[name] for name in _SORT_COLUMNS)
        partition_id = bisect_left(ranges, key, key=lambda bounds: bounds[1])
        yield page | {"part": partition_id, "is_own": True}
        for bound, adjacent_id in zip(
            ranges[partition_id], (partition_id - 1, partition_id + 1)
        ):
            if key == bound and 0 <= adjacent_id < len(ranges):
                yield page | {"part": adjacent_id, "is_own": False}


def _diff_adjacent_pages(pages: Iterable[Page]) -> Iterator[Page]:
    """Diff each sorted page against the previous and next page. Duplicates reuse one result."""
    for (_, host), host_pages in groupby(
        pages, lambda page: (page["part"], page["host"])
    ):
        page_counts = (
            (page, sum(1 for _ in group)) for page, group in groupby(host_pages)
        )
        prev_page, (page, count) = None, next(page_counts)
        for next_page, next_count in chain(page_counts, [(None, 0)]):
            if page["is_own"]:
                neighbours = [
                    other for other in (prev_page, next_page) if other and host
                ]
                yield from repeat(_extract_page_text(page, neighbours), count)
            prev_page, page, count = page, next_page, next_count


def _extract_page_text(page: Page, neighbours: list[Page]) -> Page:
    lines = page["text"].split("\n")
    zones = page["zones"]
    neighbours.sort(key=lambda other: -len(commonprefix([page["path"], other["path"]])))
    removed, url = set(), None
    for neighbour in neighbours:
        shared = _find_shared_lines(page["hashes"], neighbour["hashes"])
        shared_ratio = sum(len(lines[i]) for i in shared) / max(sum(map(len, lines)), 1)
        same_title = page["title"] and page["title"] == neighbour["title"]
        if shared_ratio < (_NEAR_DUPLICATE_THRESHOLD if same_title else 1):
            removed, url = (
                shared - _find_shared_content_lines(page, shared),
                neighbour["page"]["url"],
            )
            break

    remaining = [i for i in range(len(zones)) if i not in removed]
    min_zone = _select_main_zone([(zones[i], len(lines[i])) for i in remaining])
    text = "\n".join(lines[i] for i in remaining if zones[i] >= min_zone)
    return dict(
        page=page["page"], text=text, neighbour_url=url, n_shared_lines=len(removed)
    )


def _select_main_zone(zone_lengths: list[tuple[int, int]]) -> int:
    """Return the lowest zone to keep. Class name hints apply only if they cover most of the text."""
    max_zone = max((zone for zone, _ in zone_lengths), default=PLAIN)
    content_margin = sum(
        length if zone == CONTENT else -length for zone, length in zone_lengths
    )
    return max_zone if max_zone >= MAIN or content_margin > 0 else PLAIN


def _find_shared_lines(hashes: list[int], other_hashes: list[int]) -> set[int]:
    """Return the indices of aligned lines. Lines unique to one page cannot align and are skipped."""
    common = set(hashes) & set(other_hashes)
    indices = [i for i, h in enumerate(hashes) if h in common]
    left = [hashes[i] for i in indices]
    right = [h for h in other_hashes if h in common]
    if left == right:
        return set(indices)
    return {
        indices[i] for i in longest_common_subsequence(np.array(left), np.array(right))
    }


def _find_shared_content_lines(page: Page, shared: set[int]) -> set[int]:
    """Return shared lines that lie between unshared siblings, or have one in a content zone."""
    zones, slots = page["zones"], page["slots"]
    unshared = [
        i for i, zone in enumerate(zones) if zone != FURNITURE and i not in shared
    ]
    first, last = (
        {slots[i]: i for i in indices} for indices in (reversed(unshared), unshared)
    )
    return {
        i
        for i in shared
        if slots[i] in first
        and (zones[i] >= CONTENT or first[slots[i]] < i < last[slots[i]])
    }
