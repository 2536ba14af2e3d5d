"""Fuzzy matching of license notices anywhere in a text, using MinHash LSH.

Each text is split into sliding windows of word shingles with 50% overlap. The MinHash bands of
each window are joined to an index of template windows. Each candidate is then verified by
computing the exact containment of the template's shingles in the surrounding text. The index is
broadcast, so all of this runs in the scan stage and only matches are shuffled.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cartwright.llm.arrays import ngram_hashes
from cartwright.llm.license_texts import TEMPLATES
from cartwright.llm.rows import row_key
from cartwright.llm.text import ascii_lower, words
from cartwright.operators.frames import literal_rows

WINDOW_SIZE = 8
_STRIDE = WINDOW_SIZE // 2
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Limits the size of the broadcast index, where every entry includes its template's shingles.
_MAX_INDEX_SHINGLES = 8_000_000


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    max_false_negative_rate: float = 1e-4,
    rows_per_band: int = 1,
) -> DataFrame:
    """Return one row per document and detected license.

    Matching ignores punctuation and ASCII case. If several licenses match at the same position,
    such as two versions of one license, only the highest containment is kept, including ties.
    Null and empty texts produce no rows, and duplicate rows are reported once. Columns other
    than ``doc_id`` and ``text`` are ignored.

    Args:
        docs: Input documents.
        templates: Notices or paragraphs for each license. Matching any one identifies it.
        shingle_words: Number of words per shingle. Templates must be at least this long.
        min_containment: Minimum fraction of a template's shingles that must occur close together.
        max_false_negative_rate: Maximum probability that LSH misses a match. Determines the
            number of bands.
        rows_per_band: Number of hashes per band. Higher values reduce false positive candidates
            but require many more bands.

    Returns:
        ``doc_id``, ``license``, its highest ``containment``, and ``near_word``, the word offset
        of a matching window.
    """
    index = _build_lsh_index(
        docs,
        templates,
        shingle_words,
        min_containment,
        max_false_negative_rate,
        rows_per_band,
    )
    num_bands, index_size = (
        index.agg(F.max("bands"), F.sum(size("wanted"))).fillna(1).first()
    )
    if index_size > _MAX_INDEX_SHINGLES:
        raise ValueError(
            "the templates are too long to broadcast: split them into paragraphs"
        )

    doc_shingles = docs.select(
        row_key().alias("key"), _shingles(shingle_words).alias("shingles")
    )
    candidates = _band_keys(doc_shingles, _STRIDE, lit(num_bands), rows_per_band).join(
        broadcast(index.drop("bands")), "band_key"
    )
    start, length = col("start"), col("length")
    context_start = greatest(start - length, lit(0))
    context = F.slice(
        "shingles", context_start + 1, start + WINDOW_SIZE + length - context_start
    )
    containment = size(array_intersect(context, "wanted")) / size("wanted")
    best_match = F.max(
        struct("containment", "length", (-start).alias("earliness"), "license")
    )
    matches = (
        candidates.select(
            "key", "license", "start", "length", containment.alias("containment")
        )
        .filter(col("containment") >= min_containment)
        .groupBy("key", "license")
        .agg(best_match.alias("match"))
        .groupBy("key")
        .agg(collect_list("match").alias("matches"))
    )
    return matches.select(
        "key.doc_id", inline(_select_best_matches(col("matches")))
    ).select(
        "doc_id",
        "license",
        "containment",
        (-col("earliness")).cast("long").alias("near_word"),
    )


def jaccard_lower_bound(num_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between match and template windows.

    Any half-window run of consecutive shingles is fully contained in one text window, and the
    best-preserved run retains at least the same fraction of shingles as the whole template.
    """
    min_overlap = math.ceil(min_containment * min(num_shingles, _STRIDE))
    return min_overlap / (WINDOW_SIZE + min(num_shingles, WINDOW_SIZE) - min_overlap)


def bands_needed(
    similarity: float, rows_per_band: int, max_false_negative_rate: float
) -> int:
    """Return the minimum number of bands that meets the false negative limit at ``similarity``."""
    return math.ceil(
        math.log(max_false_negative_rate) / math.log1p(-(similarity**rows_per_band))
    )


def _build_lsh_index(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]],
    shingle_words: int,
    min_containment: float,
    max_false_negative_rate: float,
    rows_per_band: int,
) -> DataFrame:
    """Index templates by ``band_key``. The number of bands depends on each template's length."""
    rows = []
    for license_name, texts in templates.items():
        for text in texts:
            length = len(re.findall(r"[^\W_]+", text)) - shingle_words + 1
            if length < 1:
                raise ValueError(
                    f"a template needs at least {shingle_words} words: {text!r}"
                )
            num_bands = bands_needed(
                jaccard_lower_bound(length, min_containment),
                rows_per_band,
                max_false_negative_rate,
            )
            rows.append((license_name, text, length, num_bands))
    template_shingles = literal_rows(
        docs.sparkSession, rows, "license string, text string, length int, bands int"
    ).withColumn("shingles", _shingles(shingle_words))
    distinct_shingles = array_distinct("shingles").alias("wanted")
    band_keys = _band_keys(template_shingles, 1, col("bands"), rows_per_band)
    return band_keys.select(
        "band_key", "license", "length", "bands", distinct_shingles
    ).distinct()


def _shingles(shingle_words: int) -> Column:
    return ngram_hashes(words(ascii_lower("text"), _WORD_PATTERN), shingle_words)


def _band_keys(
    df: DataFrame, stride: int, num_bands: Column, rows_per_band: int
) -> DataFrame:
    """Explode to one row per window and band. Codegen iterates without copying the text."""
    num_shingles = size("shingles")
    max_start = greatest(num_shingles - WINDOW_SIZE + stride - 1, lit(0))
    starts = when(num_shingles > 0, sequence(lit(0), max_start, lit(stride)))
    window_shingles = [
        get("shingles", col("start") + offset) for offset in range(WINDOW_SIZE)
    ]

    def min_hash(row_index: int) -> Column:
        seed = (col("band") * rows_per_band + row_index).cast("long")
        return least(
            *(xxhash64(shingle.bitwiseXOR(seed)) for shingle in window_shingles)
        )

    return (
        df.withColumn("start", explode(starts))
        .withColumn("band", explode(sequence(lit(1), num_bands)))
        .withColumn("band_key", xxhash64(*map(min_hash, range(rows_per_band))))
    )


def _select_best_matches(matches: Column) -> Column:
    """Drop any match that has a nearby match with higher containment."""

    def suppresses(other: Column, match: Column) -> Column:
        distance = F.abs(other["earliness"] - match["earliness"])
        is_nearby = distance < greatest(other["length"], match["length"]) + WINDOW_SIZE
        return is_nearby & (other["containment"] > match["containment"])

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: suppresses(other, match))
    )
