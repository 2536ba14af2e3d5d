"""Substring and similarity search using an inverted trigram index.

Throughout this module, ``texts`` has an id column and ``text``, ``postings`` has ``trigram`` and
the same id column, and ``terms`` has one row per distinct search ``term``. Texts are tokenized
once by ``build_postings``, ``windows_of`` and ``signatures_of``, whose results should be stored.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    position,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartwright.functions.text import ngrams
from cartwright.operators.frames import union_all
from cartwright.operators.joins import join_dimension, prune_to_id_ranges
from cartwright.operators.ranking import first_per_group, nth_smallest, top_per_group
from cartwright.operators.sizing import (
    materialize_unless_broadcastable,
    repartition_across_cores,
)
from cartwright.parallel import run_concurrently
from cartwright.sources.scratch import materialize

# Up to this many terms, direct substring checks are cheaper than exploding texts into n-grams.
MAX_TRIED_TERMS = 128
# A term of four or more code points is looked up by the largest window that fits inside it.
_WINDOW_SIZES = (4, 8, 16)
_CHUNK_SIZE = 64
_FIRST_SLICE_ROWS = 16_384
_SLICE_GROWTH = 8
_SIGNATURE_SEEDS = (1, 2)
# A single search intersects up to this many posting lists, but none far longer than the shortest.
_MAX_LISTS, _MAX_LIST_RATIO = 3, 8

WINDOW_COLUMNS = ("window", "start")
SIGNATURE_COLUMNS = ("trigram", *(f"text_{seed}" for seed in _SIGNATURE_SEEDS))


class TextIndex(NamedTuple):
    """Texts and their index tables, as built by ``build_postings`` and ``windows_of``."""

    id_column: str
    texts: DataFrame
    postings: DataFrame
    windows: DataFrame


def build_postings(texts: DataFrame, id_column: str) -> DataFrame:
    """Return one row per distinct trigram in each text."""
    trigram = explode(ngrams("text", 3)).alias("trigram")
    return repartition_across_cores(texts, id_column).select(trigram, id_column)


def windows_of(texts: DataFrame, id_column: str) -> DataFrame:
    """Return the hash of every sliding ``window`` in the texts, with its 1-based ``start``.

    ``substr`` scans from the start of the string, so texts are first split into overlapping chunks.
    """
    chunk_pattern = (
        f"(?s)(?=(.{{1,{_CHUNK_SIZE + max(_WINDOW_SIZES) - 1}}})).{{1,{_CHUNK_SIZE}}}"
    )
    chunks = posexplode(regexp_extract_all("text", lit(chunk_pattern), 1)).alias(
        "n", "piece"
    )
    return (
        repartition_across_cores(texts, id_column)
        .select(id_column, chunks)
        .withColumn("width", explode(lit(list(_WINDOW_SIZES))))
        .withColumn("last", expr(f"least({_CHUNK_SIZE}, length(piece) - width + 1)"))
        .filter("last > 0")
        .withColumn("i", expr("explode(sequence(1, last))"))
        .selectExpr(
            "xxhash64(substr(piece, i, width)) AS window",
            id_column,
            f"n * {_CHUNK_SIZE} + i AS start",
        )
    )


def signatures_of(texts: DataFrame, id_column: str, k: int) -> DataFrame:
    """Build postings that include bit signatures of the full text, for ``find_most_similar``.

    Ties are broken by lowest id, so only the first ``k`` duplicates of a text can reach the top k.
    """
    return (
        repartition_across_cores(
            top_per_group(texts, ["text"], [id_column], k), id_column
        )
        .withColumn("own", ngrams("text", 3))
        .withColumns(_signatures("own", "text"))
        .withColumn("trigram", explode_outer("own"))
        .select(id_column, *SIGNATURE_COLUMNS)
    )


def find_candidates(
    term: str,
    df: DataFrame,
    postings: DataFrame,
    trigram_counts: DataFrame,
    id_column: str,
) -> DataFrame:
    """Return a superset of the rows containing the term, or all rows if it has no trigrams.

    ``trigram_counts`` holds the ``count`` of each trigram. Every step filters on literals, so most
    data is skipped if ``trigram_counts`` and ``postings`` are sorted by trigram and ``df`` by id.
    """
    term_trigrams = sorted({term[start : start + 3] for start in range(len(term) - 2)})
    if not term_trigrams:
        return df
    trigram = col("trigram")
    frequencies = dict.fromkeys(term_trigrams, 0)
    frequencies.update(
        trigram_counts.filter(trigram.isin(term_trigrams))
        .groupBy(trigram)
        .sum("count")
        .collect()
    )
    rarest = sorted(term_trigrams, key=frequencies.get)[:_MAX_LISTS]
    rarest = [
        gram
        for gram in rarest
        if frequencies[gram] <= _MAX_LIST_RATIO * frequencies[rarest[0]]
    ]
    match_counts = postings.filter(trigram.isin(rarest)).groupBy(id_column).count()
    return prune_to_id_ranges(
        df, match_counts.filter(col("count") >= len(rarest)), id_column
    )


def find_substring_matches(terms: DataFrame, index: TextIndex) -> DataFrame:
    """Return a (``term``, id) row for every text that contains a term as a literal substring.

    Terms of exactly three code points are resolved from the postings alone.
    """
    length = F.length("term")
    term_postings = index.postings.withColumnRenamed("trigram", "term")
    matches = run_concurrently(
        terms.sparkSession,
        lambda: _match_short_terms(
            terms.filter(length < 3), index.texts, index.id_column
        ),
        lambda: join_dimension(
            term_postings,
            materialize_unless_broadcastable(terms.filter(length == 3)),
            "term",
            "left_semi",
        ),
        lambda: _match_long_terms(terms.filter(length > 3), index),
    )
    return union_all(matches)


def _match_short_terms(terms: DataFrame, texts: DataFrame, id_column: str) -> DataFrame:
    """Match short terms by scanning every text, or by an n-gram join if there are many terms."""
    collected_terms = [row.term for row in terms.take(MAX_TRIED_TERMS + 1)]
    if len(collected_terms) > MAX_TRIED_TERMS:
        ngram = explode(concat(lit([""]), ngrams("text", 1), ngrams("text", 2)))
        text_ngrams = repartition_across_cores(texts, id_column).select(
            ngram.alias("term"), id_column
        )
        return join_dimension(
            text_ngrams, materialize_unless_broadcastable(terms), "term", "left_semi"
        )
    candidates = texts.withColumn(
        "term", explode(lit(collected_terms).cast("array<string>"))
    )
    return candidates.filter(contains("text", "term")).select("term", id_column)


def _match_long_terms(terms: DataFrame, index: TextIndex) -> DataFrame:
    """Look up each term by a window around its rarest trigram, then verify the candidate texts.

    Trigram cardinality is bounded, so even the shortest posting lists grow with the table, and
    checking each term against its whole list would be O(terms * texts). A window of up to
    16 code points is selective enough to use as a join key.
    """
    candidates = join_dimension(
        index.windows,
        materialize(_select_anchor_windows(terms, index.postings)),
        "window",
    )
    is_first_match = position("term", "text") == col("start") - col("offset")
    return (
        candidates.filter(col("start") > col("offset"))
        .join(index.texts, index.id_column)
        .filter(is_first_match)
        .select("term", index.id_column)
    )


def _select_anchor_windows(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the hash and ``offset`` of a ``window`` around each term's rarest trigram.

    Terms with a trigram that is missing from the index cannot match and are dropped.
    """
    rarest = first_per_group(
        _term_trigrams(terms, postings), ["term"], ["count", "trigram"]
    )
    length = F.length("term")
    width = greatest(*(when(length >= width, width) for width in _WINDOW_SIZES))
    centered_start = position("trigram", "term") - shiftright(width - 3, 1)
    start = greatest(lit(1), least(centered_start, length - width + 1))
    window_hash = xxhash64(col("term").substr(start, width))
    return rarest.filter(col("count") > 0).select(
        "term", window_hash.alias("window"), (start - 1).alias("offset")
    )


def _term_trigrams(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each term's distinct trigrams, with their document frequency as ``count``."""
    trigrams = terms.select("term", explode(ngrams("term", 3)).alias("trigram"))
    trigram_counts = materialize_unless_broadcastable(
        postings.groupBy("trigram").count()
    )
    return join_dimension(trigrams, trigram_counts, "trigram", "left").fillna(0)


def find_most_similar(
    terms: DataFrame,
    index: TextIndex,
    signatures: DataFrame,
    k: int,
    first_slice: int = _FIRST_SLICE_ROWS,
) -> DataFrame:
    """Return the exact top ``k`` texts for each term, ranked by number of shared trigrams.

    A match must share at least half of the term's trigrams. Candidates come from prefix filtering:
    a text that shares t of a term's n trigrams has one of its n - t + 1 rarest, so only those
    are probed. Texts are searched in progressively larger slices, in ascending id order. Ties are
    broken by lowest id, so once a term has ``k`` results a later text must score strictly higher
    than the k-th, which quickly prunes most or all remaining probes.

    Returns:
        ``term``, the id, ``shared_trigrams``, ``term_trigrams`` and ``position``.
    """
    id_column, texts = index.id_column, index.texts
    trigrams_by_frequency = sort_array(collect_list(struct("count", "trigram")))[
        "trigram"
    ]
    prepared_terms = materialize(
        _term_trigrams(terms, index.postings)
        .groupBy("term")
        .agg(trigrams_by_frequency.alias("trigrams"))
        .withColumn("needed", ceil(size("trigrams") / 2).cast("int"))
        .withColumn("term_no", monotonically_increasing_id())
    )

    top_matches = None
    for slice_filter in _id_slices(texts, id_column, first_slice):
        search_terms, matches = prepared_terms, []
        if top_matches is not None:
            kth_scores = top_matches.filter(col("position") == k).select(
                "term", "shared_trigrams"
            )
            min_overlap = coalesce(col("shared_trigrams") + 1, "needed")
            search_terms = prepared_terms.join(kth_scores, "term", "left").withColumn(
                "needed", min_overlap
            )
            search_terms = materialize(search_terms.select(prepared_terms.columns))
            matches = [top_matches.drop("position")]
        pairs = _generate_candidate_pairs(
            search_terms, signatures.filter(slice_filter), id_column
        )
        matches.append(
            _verify_candidate_pairs(
                pairs, search_terms, texts.filter(slice_filter), id_column
            )
        )
        sort_keys = [desc("shared_trigrams"), id_column]
        top_matches = materialize(
            top_per_group(union_all(matches), ["term"], sort_keys, k)
        )
    return top_matches


def _id_slices(texts: DataFrame, id_column: str, first_slice: int) -> list[Column]:
    """Return predicates that split the texts into id ranges of geometrically increasing size."""
    row_count = texts.count()
    boundary_rank = first_slice
    boundaries = []
    while boundary_rank * 2 < row_count:
        boundaries.append(nth_smallest(texts, id_column, boundary_rank))
        boundary_rank *= _SLICE_GROWTH
    if not boundaries:
        return [lit(True)]
    text_id = col(id_column)
    inner_ranges = [
        (text_id > low) & (text_id <= high)
        for low, high in zip(boundaries, boundaries[1:])
    ]
    return [text_id <= boundaries[0], *inner_ranges, text_id > boundaries[-1]]


def _generate_candidate_pairs(
    terms: DataFrame, signatures: DataFrame, id_column: str
) -> DataFrame:
    """Return distinct (``term_no``, id) pairs that match a probe and pass the signature filters."""
    max_missing = size("trigrams") - col("needed")
    probes = materialize(
        terms.withColumns({"may_lack": max_missing, **_signatures("trigrams", "term")})
        .withColumn("trigram", explode(F.slice("trigrams", 1, col("may_lack") + 1)))
        .drop("term", "trigrams", "needed")
    )
    signature_filters = [
        f"bit_count(term_{seed} & ~text_{seed}) <= may_lack"
        for seed in _SIGNATURE_SEEDS
    ]
    candidates = join_dimension(signatures, probes, "trigram").filter(
        " AND ".join(signature_filters)
    )
    return materialize(candidates.select("term_no", id_column).distinct())


def _verify_candidate_pairs(
    pairs: DataFrame, terms: DataFrame, texts: DataFrame, id_column: str
) -> DataFrame:
    """Return the pairs whose text contains at least ``needed`` of the term's ``trigrams``."""
    shared_count = size(
        F.filter("trigrams", lambda trigram: contains(col("text"), trigram))
    )
    return (
        join_dimension(
            join_dimension(pairs, terms, "term_no"), texts, id_column, keys_like=pairs
        )
        # A generator evaluates the count once; a projection would be inlined into the filter.
        .withColumn("shared_trigrams", explode(array(shared_count)))
        .filter(col("shared_trigrams") >= col("needed"))
        .select(
            "term",
            id_column,
            "shared_trigrams",
            size("trigrams").alias("term_trigrams"),
        )
    )


def _signatures(trigrams_column: str, prefix: str) -> dict[str, Column]:
    """Build a 64-bit signature column per seed, setting one hashed bit for each trigram.

    Each term bit missing from a text's signature implies at least one missing trigram.
    """
    signature_sql = "aggregate({}, 0L, (bits, t) -> bits | (1L << (hash({}, t) & 63)))"
    # Keep signatures non-nullable, or Spark would recompute each one for a null check in the scan.
    return {
        f"{prefix}_{seed}": zeroifnull(
            expr(signature_sql.format(trigrams_column, seed))
        )
        for seed in _SIGNATURE_SEEDS
    }
