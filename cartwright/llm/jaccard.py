"""Near-duplicate clustering using an exact Jaccard similarity self-join on word shingles.

A document meets the similarity threshold if it occurs in enough of another document's posting
lists, which DivideSkip checks. Spark co-locates each candidate pair in a task of bounded size:

1. Count shingles across the corpus. A document with too many unique shingles cannot match another.
2. Deduplicate into one set any documents that are identical or differ in a few unique shingles.
3. Apply prefix filtering: matching sets share one of their rarest shingles. Each such shingle uses
   its lowest set id as a hub (a blocking key), so a set is shuffled to one or two hubs rather than
   once per shingle.
4. Split skewed hubs into chunks. The hub's most typical set, the pivot, is first replicated to
   every chunk. Sets connected to it are marked ``settled`` and are not compared with each other.
   The remaining sets are compared against every chunk.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartwright.llm.blocks import (
    BLOCK_BYTES,
    REQUEST_SCHEMA,
    Block,
    BlockedCorpus,
    build_count_requests,
    extend_hashes,
    decode_count_responses,
)
from cartwright.llm.divide_skip import InvertedIndex
from cartwright.llm.rows import (
    join_annotations,
    row_key,
    store,
    unpack_rows,
    exclude_keys,
)
from cartwright.operators.components import connected_components
from cartwright.operators.frames import union_all
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import first_per_group

_PROFILE_ARROW_TYPES = {
    "digest": pa.binary(),
    "shingles": pa.list_(pa.int64()),
    "n_probing": pa.int32(),
    "n_indexed": pa.int32(),
    "typicality": pa.float64(),
}
_PROFILE_SCHEMA = "digest binary, shingles array<long>, n_probing int, n_indexed int, typicality double"
_SEARCH_RESULT_SCHEMA = "hub long, node long, root long, settled boolean, links long"
# Minimum load a set adds to a chunk, since the cost also grows with the number of sets.
_MIN_LOAD = 1000


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = False,
    chunk_shingles: int = 500_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a connected component of near duplicates.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    counts as a single shingle. A text that is null or has no words matches nothing, not even its
    duplicates. Duplicate rows match each other like any identical texts; rows that share only an id
    do not. Null ids sort last. Other columns are ignored.

    Args:
        docs: The input documents.
        shingle_words: The number of words per shingle.
        min_percent: The minimum Jaccard similarity for two documents to match, as a percentage.
        count_links: Also return ``n_links``, the number of rows that match each row. No comparisons
            can be skipped, so the cost is quadratic in a cluster's distinct near duplicates.
        chunk_shingles: The approximate shingle count per chunk. A task searches at most two chunks.
        block_bytes: See ``BlockedCorpus``.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's lowest id), the row's ``key``,
        and ``first``, the key of the cluster's first row (null if the row cannot match any other).
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    corpus = BlockedCorpus(docs, row_key(), block_bytes)
    counts_df = corpus.answer(
        corpus.map(
            partial(_request_shingle_counts, shingle_words, corpus.fan_out),
            REQUEST_SCHEMA,
        )
    )
    build_profiles = partial(_build_prefix_profiles, shingle_words, min_percent)
    schema = f"key {corpus.tag_type}, n_shingles long, {_PROFILE_SCHEMA}"
    profiles_df = store(corpus.map_answered(counts_df, build_profiles, schema))

    candidates_df = profiles_df.filter(col("digest").isNotNull())
    sets = first_per_group(candidates_df, ["digest"], _key_order()).join(
        candidates_df.groupBy("digest").agg(count("*").alias("copies")), "digest"
    )
    sets = store(sets.withColumn("node", monotonically_increasing_id()))
    search = partial(_search, sets, min_percent, count_links)
    members_df, result_dfs = _assign_hubs(sets), []
    if not count_links:
        result_dfs.append(search(_build_pivot_cells(members_df, chunk_shingles)))
        settled_df = (
            result_dfs[0].filter("settled").select("hub", "node", "settled").distinct()
        )
        members_df = members_df.drop("settled").join(
            settled_df, ["hub", "node"], "left"
        )
        members_df = store(members_df.fillna({"settled": False}))
    result_dfs.append(search(_build_chunk_pair_cells(members_df, chunk_shingles)))

    doc_columns = ["key", "n_shingles", "digest"]
    clusters_df = _resolve_clusters(sets, union_all(result_dfs))
    labelled_df = join_dimension(
        candidates_df.select(doc_columns), clusters_df, "digest", repeats=True
    )
    all_docs_df = union_all(
        [labelled_df, profiles_df.filter(col("digest").isNull()).select(doc_columns)]
    )
    link_columns = [coalesce("n_links", lit(0)).alias("n_links")] if count_links else []
    component_id = coalesce("first", "key")["doc_id"].alias("component_id")
    return all_docs_df.select(
        "key.doc_id", "n_shingles", component_id, *link_columns, "key", "first"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first row of each ``cluster_near_duplicates`` cluster, with all columns unchanged."""
    clustered_df = cluster_near_duplicates(docs, **options).filter(
        col("first").isNotNull()
    )
    key_counts_df = clustered_df.groupBy(
        "key", (col("key") == col("first")).alias("is_first")
    ).count()
    drop_keys_df = store(key_counts_df.filter(~col("is_first") | (col("count") > 1)))
    retained_df = exclude_keys(docs, row_key(), drop_keys_df)
    restore_keys_df = drop_keys_df.filter("is_first").select("key")
    if restore_keys_df.isEmpty():
        return retained_df
    # Duplicate rows share a key, so all of them were dropped. Restore one row per key.
    duplicates_df = join_annotations(docs, row_key(), restore_keys_df, "left_semi")
    return retained_df.unionByName(
        unpack_rows(
            first_per_group(duplicates_df, ["key"], [col("row").cast("string")])
        )
    )


def _key_order() -> list[Column]:
    return [asc_nulls_last("key.doc_id"), col("key.digest")]


def _assign_hubs(sets: DataFrame) -> DataFrame:
    """Return one row per set and ``hub``. A pair is compared only in the first hub it shares."""
    load = greatest(col("n_shingles"), lit(_MIN_LOAD)).alias("load")
    prefix = posexplode(F.slice("shingles", 1, col("n_probing"))).alias(
        "rank", "shingle"
    )
    postings_df = sets.select("node", load, "typicality", "n_indexed", prefix)
    has_candidates = (count("*") > 1) & F.max(col("rank") < col("n_indexed"))
    hubs_df = postings_df.groupBy("shingle").agg(
        F.min("node").alias("hub"), has_candidates.alias("useful")
    )
    return store(
        join_dimension(
            postings_df,
            store(hubs_df.filter("useful").drop("useful")),
            "shingle",
            spread_by=["node"],
        )
        .groupBy("node", "load", "typicality")
        .agg(sort_array(collect_set("hub")).alias("hubs"))
        .select("*", posexplode("hubs").alias("place", "hub"))
        .withColumns(
            {"earlier_hubs": F.slice("hubs", 1, col("place")), "settled": lit(False)}
        )
        .drop("hubs", "place")
    )


def _chunk_count(condition: Column, chunk_shingles: int) -> Column:
    """Return an aggregate for the number of chunks needed by members matching ``condition``."""
    total_load = F.sum(when(condition, col("load")).otherwise(0))
    return least(ceil(total_load / chunk_shingles), count_if(condition))


def _build_pivot_cells(members_df: DataFrame, chunk_shingles: int) -> DataFrame:
    """Build one ``cell`` per chunk of a skewed hub, replicating its most typical set to each."""
    hubs_df = members_df.groupBy("hub").agg(
        _chunk_count(lit(True), chunk_shingles).alias("chunks"),
        F.max(struct("typicality", "node"))["node"].alias("pivot"),
    )
    skewed_df = join_dimension(
        members_df, store(hubs_df.filter(col("chunks") > 1)), "hub", spread_by=["node"]
    )
    is_pivot = col("node") == col("pivot")
    chunk_ids = when(is_pivot, sequence(lit(0), col("chunks") - 1)).otherwise(
        array(pmod(xxhash64("node"), "chunks"))
    )
    return skewed_df.select(
        "hub",
        "node",
        is_pivot.alias("settled"),
        F.slice("earlier_hubs", 1, 0).alias("earlier_hubs"),
        transform(chunk_ids, lambda cell: array(cell, cell)).alias("cells"),
    )


def _build_chunk_pair_cells(members_df: DataFrame, chunk_shingles: int) -> DataFrame:
    """Build one cell per pair of chunks in a hub, skipping pairs where both are settled.

    Settled chunks are numbered last.
    """
    is_settled = col("settled")
    n_open = col("n_open")
    n_settled = col("n_settled")
    chunk_counts_df = members_df.groupBy("hub").agg(
        _chunk_count(~is_settled, chunk_shingles).alias("n_open"),
        _chunk_count(is_settled, chunk_shingles).alias("n_settled"),
    )
    node_hash = xxhash64("node")
    chunk_id = when(is_settled, n_open + pmod(node_hash, n_settled)).otherwise(
        pmod(node_hash, n_open)
    )
    other_chunk_ids = sequence(
        lit(0), n_open - 1 + when(is_settled, 0).otherwise(n_settled)
    )
    cells = transform(other_chunk_ids, lambda other_id: array(chunk_id, other_id))
    joined_df = join_dimension(
        members_df, store(chunk_counts_df.filter(n_open > 0)), "hub", spread_by=["node"]
    )
    return joined_df.select(
        "hub", "node", "settled", "earlier_hubs", cells.alias("cells")
    )


def _search(
    sets: DataFrame, percent: int, count_links: bool, placed: DataFrame
) -> DataFrame:
    """Shuffle sets to their ``cells``, given as (own chunk, other chunk), and search each cell."""
    df = placed.join(sets.select("node", "n_shingles", "copies", "shingles"), "node")
    df = df.withColumn("cell", explode("cells")).drop("cells")
    df = df.withColumns({"chunk": col("cell")[0], "cell": sort_array("cell")})
    search = partial(_search_cell, percent, count_links)
    return store(
        df.groupBy("hub", "cell").applyInArrow(
            lambda cell: search(cell), _SEARCH_RESULT_SCHEMA
        )
    )


def _resolve_clusters(sets: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return, for each ``digest``, its component's ``first`` key and its rows' ``n_links``."""
    roots_df = connected_components(results_df.select("node", "root"))
    by_node = union_all([roots_df, results_df.select("node", "links")]).groupBy("node")
    nodes_df = by_node.agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    labelled_df = store(
        sets.join(nodes_df, "node", "left").select(
            "digest",
            "key",
            coalesce("root", "node").alias("root"),
            n_links.alias("n_links"),
        )
    )
    first_keys_df = first_per_group(
        labelled_df.select("root", "key"), ["root"], _key_order()
    )
    first_keys_df = store(first_keys_df.withColumnRenamed("key", "first"))
    return store(
        join_dimension(labelled_df.drop("key"), first_keys_df, "root").drop("root")
    )


def _shingle_sets(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted shingle hashes and its distinct (document, shingle) index pairs."""
    word_hashes = hashes = block.vocabulary[block.words]
    ends = block.lengths.cumsum()
    doc_indices = np.repeat(np.arange(len(ends)), block.lengths)
    is_complete = (
        np.arange(len(word_hashes)) - (ends - block.lengths)[doc_indices] >= width - 1
    )
    short_docs, short_shingles = [], []
    for length in range(1, width):
        short_docs.append(np.flatnonzero(block.lengths == length))
        short_shingles.append(hashes[ends[short_docs[-1]] - 1])
        hashes = extend_hashes(hashes, word_hashes)
    keys, shingle_ids = np.unique(
        np.concatenate([*short_shingles, hashes[is_complete]]), return_inverse=True
    )
    pairs = np.sort(
        np.concatenate([*short_docs, doc_indices[is_complete]]) << 32 | shingle_ids
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return keys, pairs >> 32, pairs & (2**32 - 1)


def _request_shingle_counts(width: int, ranges: int, block: Block) -> pa.Table:
    keys, _, shingle_ids = _shingle_sets(block, width)
    return build_count_requests(block.number, ranges, keys, [np.bincount(shingle_ids)])


def _required_overlap(
    percent: int, size: int, other_size: int | np.ndarray
) -> int | np.ndarray:
    return -(-percent * (size + other_size) // (100 + percent))


def _build_prefix_profiles(
    width: int, percent: int, block: Block, answers: pa.Table
) -> pa.Table:
    """Return each document's size and, if it can match, its shared ``shingles``, rarest first.

    If two sets match, the first ``n_indexed`` shingles of the smaller intersect the first
    ``n_probing`` of the other (Xiao et al., WWW 2008). Documents with the same ``digest`` match
    each other and the same other documents.
    """
    keys, doc_indices, shingle_ids = _shingle_sets(block, width)
    doc_frequency = (
        decode_count_responses(answers)[1] if len(keys) else np.zeros(0, int)
    )
    sizes = np.bincount(doc_indices, minlength=len(block.lengths))
    is_shared = doc_frequency[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    n_shared = np.bincount(doc_indices[is_shared], minlength=len(sizes))
    ends = n_shared.cumsum()
    min_overlap = -(-percent * sizes // 100)

    profiles = [(None,) * len(_PROFILE_ARROW_TYPES)] * len(sizes)
    for i in np.flatnonzero((n_shared >= min_overlap) & (sizes > 0)):
        shared_ids = shingle_ids[ends[i] - n_shared[i] : ends[i]]
        size = int(sizes[i])
        shared_ids = shared_ids[doc_frequency[shared_ids].argsort(kind="stable")]
        hashes = keys[shared_ids].view(np.int64)
        n_probing = len(shared_ids) - int(min_overlap[i]) + 1
        n_indexed = len(shared_ids) - _required_overlap(percent, size, size) + 1
        # Salt the digest if the document has too many unique shingles to match others like it.
        salt = "" if n_indexed > 0 else f"{block.number} {i}"
        digest = xxhash.xxh3_128_digest(f"{size} {salt} ".encode() + hashes.tobytes())
        typicality = doc_frequency[shared_ids[:n_probing]].sum() / (
            size - min_overlap[i] + 1
        )
        profiles[i] = (digest, hashes, n_probing, n_indexed, typicality)
    columns = map(pa.array, zip(*profiles), _PROFILE_ARROW_TYPES.values())
    return pa.table(
        {
            "key": block.tags,
            "n_shingles": sizes,
            **dict(zip(_PROFILE_ARROW_TYPES, columns)),
        }
    )


def _search_cell(percent: int, count_links: bool, cell: pa.Table) -> pa.Table:
    """Match each set against preceding sets and label it with the lowest node in its component."""
    cell = cell.sort_by(
        [("settled", "descending"), ("chunk", "descending"), ("node", "ascending")]
    )
    nodes, sizes, n_copies, chunk_ids, is_settled = (
        cell[name].to_numpy()
        for name in ("node", "n_shingles", "copies", "chunk", "settled")
    )
    (shingles, n_shared), (hubs, n_hubs) = _flatten_lists(
        cell["shingles"]
    ), _flatten_lists(cell["earlier_hubs"])
    shingle_index = InvertedIndex(shingles, n_shared)
    earlier_hub_index = InvertedIndex(hubs, n_hubs)
    roots = np.where(is_settled, nodes[0], nodes)
    n_links = np.zeros(len(cell), np.int64)
    second_chunk_start = np.count_nonzero(chunk_ids == chunk_ids[0]) % len(cell)

    def find_matches(query: int) -> Iterator[int]:
        thresholds = _required_overlap(percent, sizes[query], sizes)
        is_candidate = np.minimum(n_shared, n_shared[query]) >= thresholds
        is_candidate[second_chunk_start or query :] = False
        if n_hubs[query]:
            is_candidate[earlier_hub_index.sharing_with(query)] = False
        while is_candidate.any():
            matches = shingle_index.search(query, thresholds, is_candidate)
            if count_links:
                yield from matches
            if (match := next(matches, None)) is None:
                return
            yield match
            # One edge to a component is enough, so exclude its other sets from the search.
            is_candidate[: match + 1] = False
            is_candidate &= roots != roots[query]

    for query in range(second_chunk_start or 1, len(cell)):
        for match in find_matches(query):
            n_links[[query, match]] += n_copies[[match, query]]
            min_root, max_root = sorted(roots[[query, match]])
            roots[roots == max_root] = min_root
    reaches_pivot = (roots == roots[0]) & is_settled[0]
    return pa.table(
        {
            "hub": cell["hub"],
            "node": nodes,
            "root": roots,
            "settled": reaches_pivot,
            "links": n_links,
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
