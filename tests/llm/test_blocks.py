import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from cartwright.llm import blocks
from cartwright.llm.blocks import (
    REQUEST_SCHEMA,
    BlockedCorpus,
    build_count_requests,
    census,
    decode_count_responses,
)
from cartwright.llm.jaccard import cluster_near_duplicates
from cartwright.llm.language_model import score_texts
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_multiset


@pytest.mark.parametrize(
    "max_fan_out", [3, 5, 100], ids=["two tiers", "one tier", "no relays"]
)
def test_every_block_receives_corpus_wide_counts(spark, monkeypatch, max_fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", max_fan_out)
    rng = random.Random(1)
    texts = [
        " ".join(f"the w{rng.randrange(400)}" for _ in range(10)) for _ in range(80)
    ]
    corpus = BlockedCorpus(
        make_documents_df(spark, enumerate([*texts, None])),
        col("doc_id"),
        block_bytes=500,
    )
    fan_out = corpus.fan_out

    def count_words(block):
        keys, counts = np.unique(block.vocabulary[block.words], return_counts=True)
        return build_count_requests(block.number, fan_out, keys, [counts])

    def decode_totals(block, responses):
        flags, totals = decode_count_responses(responses) or [np.zeros(0, int)] * 2
        keys = np.unique(block.vocabulary).view(np.int64)
        return pa.table({"key": keys, "flag": flags, "total": totals})

    responses = corpus.answer(corpus.map(count_words, REQUEST_SCHEMA))
    actual = corpus.map_answered(
        responses, decode_totals, "key long, flag long, total long"
    ).collect()

    counts = Counter(map(xxhash.xxh3_64_intdigest, " ".join(texts).split()))
    count_of_counts = Counter(counts.values())
    assert {(row.key % 2**64, row.total) for row in actual} == set(counts.items())
    assert sorted(row.key % 2**64 for row in actual if row.flag) == sorted(counts)
    assert list(census(responses).values()) == [
        counts.total(),
        len(counts),
        count_of_counts[1],
        count_of_counts[2],
    ]
    assert max(collect_multiset(responses.select("block")).values()) <= max_fan_out


def test_relays_preserve_scores_and_clusters(spark, monkeypatch):
    texts = [
        f"{random_text(doc_id % 10, 60)} {random_text(doc_id, 1)}"
        for doc_id in range(30)
    ]
    docs = make_documents_df(spark, enumerate([*texts, None, ""]))

    def compute_scores():
        scored = score_texts(docs, col("doc_id") % 10 > 0, block_bytes=1000)
        return dict(scored.select("doc_id", "score").collect())

    baseline_scores = compute_scores()
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 5)
    assert compute_scores() == pytest.approx(baseline_scores)
    clusters = cluster_near_duplicates(docs, block_bytes=1000).select(
        "doc_id", "component_id"
    )
    assert dict(clusters.collect()) == {n: n % 10 if n < 30 else n for n in range(32)}
