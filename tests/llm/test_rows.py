from collections import Counter

import pytest

from cartwright.llm.rows import join_annotations, pack_rows, row_key, exclude_keys
from tests.metrics import recorded_work


@pytest.mark.parametrize(("limit", "most_shuffled"), [(8000, 4000), (-1, 22_000)])
def test_exclude_keys_is_exact_and_shuffles_only_candidates(
    spark, configure, limit, most_shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    excluded_keys_df = docs_df.filter("doc_id % 20 = 0").select(row_key().alias("key"))
    with recorded_work(spark) as metrics:
        remaining_rows = exclude_keys(docs_df, row_key(), excluded_keys_df).collect()
    assert sorted(row.doc_id for row in remaining_rows) == [
        n for n in range(20_000) if n % 20
    ]
    assert metrics.rows_shuffled < most_shuffled


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("limit", "most_shuffled"), [(8000, 4000), (2**20, 0)])
def test_join_annotations_matches_plain_join_and_limits_shuffle(
    spark, configure, how, limit, most_shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    docs_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS doc_id", "string(id) AS text"
    )
    subset_df = docs_df.filter("text % 20 = 0")
    annotations_df = subset_df.select(
        row_key().alias("key"), subset_df.text.alias("note")
    )
    with recorded_work(spark) as metrics:
        joined_rows = join_annotations(
            docs_df, row_key(), annotations_df, how
        ).collect()
    assert Counter(joined_rows) == Counter(
        pack_rows(docs_df, key=row_key()).join(annotations_df, "key", how).collect()
    )
    assert metrics.rows_shuffled <= most_shuffled
