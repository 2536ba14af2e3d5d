"""Skew tests: with a third of all rows on one key, every shuffle task reads well under a third.

Broadcast joins and adaptive execution are disabled, so the plans must handle the skew. As on a
cluster, a scan has many tasks: identical rows read by the same task stay in the same partition.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from cartwright.llm import queries
from cartwright.llm.tables import SCHEMAS, read_corpus_table
from cartwright.operators.joins import join_dimension
from tests.llm.support import document_rows, random_text
from tests.metrics import recorded_work
from tests.support import to_arrow

ROW_COUNT, FILE_COUNT = 18_000, 32
QUESTION = random_text("question", 14)


@pytest.fixture(scope="module")
def hot_corpus(tmp_path_factory):
    """Write a skewed corpus in which two thirds of the documents have the same text.

    Half of the duplicates have a null ID. All share one source, and their pages share one host.
    """
    duplicate_text = f"{QUESTION} {random_text('copied', 14)}"
    docs = [
        row
        for n in range(0, ROW_COUNT, 3)
        for row in (
            (None, duplicate_text, "en", "hot"),
            (n + 1, duplicate_text, "en", "hot"),
            (n + 2, random_text(n, 28), "en", str(n % 50)),
        )
    ]
    pages = [
        (n, f"https://site{source}.test/{n}.html", f"<p>Welcome</p><p>{text}</p>")
        for n, (_, text, _, source) in enumerate(docs)
    ]
    tables = {
        "documents": document_rows(docs),
        "pages": pages,
        "benchmark": [(1, QUESTION)],
        "labels": [(n, n % 2, 0) for n in range(ROW_COUNT)],
    }
    corpus_dir = tmp_path_factory.mktemp("hot_corpus")
    for name, rows in tables.items():
        (corpus_dir / f"{name}.parquet").mkdir()
        for part in range(FILE_COUNT):
            arrow_table = to_arrow(
                StructType.fromDDL(SCHEMAS[name]), rows[part::FILE_COUNT]
            )
            pq.write_table(
                arrow_table, corpus_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(corpus_dir)


@pytest.fixture
def share_of(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.files.maxPartitionBytes", "4m")

    def measure_max_task_share(build_df):
        with recorded_work(spark) as metrics:
            build_df().write.format("noop").mode("append").save()
        return metrics.largest_share()

    return measure_max_task_share


def test_value_based_salting_alone_leaves_skew(spark, hot_corpus, share_of):
    docs = read_corpus_table(spark, hot_corpus, "documents")
    assert (
        share_of(lambda: join_dimension(docs, docs.groupBy("source").count(), "source"))
        > 0.3
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.page_texts,
        queries.quality_verdicts,
        queries.source_mix,
        queries.url_verdicts,
        queries.benchmark_overlap,
        queries.deduplicated_passages,
        queries.near_duplicate_groups,
    ],
)
def test_operators_avoid_shuffle_skew(spark, hot_corpus, share_of, job):
    assert share_of(lambda: job(spark, hot_corpus)) < 0.2


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate, corpus_pipeline.decontaminate]
)
def test_filter_stages_avoid_shuffle_skew(spark, hot_corpus, share_of, stage):
    docs = read_corpus_table(spark, hot_corpus, "documents")
    assert share_of(lambda: stage(spark, docs, hot_corpus)) < 0.2
