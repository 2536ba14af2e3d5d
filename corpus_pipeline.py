"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and mix.

Each stage takes the session, the previous stage's output, and the corpus table directory.
All stages except the last preserve their input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartwright.cli import main
from cartwright.llm.decontamination import drop_contaminated
from cartwright.llm.jaccard import drop_near_duplicates
from cartwright.llm.mixing import mix_corpus
from cartwright.llm.pii import mask_pii
from cartwright.llm.quality import drop_low_quality
from cartwright.llm.queries import SOURCE_WEIGHTS
from cartwright.llm.tables import corpus_fingerprint, read_corpus_table
from cartwright.sources.scratch import temporary_steps
from cartwright.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type."""
    return mask_pii(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source by weight, returning one row per document and epoch."""
    return mix_corpus(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, *, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output to Parquet.

    Each stage writes a table of the same name to ``store_dir`` (a new shared directory by
    default), and its intermediate data is removed. Reusing a ``store_dir`` resumes after the last
    completed stage, unless the documents or the benchmark have changed. Use a new ``store_dir``
    after changing a stage's settings.
    """
    warehouse = Warehouse(spark, store_dir)
    fingerprint = corpus_fingerprint(spark, sf_dir, "documents", "benchmark")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = warehouse.refresh(
                name, fingerprint, partial(stage, spark, docs, sf_dir)
            )
        fingerprint += f"; {name}"
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
