"""Queries that run each corpus operator with production settings on a directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    least,
    regexp_extract,
    sha2,
    size,
    transform,
)

from cartwright.llm.decontamination import flag_contamination
from cartwright.llm.differencing import extract_main_text
from cartwright.llm.jaccard import cluster_near_duplicates
from cartwright.llm.language_model import score_texts
from cartwright.llm.licenses import find_licenses
from cartwright.llm.mixing import allocate_word_budget, cyclic_weights
from cartwright.llm.pii import detect_pii
from cartwright.llm.pii_kinds import RULE_BASED_KINDS
from cartwright.llm.quality import evaluate_quality
from cartwright.llm.reputation import UrlRule, classify_urls
from cartwright.llm.sentence_spans import remove_duplicate_spans
from cartwright.llm.tables import read_corpus_table
from cartwright.llm.text import url_path
from cartwright.operators.joins import join_dimension

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    results = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return results.drop("key").withColumn("outliers", array_join("outliers", ","))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document."""
    return find_licenses(read_corpus_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with rule-based match counts."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("certain_spans", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, RULE_BASED_KINDS),
        sha2(format_spans("certain_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights 1, 2, 3 assigned round-robin."""
    allocations = allocate_word_budget(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to host reputation.

    Pages are joined to labels on the document ID at the end of the URL path, as in ``/en/42.html``.
    A page is ``good`` if no label marks that document as low quality or toxic.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path("url"), r"/([0-9]++)(?:/|\.html)?$", 1).try_cast(
        "long"
    )
    is_good = least(col("quality") == 1, col("toxic") == 0)
    grouped_labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    doc_labels = grouped_labels.agg(F.min(is_good).alias("good"))
    labeled_pages = join_dimension(
        pages.withColumn("doc_id", doc_id), doc_labels, "doc_id", repeats=True
    )
    return classify_urls(pages, labeled_pages, URL_RULES).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report how much was removed."""
    docs = remove_duplicate_spans(read_corpus_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "n_chars", "n_removed")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on a 90% split of the corpus."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~is_held_out
    ).select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=3, min_percent=90).drop(
        "key", "first"
    )
