"""Trigram indexes and the searches that use them.

Each job first builds or refreshes the tables it needs in ``store_dir``.
With ``live=True``, email searches use the trigram table maintained by the customer stream.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, length, lit

from cartwright.functions.text import lower_case
from cartwright.operators import trigrams
from cartwright.operators.idsets import id_count, pack_bitmaps, unpack_bitmaps
from cartwright.operators.joins import join_dimension
from cartwright.operators.ranking import top_per_group
from cartwright.parallel import run_concurrently
from cartwright.plans.layouts import access
from cartwright.plans.layouts.access import EMAIL_TRIGRAMS, NAME_TRIGRAMS, AccessTable
from cartwright.plans.search.scans import match_emails, match_names
from cartwright.sources.readers import read_table
from cartwright.sources.schema import SEARCH_REQUEST
from cartwright.sources.scratch import materialize
from cartwright.sources.warehouse import Warehouse
from cartwright.streaming.customers import LIVE_TRIGRAMS_TABLE, stream_email_trigrams


@dataclass(frozen=True)
class _SearchField:
    """A searchable column in a warehouse, with its trigram index and supporting access tables."""

    warehouse: Warehouse
    data_dir: str
    name: str
    trigram_table: AccessTable
    texts: Callable[[DataFrame], DataFrame]
    live: bool = False

    @property
    def id_column(self) -> str:
        return self.trigram_table.source.key[0]

    def rows(self) -> DataFrame:
        """Return the rows covered by the access tables: the source table plus any additions."""
        source = self.trigram_table.source
        source_df = read_table(self.warehouse.spark, self.data_dir, source)
        additions_name = access.additions_table(source).name
        if self.warehouse.exists(additions_name):
            return source_df.unionByName(self.warehouse.read(additions_name))
        return source_df

    def candidates(self, term: str) -> DataFrame:
        """Return a superset of the rows containing the term, read from a copy sorted by id."""
        source = self.trigram_table.source
        table_by_id = AccessTable(
            f"{source.name}_by_id", source, source.key, source.columns
        )

        def count_trigrams(texts: DataFrame, id_column: str) -> DataFrame:
            return trigrams.build_postings(texts, id_column).groupBy("trigram").count()

        tables = run_concurrently(
            self.warehouse.spark,
            lambda: table_by_id.open(self.warehouse, self.data_dir),
            self._postings,
            lambda: self._open(
                "trigram_frequencies", count_trigrams, ["count"], sort_by=["trigram"]
            ),
        )
        return trigrams.find_candidates(term, *tables, self.id_column)

    def index(self) -> trigrams.TextIndex:
        tables = run_concurrently(
            self.warehouse.spark,
            self._postings,
            lambda: self._open("windows", trigrams.windows_of, trigrams.WINDOW_COLUMNS),
        )
        return trigrams.TextIndex(self.id_column, self.texts(self.rows()), *tables)

    def signatures(self, k: int) -> DataFrame:
        build_signatures = partial(trigrams.signatures_of, k=k)
        return self._open(
            "signatures", build_signatures, trigrams.SIGNATURE_COLUMNS, variant=f"k={k}"
        )

    def _postings(self) -> DataFrame:
        if not self.live:
            return self.trigram_table.open(self.warehouse, self.data_dir)
        stream_email_trigrams(
            self.warehouse.spark, self.data_dir, store_dir=self.warehouse.root
        )
        return self.warehouse.read(LIVE_TRIGRAMS_TABLE)

    def _open(
        self,
        suffix: str,
        transform: Callable[[DataFrame, str], DataFrame],
        columns: Sequence[str],
        sort_by: Sequence[str] = (),
        variant: str = "",
    ) -> DataFrame:
        table = AccessTable(
            f"{self.name}_{suffix}",
            self.trigram_table.source,
            sort_by,
            [self.id_column, *columns],
            derive=lambda df: transform(self.texts(df), self.id_column),
            variant=variant,
        )
        return table.open(self.warehouse, self.data_dir)


def email_trigram_table(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Build the inverted index from email trigrams to customers."""
    return EMAIL_TRIGRAMS.open(Warehouse(spark, store_dir), data_dir)


def product_trigram_table(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Build the inverted index from lowercased name trigrams to products."""
    return NAME_TRIGRAMS.open(Warehouse(spark, store_dir), data_dir)


def customers_by_email_indexed(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    needle: str = "customer123",
    live: bool = False,
) -> DataFrame:
    """Find customers by email substring, using the term's rare trigrams to prune the scan."""
    return match_emails(
        _email_field(spark, data_dir, store_dir, live).candidates(needle), needle
    )


def search_products_indexed(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    needle: str = "Talla 42",
    k: int = 50,
) -> DataFrame:
    """Find products by name substring, using the term's rare trigrams to prune the scan."""
    # Lowercase the term in Spark, like the names: Python may use a different Unicode version.
    term = spark.range(1, numPartitions=1).select(lower_case(lit(needle))).first()[0]
    return match_names(
        _name_field(spark, data_dir, store_dir).candidates(term), needle, k
    )


def batch_email_search(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Run all logged email searches in one batch, summarizing requests and matches per term."""
    request_counts = (
        _read_search_requests(spark, data_dir, "customer_email")
        .groupBy(col("needle").alias("term"))
        .agg(count_distinct("request_id").alias("request_count"))
    )
    match_summary = (
        trigrams.find_substring_matches(
            request_counts.select("term"),
            _email_field(spark, data_dir, store_dir, live).index(),
        )
        .groupBy("term")
        .agg(
            count("*").alias("match_count"),
            F.min("customer_id").alias("first_customer_id"),
            F.max("customer_id").alias("last_customer_id"),
        )
    )
    results = request_counts.join(match_summary, "term", "left").fillna(
        0, "match_count"
    )
    return results.withColumnRenamed("term", "needle")


def batch_product_search(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None, k: int = 50
) -> DataFrame:
    """Return the first ``k`` matches and the total match count for every logged product search."""
    name_field = _name_field(spark, data_dir, store_dir)
    queries = (
        _read_search_requests(spark, data_dir, "product_name")
        .select("needle")
        .distinct()
    )
    queries = queries.withColumn("term", lower_case("needle"))
    terms = queries.select("term").distinct()
    # A broad search term matches most of the catalogue, so store the matches as bitmaps.
    key_columns = ["product_id", "term"]
    match_bitmaps = materialize(
        pack_bitmaps(
            trigrams.find_substring_matches(terms, name_field.index()), key_columns
        )
    )
    match_counts = match_bitmaps.groupBy("term").agg(id_count().alias("match_count"))
    candidates = unpack_bitmaps(
        top_per_group(match_bitmaps, ["term"], ["word"], k), key_columns
    )
    top_matches = top_per_group(candidates, ["term"], ["product_id"], k)
    results = top_matches.join(match_counts, "term").join(queries, "term")
    results_with_names = join_dimension(
        results,
        name_field.rows()["product_id", "name"],
        "product_id",
        keys_like=top_matches,
    )
    return results_with_names.select("needle", "product_id", "name", "match_count")


def fuzzy_product_search(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Suggest products by trigram similarity for logged searches with no matches."""
    name_field = _name_field(spark, data_dir, store_dir)
    index, signatures = run_concurrently(
        spark, name_field.index, lambda: name_field.signatures(k)
    )
    terms = (
        _read_search_requests(spark, data_dir, "product_name")
        .select(lower_case("needle").alias("term"))
        .filter(length("term") >= 3)
        .distinct()
    )
    matched_terms = (
        trigrams.find_substring_matches(terms, index).select("term").distinct()
    )
    unmatched_terms = terms.join(matched_terms, "term", "left_anti")
    return trigrams.find_most_similar(unmatched_terms, index, signatures, k).select(
        col("term").alias("needle"),
        "position",
        "product_id",
        "shared_trigrams",
        col("term_trigrams").alias("needle_trigrams"),
    )


def _email_field(
    spark: SparkSession, data_dir: str, store_dir: str | None, live: bool
) -> _SearchField:
    warehouse = Warehouse(spark, store_dir)
    return _SearchField(
        warehouse, data_dir, "email", EMAIL_TRIGRAMS, access.email_texts, live
    )


def _name_field(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> _SearchField:
    return _SearchField(
        Warehouse(spark, store_dir), data_dir, "name", NAME_TRIGRAMS, access.name_texts
    )


def _read_search_requests(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    requests = read_table(spark, data_dir, SEARCH_REQUEST)
    return requests.filter((col("search_field") == field) & isnotnull("needle"))
