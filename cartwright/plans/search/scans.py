"""Single-term searches that scan the full column and need no trigram index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, like, lit

from cartwright.functions.text import like_contains_pattern, lower_case
from cartwright.sources.readers import read_table
from cartwright.sources.schema import CUSTOMER, PRODUCT


def match_emails(customers: DataFrame, needle: str) -> DataFrame:
    """Return the name and email of customers whose email contains ``needle``."""
    return customers.filter(col("email").contains(needle)).select("name", "email")


def match_names(products: DataFrame, needle: str, k: int) -> DataFrame:
    """Return the first ``k`` products by id whose name contains ``needle``, ignoring case."""
    matches = products.filter(lower_case("name").contains(lower_case(lit(needle))))
    return matches.orderBy("product_id").limit(k)


def customers_by_email(
    spark: SparkSession, data_dir: str, *, needle: str = "customer123"
) -> DataFrame:
    """Find customers whose email contains the given substring."""
    return match_emails(read_table(spark, data_dir, CUSTOMER), needle)


def search_products(
    spark: SparkSession, data_dir: str, *, needle: str = "42", k: int = 50
) -> DataFrame:
    """Find the first ``k`` products by id whose name contains a substring, ignoring case."""
    return match_names(read_table(spark, data_dir, PRODUCT), needle, k)


def search_products_ilike(
    spark: SparkSession, data_dir: str, *, needle: str = "42", k: int = 50
) -> DataFrame:
    """Find the first ``k`` products by id whose name matches a substring ``ILIKE`` pattern.

    Spark's built-in ``ilike`` depends on the JVM locale, so both sides are lowercased explicitly.
    """
    products = read_table(spark, data_dir, PRODUCT)
    pattern = lower_case(lit(like_contains_pattern(needle)))
    return (
        products.filter(like(lower_case("name"), pattern))
        .orderBy("product_id")
        .limit(k)
    )
