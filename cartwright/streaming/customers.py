"""Tables maintained incrementally from the stream of new customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartwright.operators.trigrams import build_postings
from cartwright.plans.layouts.access import email_texts
from cartwright.sources.readers import stream_table
from cartwright.sources.schema import CUSTOMER
from cartwright.sources.warehouse import WriteStep, Warehouse
from cartwright.streaming.runner import IncrementalTable, process_available_batches

LIVE_TRIGRAMS_TABLE = "live_email_trigrams"


def stream_email_trigrams(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Add new customers to the email trigram index and return the updated trigram frequencies.

    Each micro-batch appends files sorted by trigram; existing files are not rewritten.
    """
    warehouse = Warehouse(spark, store_dir)
    frequencies = IncrementalTable(
        warehouse,
        "email_trigram_counts",
        StructType.fromDDL(
            "trigram string, customer_count long, first_customer_id long, last_customer_id long"
        ),
        lambda df: df.groupBy("trigram").agg(
            F.sum("customer_count").alias("customer_count"),
            F.min("first_customer_id").alias("first_customer_id"),
            F.max("last_customer_id").alias("last_customer_id"),
        ),
    )

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        if warehouse.has_taken(LIVE_TRIGRAMS_TABLE, step):
            return
        postings = build_postings(email_texts(batch_df), "customer_id")
        draft = warehouse.draft(
            LIVE_TRIGRAMS_TABLE, postings.sortWithinPartitions(postings.columns)
        )
        draft_df = warehouse.read(LIVE_TRIGRAMS_TABLE, draft)
        counts = draft_df.select("trigram", lit(1), "customer_id", "customer_id")
        frequencies.add(counts.toDF(*frequencies.schema.names), step)
        warehouse.extend(LIVE_TRIGRAMS_TABLE, draft, step)

    customers = stream_table(spark, data_dir, CUSTOMER, files_per_batch)
    process_available_batches(customers, warehouse, LIVE_TRIGRAMS_TABLE, process_batch)
    return frequencies.read()
