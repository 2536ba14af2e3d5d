"""Parquet writers configured for data skipping with min/max statistics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter

from cartwright.session import preferring

# Spark's default timestamp type, INT96, has no statistics, so time filters cannot skip data.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# A page is the smallest unit that a filter can skip. The default limit is 20,000 rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@contextmanager
def parquet_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer that fails if the path exists and stores timestamps as 64-bit microseconds."""
    with preferring(rows.sparkSession, _WRITE_SETTINGS):
        yield rows.write.format("parquet").mode("errorifexists")


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, seekable: bool = False
) -> None:
    """Write rows to a new folder. If ``seekable``, use small pages to speed up selective reads."""
    with parquet_writer(rows) as writer:
        writer.save(
            path, partitionBy=partition_by, **(_SMALL_PAGE_OPTIONS if seekable else {})
        )
