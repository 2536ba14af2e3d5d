"""Bucketed warehouse tables, which can be joined to each other without a shuffle.

Spark only reads bucketing metadata from its catalog. The bucket spec is therefore stored in the
table properties, and a temporary external table is registered just to write or open the data.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwright.sources.parquet import parquet_writer
from cartwright.sources.warehouse import Version, Warehouse, new_write_folder


def replace_bucketed(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    bucket_columns: Sequence[str],
    num_buckets: int,
    sort_by: Sequence[str],
) -> None:
    """Replace a table with bucketed data. Each task writes one sorted file per bucket it holds."""
    folder = new_write_folder()
    with parquet_writer(df) as writer, _temporary_catalog_table(
        warehouse.spark
    ) as temp_table:
        bucketed_writer = writer.bucketBy(num_buckets, *bucket_columns).sortBy(*sort_by)
        bucketed_writer.saveAsTable(temp_table, path=warehouse.uri(name, folder))
    bucket_spec = {"key": list(bucket_columns), "buckets": num_buckets}
    warehouse.publish(
        name, Version(df.schema.jsonValue(), [folder]), properties=bucket_spec
    )


def read_bucketed(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table with one task per bucket. ``Warehouse.read`` splits it by size instead."""
    spark = warehouse.spark
    version = warehouse.version(name)
    (folder,) = version.folders
    location = warehouse.uri(name, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({StructType.fromJson(version.schema).toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(version.properties['key'])}) "
            f"INTO {version.properties['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(temp_table)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    temp_table = f"cartwright_{uuid4().hex}"
    try:
        yield temp_table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
