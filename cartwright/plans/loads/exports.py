"""Export the store as CSV files for bulk loading into a database."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwright.operators.constraints import ConstraintError
from cartwright.operators.frames import compare_rows, union_with_source
from cartwright.parallel import map_concurrently
from cartwright.sources.readers import read_table
from cartwright.sources.schema import STORE, Table
from cartwright.sources.warehouse import Version, Warehouse, new_write_folder

_EXPORT_NAME = "store_csv"
# RFC 4180, with UTC timestamps at microsecond precision and whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_store_csv(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Write each of the five tables to a folder of CSV files and verify the export is lossless.

    Empty strings are quoted, since an unquoted empty field means null. The files are read back
    with the declared schemas. The export is published, replacing the previous one in
    ``get_latest_export_folders``, only if all five tables match their source.

    Returns:
        Every record as read back: its key and the remaining fields as strings.

    Raises:
        ConstraintError: A table failed the round-trip check. The previous export is unchanged.
    """
    warehouse = Warehouse(spark, export_dir)
    folder = new_write_folder()

    def export_table(table: Table) -> str:
        source_df = read_table(spark, data_dir, table)
        relative_path = f"{folder}/{table.export_name}"
        source_df.write.options(**_CSV_OPTIONS).csv(
            warehouse.uri(_EXPORT_NAME, relative_path)
        )
        written_df = _read_csv(
            spark, warehouse.uri(_EXPORT_NAME, relative_path), table.schema
        )
        if not compare_rows(source_df, written_df).first().agree:
            raise ConstraintError(
                f"the CSV files of {table.name} do not give back its rows"
            )
        return relative_path

    warehouse.publish(
        _EXPORT_NAME, Version(folders=map_concurrently(spark, export_table, STORE))
    )
    paths = get_latest_export_folders(spark, warehouse.root)

    def read_exported_records(table: Table) -> DataFrame:
        fields = (
            f"field_{position} string" for position in range(2, len(table.columns) + 1)
        )
        return _read_csv(
            spark, paths[table.export_name], ", ".join(["row_key long", *fields])
        )

    return union_with_source(
        {table.export_name: read_exported_records(table) for table in STORE}
    )


def get_latest_export_folders(spark: SparkSession, export_dir: str) -> dict[str, str]:
    """Return each table's folder in the latest complete export, or an empty dict if none exists."""
    warehouse = Warehouse(spark, export_dir)
    folders = warehouse.version(_EXPORT_NAME).folders
    return {
        folder.rpartition("/")[2]: warehouse.uri(_EXPORT_NAME, folder)
        for folder in folders
    }


def _read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    # Use a random nullValue: Spark's default is empty, so quoted empty strings would become null too.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
    )
    return reader.schema(schema).csv(path)
