"""Helpers for writing small test tables and comparing job results with their reference SQL."""

import io
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwright.definitions import sql_definition
from cartwright.sources.schema import ALL_TABLES, Table

Tables = Mapping[Table, Sequence[tuple]]


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_arrow(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow(StructType.fromDDL(schema_ddl), rows))


def append_exports(data_dir: Path, tables: Tables, files: int = 1) -> str:
    """Append rows to the exports, distributed round-robin across `files` new files per table."""
    for table, rows in tables.items():
        path = Path(data_dir) / f"{table.export_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        start_index = len(data_files(path))
        for index in range(files):
            part = to_arrow(table.schema, rows[index::files])
            pq.write_table(part, path / f"part-{start_index + index:03d}.parquet")
    return str(data_dir)


def write_exports(data_dir: Path, tables: Tables, files: int = 1) -> str:
    """Write an export for every table, leaving those missing from `tables` empty."""
    return append_exports(
        data_dir, {table: tables.get(table, []) for table in ALL_TABLES}, files
    )


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, with UTC timestamps regardless of the system or session time zone."""
    return arrow_to_tuples(df.toArrow())


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_rows(df))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = str(path / "*.parquet" if path.is_dir() else path)
            connection.read_parquet(files).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def read_exports(data_dir: str, *tables: Table) -> Tables:
    return {
        table: arrow_to_tuples(run_sql(data_dir, f"FROM {table.export_name}"))
        for table in tables
    }


def data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the file scan's output row count for a simple read, to measure data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def assert_matches_reference_sql(
    job: Callable, result_df: DataFrame, data_dir: str
) -> None:
    """Assert that columns, types and rows match the job's SQL, including order if it sorts."""
    query = sql_definition(job)
    actual_table = result_df.toArrow()
    expected_table = run_sql(data_dir, query)
    assert _column_types(actual_table) == _column_types(expected_table)
    actual = arrow_to_tuples(actual_table)
    expected = arrow_to_tuples(expected_table)
    if not any(line.startswith("ORDER BY") for line in query.splitlines()[-2:]):
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for row, other in zip(actual, expected):
        assert all(map(_values_match, row, other)), f"{row} != {other}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz")[0]) for field in table.schema]


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-12)
    return value == other
