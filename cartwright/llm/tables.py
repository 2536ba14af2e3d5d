"""Corpus tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cartwright.sources.files import HadoopFileSystem

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, keeping the data types stored in its files."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(columns)


def corpus_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes whenever a named table does, without reading any rows."""
    fs = HadoopFileSystem(spark, str(data_dir))
    return "; ".join(fs.digest(f"{data_dir}/{name}.parquet")[0] for name in names)
