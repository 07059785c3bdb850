"""Named Parquet tables in a folder: '<folder>/<name>.parquet'."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def from_rows(spark: SparkSession, rows: Iterable[Sequence], columns: Sequence[str] | str) -> DataFrame:
    """A table with named columns from literal rows.

    `columns` is a list of names (types inferred) or a DDL schema string
    such as 'user_agent string'.
    """
    if isinstance(columns, str):
        return spark.createDataFrame(list(rows), columns)
    return spark.createDataFrame(list(rows)).toDF(*columns)
