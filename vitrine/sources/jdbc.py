"""Relational tables over JDBC: read a whole table, append rows.

Connection options (url, user, password, driver) come from the caller and are
passed straight to Spark's JDBC source; they are never logged or stored.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.store import materialize


def read_table(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table. With a numeric partition column and its bounds, the
    read is split into parallel range queries instead of one."""
    reader = spark.read.format("jdbc").options(**connection).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def append_table(
    df: DataFrame, connection: Mapping[str, str], table: str, batch_size: int = 10_000
) -> None:
    """Append the rows to a table, creating it when it does not exist."""
    (
        df.write.format("jdbc")
        .options(**connection)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode("append")
        .save()
    )


def sync_dimension(
    names: DataFrame, connection: Mapping[str, str], table: str, column: str = "name"
) -> DataFrame:
    """Append to a stored dimension the names it does not hold yet, and return them.

    Set difference against the stored names (NULL matches NULL, repeats
    collapse); existing rows are never updated or deleted, so a second run
    appends nothing. One writer per table is assumed.
    """
    spark = names.sparkSession
    stored = read_table(spark, connection, table).select(column)
    fresh = names.select(column).subtract(stored)
    fresh = materialize(fresh.where(fresh[column].isNotNull()))
    append_table(fresh, connection, table)
    return fresh
