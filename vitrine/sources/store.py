"""Parquet tables in a warehouse folder: read, append, replace partitions, upsert.

Rows read from a table are materialized under the shared checkpoint folder
before the same table is overwritten, so a write never deletes files that its
own input still needs.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators.joins import fits_broadcast
from vitrine.session import work_dir

# Most distinct partition values one write may replace when they are shipped
# to every task as a pruning filter.
PARTITION_FILTER_LIMIT = 100_000

# Most partition values turned into a literal filter, which Spark prunes at
# planning time; a micro-batch touches a handful of dates.
STATIC_PRUNING_LIMIT = 1_000

# Folders of the tables materialized in the innermost `temporary_tables` block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_stored(spark: SparkSession, root: str, name: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The stored table, or None (or an empty frame with `schema`) when absent or without any file."""
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        if schema is None:
            return None
        return spark.createDataFrame([], schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows to a new folder under the shared checkpoint folder and return them as stored.

    The result does not depend on the plan of `df`. Later steps read only the
    columns they use, and joins are planned by the size of what was stored.
    """
    path = work_dir(df.sparkSession, "rows")
    folders = _temporary.get()
    if folders is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what is materialized inside this block at its end; nothing may read it later."""
    folders: list[str] = []
    token = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def append(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path(root, name))


def overwrite(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path(root, name))


def replace_partitions(
    df: DataFrame, root: str, name: str, partition_by: Sequence[str], cluster: bool = False
) -> None:
    """Replace only the partitions present in `df`; the others stay untouched.

    With `cluster`, rows are first gathered by partition value, so that a
    small partition is written as one file; a large one is split among tasks.
    """
    if cluster:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table_path(root, name))
    )


def restrict_to_partitions(
    rows: DataFrame, touched: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Rows of a partitioned table whose partition values occur in `touched`.

    Up to STATIC_PRUNING_LIMIT distinct partition values are fetched and
    applied as a literal filter, so the scan lists and reads only those
    partitions. Beyond that the rows are selected with a semi join.
    """
    keys = touched.select(*partition_by).distinct()
    values = keys.limit(STATIC_PRUNING_LIMIT + 1).collect()
    if len(values) > STATIC_PRUNING_LIMIT:
        named = keys.toDF(*[f"_touched_{column}" for column in partition_by])
        same = F.lit(True)
        for column in partition_by:
            same = same & F.col(column).eqNullSafe(F.col(f"_touched_{column}"))
        return rows.join(F.broadcast(named) if fits_broadcast(named, PARTITION_FILTER_LIMIT) else named, same, "left_semi")
    if len(partition_by) == 1:
        column = partition_by[0]
        present = [row[0] for row in values if row[0] is not None]
        condition = F.col(column).isin(present)
        if len(present) < len(values):
            condition = condition | F.col(column).isNull()
        return rows.where(condition)
    condition = F.lit(False)
    for row in values:
        match = F.lit(True)
        for column, value in zip(partition_by, row):
            match = match & (F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
        condition = condition | match
    return rows.where(condition)


def stored_partitions(
    spark: SparkSession, root: str, name: str, touched: DataFrame, partition_by: Sequence[str]
) -> DataFrame | None:
    """Stored rows of the partitions named in `touched`, or None if the table is absent."""
    stored = read_stored(spark, root, name)
    if stored is None:
        return None
    return restrict_to_partitions(stored, touched, partition_by)


def has_unique_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """True when no two rows share their key; only the keys are shuffled."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).isEmpty()


def first_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Per key, the row first in `order`."""
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    best = rows.groupBy(*keys).agg(F.min_by(F.struct(*rows.columns), ordering).alias("_row"))
    return best.select("_row.*").select(*rows.columns)


def upsert(
    incoming: DataFrame,
    root: str,
    name: str,
    keys: Sequence[str],
    order: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    scoped: bool = True,
) -> None:
    """Store incoming rows by key, keeping per key the row first in `order`.

    Ties between a stored and an incoming row go to the smaller `order`
    value, so replaying the same rows changes nothing. The table is laid out
    by `partition_by`. When `scoped`, only the partitions the incoming rows
    touch are read and rewritten, so a key is expected to stay in one
    partition across deliveries; otherwise the whole table is merged and
    rewritten, which is exact whatever partition a key's rows fall in.
    """
    spark = incoming.sparkSession
    if partition_by and scoped:
        stored = stored_partitions(spark, root, name, incoming, partition_by)
    else:
        stored = read_stored(spark, root, name)
    rows = incoming if stored is None else stored.unionByName(incoming)
    # The first rows of a table often have different keys: then whole rows need no sorting and no shuffle.
    merged = rows if stored is None and has_unique_keys(rows, keys) else first_rows(rows, keys, order)
    if stored is not None:
        merged = materialize(merged)
    if partition_by and scoped:
        replace_partitions(merged, root, name, partition_by)
    else:
        overwrite(merged, root, name, partition_by)
