"""Land decoded valid records in a Parquet folder, exactly once across restarts.

Every micro-batch is written to its own sub-folder named by batch id, so a
replayed batch overwrites its own rows instead of adding them again. Record
copies are removed within the batch and against positions stored by earlier
batches; the look-up reads only the offset range the batch covers in each
topic partition, which Parquet statistics prune.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.decode import flatten_event, valid_records
from vitrine.operators.joins import lookup_join
from vitrine.sources import store

LANDED_COLUMNS = ("topic", "partition", "offset", "id", "time_stamp")


# Most topic partitions whose offset ranges become a literal scan filter.
RANGE_FILTER_LIMIT = 10_000


def seen_positions(earlier: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored positions inside the offset range `rows` covers in each topic partition.

    The ranges (one per topic partition, a number bounded by the topic's
    configuration) become a literal filter, so Parquet min/max statistics
    skip every earlier file outside them.
    """
    ranges = rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    bounds = ranges.limit(RANGE_FILTER_LIMIT + 1).collect()
    if len(bounds) > RANGE_FILTER_LIMIT:
        return lookup_join(earlier, ranges, ["topic", "partition"], "inner").where(
            F.col("offset").between(F.col("_lo"), F.col("_hi"))
        )
    condition = F.lit(False)
    for topic, partition, lo, hi in bounds:
        condition = condition | (
            (F.col("topic") == topic)
            & (F.col("partition") == partition)
            & F.col("offset").between(lo, hi)
        )
    return earlier.where(condition)


def start_valid_landing(records: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Start appending valid records, one row per topic position, to `folder`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with store.temporary_tables(batch.sparkSession):
            land(batch, batch_id)

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = flatten_event(valid_records(batch, ("id", "time_stamp")), "topic", "partition", "offset")
        rows = rows.select(*LANDED_COLUMNS).dropDuplicates(["topic", "partition", "offset"])
        rows = store.materialize(rows)
        spark = batch.sparkSession
        try:
            earlier = spark.read.parquet(folder).where(F.col("batch_id") < batch_id)
        except AnalysisException:
            earlier = None
        if earlier is not None:
            rows = rows.join(
                seen_positions(earlier, rows).select("topic", "partition", "offset"),
                ["topic", "partition", "offset"],
                "left_anti",
            )
        rows = rows.sortWithinPartitions("topic", "partition", "offset")
        rows.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")

    return records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()
