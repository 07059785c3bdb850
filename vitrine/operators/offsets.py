"""Offset ranges of a topic that a store lacks, and the records of such ranges.

A topic has few partitions, each with a very long row of offsets. The offsets
are therefore cut into blocks, which tasks go through one by one; only one row
for each block is needed to connect what crosses their borders.
"""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets that a task goes through in order.
BLOCK_OFFSETS = 100_000

# Most ranges that become a filter of the scan, which then skips all other files.
FILTER_RANGES = 200

PARTITION = ["topic", "partition"]


def _block(offset: str = "offset") -> F.Column:
    return F.expr(f"{offset} div {BLOCK_OFFSETS}").alias("block")


def offset_gaps(positions: DataFrame) -> DataFrame:
    """The longest runs of positions that are not `loaded`, without a loaded one between them.

    `positions` has one row for each `topic`, `partition` and `offset`, and the
    boolean `loaded`; it is read twice and should be a stored table. Offsets
    that it lacks neither end a gap nor count. Columns: `topic`, `partition`,
    `first_offset`, `last_offset`, `records`.
    """
    blocks = positions.select(*PARTITION, "offset", "loaded", _block())
    loaded = F.max(F.when(F.col("loaded"), F.col("offset")))
    in_blocks = Window.partitionBy(*PARTITION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy(*PARTITION, "block").agg(loaded.alias("last")).select(
        *PARTITION, "block", F.max("last").over(in_blocks).alias("before")
    )
    so_far = Window.partitionBy(*PARTITION, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    # All positions of a gap follow the same loaded one.
    missing = blocks.withColumn("follows", loaded.over(so_far)).where(~F.col("loaded")).join(before, [*PARTITION, "block"])
    return missing.groupBy(*PARTITION, F.coalesce("follows", "before", F.lit(-1)).alias("follows")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("records")
    ).drop("follows")


def records_in_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records of the given offset ranges, which don't overlap, and no others.

    A few ranges are a filter that the scan applies. Many are sorted among the
    records of the blocks they touch.
    """
    few = ranges.select(*PARTITION, "first_offset", "last_offset").limit(FILTER_RANGES + 1).collect()
    if len(few) <= FILTER_RANGES:
        wanted = F.lit(False)
        for topic, partition, first, last in few:
            wanted |= (F.col("topic") == topic) & (F.col("partition") == partition) & F.col("offset").between(first, last)
        return records.where(wanted)
    block = F.explode(F.sequence(F.expr(f"first_offset div {BLOCK_OFFSETS}"), F.expr(f"last_offset div {BLOCK_OFFSETS}")))
    starts = ranges.select(*PARTITION, block.alias("block"), "first_offset", "last_offset").select(
        *PARTITION, "block", F.greatest("first_offset", F.col("block") * BLOCK_OFFSETS).alias("offset"), F.col("last_offset").alias("until")
    )
    touched = starts.select(*PARTITION, "block").distinct()
    placed = records.withColumn("block", _block()).join(touched, [*PARTITION, "block"], "left_semi").withColumn("is_record", F.lit(True))
    in_order = Window.partitionBy(*PARTITION, "block").orderBy("offset", F.col("is_record").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    marked = placed.unionByName(starts, allowMissingColumns=True).withColumn("until", F.last("until", ignorenulls=True).over(so_far))
    return marked.where(F.col("is_record") & (F.col("offset") <= F.col("until"))).select(*records.columns)


def broker_range_options(ranges: DataFrame) -> dict[str, str]:
    """Options that make a broker send only the span of each partition's ranges; other partitions are not read."""
    spans = ranges.groupBy(*PARTITION).agg(F.min("first_offset"), F.max("last_offset")).orderBy(*PARTITION).collect()
    assigned, starting, ending = {}, {}, {}
    for topic, partition, first, last in spans:
        assigned.setdefault(topic, []).append(partition)
        starting.setdefault(topic, {})[str(partition)] = first
        ending.setdefault(topic, {})[str(partition)] = last + 1
    return {"assign": json.dumps(assigned), "startingOffsets": json.dumps(starting), "endingOffsets": json.dumps(ending)}
