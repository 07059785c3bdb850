"""Count each redelivered event once.

Records sharing an id are one event; the earliest arrival (broker timestamp,
then partition, then offset) stands for it. The choice is a min_by aggregate
keyed by id, so a hot id is combined map-side before the shuffle instead of
landing in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.schema import ARRIVAL_ORDER, EVENT_FIELDS


def _arrival_key() -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def kept_events(valid: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """One row per id: the chosen event fields of its earliest-arriving record.

    'valid' carries the parsed 'event' struct (with at least `fields`) and the
    record's topic columns.
    The output adds 'arrival', 'partition' and 'offset' of the kept record.
    Exact copies of a record do not change which record is kept, so this
    needs no separate pass over positions.
    """
    names = [f for f in fields if f != "id"]
    payload = F.struct(
        F.col("timestamp").alias("arrival"),
        F.col("partition"),
        F.col("offset"),
        *[F.col("event").getField(f).alias(f) for f in names],
    )
    kept = (
        valid.withColumn("id", F.col("event").getField("id"))
        .groupBy("id")
        .agg(F.min_by(payload, _arrival_key()).alias("kept"))
    )
    return kept.select("id", "kept.*")


def deliveries(valid: DataFrame, *fields: str) -> DataFrame:
    """One row per id: the kept record's position and arrival, its delivery count and `fields`.

    Deliveries count distinct topic positions, so exact copies of a record
    count once. Positions are made distinct first on narrow columns, then
    grouped by id.
    """
    positions = valid.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        *[F.col("event").getField(f).alias(f) for f in ("id", *fields)],
    ).distinct()
    per_id = positions.groupBy("id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, *fields)).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return per_id.select(
        "id",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("arrival"),
        "deliveries",
        *[F.col("first").getField(f).alias(f) for f in fields],
    )
