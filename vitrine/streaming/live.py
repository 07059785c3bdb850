"""Live counts on the event stream.

records -> decode -> validate -> enrich -> leave out events stamped in the
future -> watermark on event time -> drop redelivered ids -> leave out ids that
an earlier micro-batch stored -> hourly counts in tumbling one-hour windows.

The stream's own state knows an id for as long as events may be late; the
stored ids know it for ever, so an id counts once whenever and with whatever
time stamp it returns. Counts are added to the stored ones, which remember the
last micro-batch of each date, so a replayed one changes nothing. Daily sums
are kept beside the hourly counts for reports over many days.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitrine.functions.timefns import DEFAULT_UTC_OFFSET, offset_seconds, report_date, report_hour
from vitrine.operators.decode import flatten_event, valid_records
from vitrine.operators.enrich import enrich
from vitrine.operators.filters import present
from vitrine.sources import store
from vitrine.sources.id_index import remember_ids, unstored_rows

# Payload fields the live reports read.
LIVE_FIELDS = (
    "id",
    "time_stamp",
    "user_agent",
    "store_id",
    "current_url",
    "referrer_url",
    "collection",
    "product_id",
)

# Events more than this far behind the newest event time may be dropped from live counts.
LATENESS = "2 hours"

# Events stamped more than this after their own arrival are left out of live counts,
# so a clock error cannot push the watermark into the future.
FUTURE_TOLERANCE = "5 minutes"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start queries inside this block with `partitions` shuffle and state partitions.

    A stateful query fixes its partition count in its checkpoint when it
    first starts, from the session setting at that moment; the session's own
    setting is restored afterwards.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start(writer: DataStreamWriter, spark: SparkSession, partitions: int | None = None) -> StreamingQuery:
    """Start a query, pinning its state partitions when a count is given.

    Its outdated state is cleared with the next events instead of by a
    micro-batch of its own, which would double their number.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        with state_partitions(spark, partitions):
            return writer.start()
    finally:
        spark.conf.set(key, before)


def watermark_delay(lateness: str = LATENESS) -> str:
    """Watermark delay for 'more than `lateness` behind': Spark drops rows at or
    below the watermark, so the delay is longer by one millisecond, its smallest unit."""
    return f"{lateness} 1 millisecond"


def included_events(
    records: DataFrame,
    countries: DataFrame,
    utc_offset: str = DEFAULT_UTC_OFFSET,
    future_tolerance: str = FUTURE_TOLERANCE,
    fields: Sequence[str] = LIVE_FIELDS,
) -> DataFrame:
    """Valid, enriched records that live counts may include (batch or stream)."""
    parsed = valid_records(records, fields)
    valid = flatten_event(parsed, "topic", "partition", "offset", "timestamp")
    enriched = enrich(valid, countries, utc_offset)
    limit = F.col("timestamp") + F.expr(f"INTERVAL {future_tolerance}")
    return enriched.where(F.col("event_ts") <= limit)


def live_events(
    records: DataFrame,
    countries: DataFrame,
    lateness: str = LATENESS,
    utc_offset: str = DEFAULT_UTC_OFFSET,
    future_tolerance: str = FUTURE_TOLERANCE,
) -> DataFrame:
    """Included events with a watermark, each id passed once.

    The id state is dropped once the watermark passes the event, which
    bounds it by the lateness allowance.
    """
    return (
        included_events(records, countries, utc_offset, future_tolerance)
        .withWatermark("event_ts", watermark_delay(lateness))
        .dropDuplicatesWithinWatermark(["id"])
    )


def hourly_counts(events: DataFrame, *keys: str, utc_offset: str = DEFAULT_UTC_OFFSET) -> DataFrame:
    """Views per one-hour event-time window and keys, with the window's report date and hour.

    Windows start on the hour of the report offset (on the UTC hour for
    whole-hour offsets).
    """
    start = f"{offset_seconds(utc_offset) % 3600} seconds"
    counted = events.groupBy(F.window("event_ts", "1 hour", startTime=start).alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("views")
    )
    seconds = F.unix_seconds(F.col("w.start"))
    return counted.select(
        F.col("w.start").alias("window_start"),
        *keys,
        "views",
        report_date(seconds, utc_offset).alias("event_date"),
        report_hour(seconds, utc_offset).alias("event_hour"),
    )


def active_visitors(
    records: DataFrame, countries: DataFrame, window: str = "30 minutes", slide: str = "5 minutes"
) -> DataFrame:
    """Each device once per country and sliding window in which it was active.

    Rows of a window are counted to get its visitors; redelivered events add none.
    """
    events = included_events(records, countries, fields=(*LIVE_FIELDS, "device_id"))
    return (
        events.where(present("device_id"))
        .withWatermark("event_ts", watermark_delay())
        .select(F.window("event_ts", window, slide).alias("active"), "country", "device_id")
        .dropDuplicates(["active", "country", "device_id"])
        .select(F.col("active.start").alias("window_start"), "country", "device_id")
    )


def store_unseen(batch: DataFrame, batch_id: int, root: str, name: str) -> DataFrame | None:
    """Store the events whose id no other micro-batch has stored, and return them as stored.

    A micro-batch without any event gives None.
    """
    batch = materialized_batch(batch)
    if batch.isEmpty():
        return None
    load = f"batch-{batch_id}"
    unseen = unstored_rows(batch, root, name, load).select(batch.columns)
    remember_ids(batch.select("id"), root, name, load)
    stored = unseen.withColumn("load", F.lit(load))
    store.replace_partitions(stored, root, name, ["load"])
    return batch.sparkSession.read.schema(stored.schema).parquet(store.table_path(root, name)).where(F.col("load") == load)


def start_unseen_events(
    events: DataFrame, root: str, name: str, checkpoint: str, partitions: int | None = None
) -> StreamingQuery:
    """Start storing the events whose id no earlier micro-batch has stored."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with store.temporary_tables(batch.sparkSession):
            store_unseen(batch, batch_id, root, name)

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start(writer, events.sparkSession, partitions)


def add_counts(counts: DataFrame, batch_id: int, root: str, name: str, keys: Sequence[str]) -> None:
    """Add a micro-batch's hourly counts to the stored ones, and renew the daily sums of its dates.

    Only the dates it touches are read and written. A date that already holds
    this micro-batch, because it is replayed, keeps its counts.
    """
    counts = counts.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    stored = store.stored_partitions(counts.sparkSession, root, name, counts, ["event_date"])
    rows = counts
    if stored is not None:
        done = stored.where(F.col("batch_id") >= batch_id).select("event_date").distinct()
        rows = stored.unionByName(counts.join(done, "event_date", "left_anti"))
    hour = ["window_start", "event_date", "event_hour", *keys]
    summed = store.materialize(
        rows.groupBy(*hour).agg(F.sum("views").alias("views")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    )
    store.replace_partitions(summed, root, name, ["event_date"], cluster=True)
    daily = summed.groupBy("event_date", *keys).agg(F.sum("views").alias("views"))
    store.replace_partitions(daily, root, f"{name}_daily", ["event_date"], cluster=True)


def materialized_batch(batch: DataFrame) -> DataFrame:
    """The micro-batch written once to the shared checkpoint folder.

    A micro-batch of a stateful query re-runs its state updates on every
    action; writing it out first lets the handler use it several times.
    """
    return store.materialize(batch)


def start_live_counts(
    records: DataFrame,
    countries: DataFrame,
    keys: Sequence[str],
    root: str,
    name: str,
    checkpoint: str,
    report: Callable[[DataFrame], DataFrame] | None = None,
    lateness: str = LATENESS,
    utc_offset: str = DEFAULT_UTC_OFFSET,
    key_filter: F.Column | None = None,
    partitions: int | None = None,
    report_on: str | None = None,
) -> StreamingQuery:
    """Start keeping live hourly counts per keys in table `name` under `root`, and daily ones in '<name>_daily'.

    With `report`, the report is computed from the table `report_on` (`name` by
    default) after every micro-batch and stored as '<name>_report'. `partitions`
    fixes the number of state partitions on the first start of a checkpoint.
    """
    events = live_events(records, countries, lateness, utc_offset)
    if key_filter is not None:
        events = events.where(key_filter)

    def count(batch: DataFrame, batch_id: int) -> None:
        unseen = store_unseen(batch, batch_id, root, f"{name}_events")
        if unseen is None:
            return
        add_counts(hourly_counts(unseen, *keys, utc_offset=utc_offset), batch_id, root, name, keys)
        current = store.read_stored(batch.sparkSession, root, report_on or name)
        if report is not None and current is not None:
            store.overwrite(report(current), root, f"{name}_report")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with store.temporary_tables(batch.sparkSession):
            count(batch, batch_id)

    needed = events.select("id", "event_ts", *keys)
    writer = needed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start(writer, records.sparkSession, partitions)
