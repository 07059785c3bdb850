"""Streaming jobs over a folder of tables.

Each job replays the topic dump in arrival order through a landing folder
(the offline stand-in for the Kafka topic), runs its Structured Streaming
query to the end of the topic and returns what the query stored. Every job
keeps its landing folder, checkpoint and tables in a new folder under the
session's shared checkpoint folder.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators import reports
from vitrine.operators.decode import decode_events, payload_frame
from vitrine.operators.filters import on_day, present
from vitrine.plans import warehouse
from vitrine.plans.batch import REPORT_COUNTRY, REPORT_DAY, REPORT_PRODUCT
from vitrine.plans.events import domain_countries, topic_records
from vitrine.schema import EVENT_FIELDS, UNKNOWN
from vitrine.session import work_dir
from vitrine.sources import store
from vitrine.sources.console import show_batch
from vitrine.sources.replay import TopicReplay
from vitrine.streaming.landing import start_valid_landing
from vitrine.streaming.live import (
    active_visitors,
    included_events,
    live_events,
    start,
    start_live_counts,
    start_unseen_events,
)
from vitrine.streaming.warehouse_stream import start_reject_quarantine, start_warehouse_load

# Number of arrival-ordered slices a topic dump is replayed in.
REPLAY_SLICES = 6


class StreamRun:
    """Folders and replay of one streaming job."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, slices: int = REPLAY_SLICES):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.checkpoint = f"{self.root}/checkpoint"
        self.replay = TopicReplay(topic_records(spark, tables_dir), f"{self.root}/landing", slices)
        self.countries = domain_countries(spark, tables_dir)
        # State partitions of this job's queries: one per core of the cluster.
        self.partitions = spark.sparkContext.defaultParallelism

    def stream(self) -> DataFrame:
        return self.replay.stream(self.spark)

    def run(self, start: Callable[[], StreamingQuery], stop_after: int | None = None) -> None:
        self.replay.run(start, stop_after)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(store.table_path(self.root, name))


def _batches_to_folder(query_input: DataFrame, folder: str, checkpoint: str, trigger: str | None = None,
                       print_rows: int = 20) -> StreamingQuery:
    """Print each micro-batch untruncated and store it under its batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        show_batch(batch, print_rows)
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    writer = query_input.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def stream_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every message of the stream into the sixteen fields, printing each micro-batch."""
    run = StreamRun(spark, tables_dir, "stream-decode")
    folder = f"{run.root}/decoded"
    run.run(lambda: _batches_to_folder(decode_events(run.stream()), folder, run.checkpoint))
    return spark.read.parquet(folder).select(*EVENT_FIELDS)


def raw_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the undecoded payload of each message on a 30-second trigger."""
    run = StreamRun(spark, tables_dir, "raw-payloads")
    folder = f"{run.root}/payloads"
    for index in range(run.replay.count):
        run.replay.land(index)
    query = _batches_to_folder(
        payload_frame(run.stream()).select(F.col("payload").alias("value")),
        folder,
        run.checkpoint,
        trigger="30 seconds",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(folder).select("value")


def stream_rejected_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine bad records of the stream with their reason."""
    run = StreamRun(spark, tables_dir, "stream-rejects")
    run.run(lambda: start_reject_quarantine(run.stream(), run.root, run.checkpoint))
    return run.table("rejected_event").select("partition", "offset", "reason")


def stream_events_to_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land valid records in a Parquet folder, restarting midway from the checkpoint."""
    run = StreamRun(spark, tables_dir, "stream-landing")
    folder = f"{run.root}/valid_records"
    run.run(lambda: start_valid_landing(run.stream(), folder, run.checkpoint),
            stop_after=run.replay.count // 2)
    return spark.read.parquet(folder).select("partition", "offset", "id", "time_stamp")


def _passed_ids(run: StreamRun) -> DataFrame:
    """Run the live dedupe over the replayed topic; return the passed ids."""

    def begin() -> StreamingQuery:
        ids = live_events(run.stream(), run.countries).select("id", "event_date")
        return start_unseen_events(ids, run.root, "passed", run.checkpoint, run.partitions)

    run.run(begin)
    return run.table("passed").select("id")


def stream_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids the live stream passes on, each once."""
    run = StreamRun(spark, tables_dir, "stream-dedupe")
    return _passed_ids(run)


def stream_late_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report day: events the live stream could count, those it counted and those
    it dropped for arriving too far behind the newest event time."""
    run = StreamRun(spark, tables_dir, "stream-late")
    passed = _passed_ids(run)
    candidates = included_events(topic_records(spark, tables_dir), run.countries)
    first = candidates.groupBy("id").agg(
        F.min_by("event_date", F.struct("timestamp", "partition", "offset")).alias("event_date")
    )
    marked = first.join(passed.withColumn("_counted", F.lit(1)), "id", "left")
    return marked.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("_counted").alias("counted"),
        (F.count(F.lit(1)) - F.count("_counted")).alias("dropped"),
    )


def stream_active_visitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors active per country in each half hour, counted every five minutes."""
    run = StreamRun(spark, tables_dir, "stream-visitors")
    folder = f"{run.root}/active"

    def begin() -> StreamingQuery:
        writer = active_visitors(run.stream(), run.countries).writeStream.format("parquet")
        writer = writer.option("path", folder).option("checkpointLocation", run.checkpoint)
        return start(writer, spark, run.partitions)

    run.run(begin)
    active = spark.read.parquet(folder)
    return active.groupBy("window_start", "country").agg(F.count(F.lit(1)).alias("visitors"))


def _live_report(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    keys: list[str],
    key_filter: F.Column,
    report: Callable[[DataFrame], DataFrame] | None,
    report_on: str | None = None,
) -> StreamRun:
    run = StreamRun(spark, tables_dir, name)
    run.run(
        lambda: start_live_counts(
            run.stream(), run.countries, keys, run.root, "live_counts", run.checkpoint,
            report=report, key_filter=key_filter, partitions=run.partitions, report_on=report_on,
        )
    )
    return run


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("views").cast("long").alias("views"))


def stream_hourly_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hourly views per product in one-hour event-time windows."""
    run = _live_report(spark, tables_dir, "stream-hourly", ["product_id"], present("product_id"), None)
    return run.table("live_counts").select("window_start", "product_id", "views")


def stream_top_products_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """The day's top-ten products, recomputed from live hourly counts after every micro-batch."""
    def report(counts: DataFrame) -> DataFrame:
        return reports.top_n(_summed(on_day(counts, day), "product_id"), "product_id", 10)

    run = _live_report(spark, tables_dir, "stream-top-products", ["product_id"], present("product_id"), report)
    return reports.by_views(run.table("live_counts_report"), "product_id")


def stream_top_countries_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """The day's top-ten countries, refreshed as events arrive."""
    def report(counts: DataFrame) -> DataFrame:
        return reports.top_n(_summed(on_day(counts, day), "country"), "country", 10)

    keep = F.col("country") != UNKNOWN
    run = _live_report(spark, tables_dir, "stream-top-countries", ["country"], keep, report)
    return reports.by_views(run.table("live_counts_report"), "country")


def stream_top_referrers_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """The day's top-five referrer URLs, refreshed as events arrive."""
    def report(counts: DataFrame) -> DataFrame:
        return reports.top_n(_summed(on_day(counts, day), "referrer_url"), "referrer_url", 5)

    run = _live_report(
        spark, tables_dir, "stream-top-referrers", ["referrer_url"], present("referrer_url"), report
    )
    return reports.by_views(run.table("live_counts_report"), "referrer_url")


def stream_store_views_job(spark: SparkSession, tables_dir: str, country: str = REPORT_COUNTRY) -> DataFrame:
    """Live views per store of one country, over all days, from the daily sums."""
    def report(counts: DataFrame) -> DataFrame:
        return reports.by_views(_summed(counts.where(F.col("country") == country), "store_id"), "store_id")

    run = _live_report(
        spark, tables_dir, "stream-store-views", ["country", "store_id"], present("store_id"), report, "live_counts_daily"
    )
    return reports.by_views(run.table("live_counts_report"), "store_id")


def stream_product_hourly_views_job(
    spark: SparkSession,
    tables_dir: str,
    product_id: str = REPORT_PRODUCT,
    day: dt.date | str = REPORT_DAY,
) -> DataFrame:
    """A live 24-hour view spread of one product for the report day."""
    def report(counts: DataFrame) -> DataFrame:
        scoped = on_day(counts.where(F.col("product_id") == product_id), day)
        hours = counts.sparkSession.range(24).select(F.col("id").cast("int").alias("event_hour"))
        return hours.join(_summed(scoped, "event_hour"), "event_hour", "left").select(
            "event_hour", F.coalesce("views", F.lit(0)).cast("long").alias("views")
        )

    run = _live_report(
        spark, tables_dir, "stream-product-hourly", ["product_id"], F.col("product_id") == product_id, report
    )
    return run.table("live_counts_report").orderBy("event_hour")


def stream_client_hourly_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live hourly views per browser and operating system."""
    run = _live_report(spark, tables_dir, "stream-client-hourly", ["browser", "os"], F.lit(True), None)
    return run.table("live_counts").select("event_date", "event_hour", "browser", "os", "views")


def stream_to_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse from the stream and return the stored facts."""
    run = StreamRun(spark, tables_dir, "stream-warehouse")
    run.run(lambda: start_warehouse_load(run.stream(), run.countries, run.root, run.checkpoint))
    return warehouse.fact_rows(spark, run.root)


def stream_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse from the stream, stopping midway and resuming from the checkpoint."""
    run = StreamRun(spark, tables_dir, "stream-restart")
    run.run(
        lambda: start_warehouse_load(run.stream(), run.countries, run.root, run.checkpoint),
        stop_after=run.replay.count // 2,
    )
    return warehouse.fact_rows(spark, run.root)
