"""Jobs that load the warehouse from a folder of tables and read results back.

Each job stores its tables in a new folder under the session's shared
checkpoint folder and returns a DataFrame over what was stored.
"""

import datetime as dt
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import reports, visitors
from vitrine.operators.decode import valid_records
from vitrine.operators.dedupe import kept_events
from vitrine.operators.enrich import with_browser, with_os
from vitrine.operators.filters import on_day
from vitrine.operators.pseudonyms import pseudonymised_events
from vitrine.operators.unique_visitors import SUMMARIES, daily_unique_visitors, store_visitor_summaries
from vitrine.plans import warehouse
from vitrine.plans.batch import REPORT_COUNTRY, REPORT_DAY, REPORT_PRODUCT
from vitrine.plans.events import (
    domain_countries,
    enriched_columns,
    enriched_events,
    topic_records,
)
from vitrine.schema import EVENT_FIELDS, UNKNOWN
from vitrine.session import work_dir
from vitrine.sources import store
from vitrine.sources.tables import read_table, table_path
from vitrine.sources.topic import read_topic_batch

# Columns of each stored hourly table, in order.
HOURLY_TABLE_COLUMNS = {
    "hourly_product": ("event_date", "event_hour", "product_id", "views"),
    "hourly_store": ("event_date", "event_hour", "country", "store_id", "views"),
    "hourly_referrer": ("event_date", "event_hour", "referrer_url", "views"),
    "hourly_client": ("event_date", "event_hour", "browser", "os", "views"),
    "hourly_country": ("event_date", "event_hour", "country", "views"),
}


def _load_topic(spark: SparkSession, tables_dir: str, name: str, hourly: bool = True) -> str:
    """Replay every record of the topic dump, earliest to latest, into a new warehouse.

    A backfill touches every date, so it merges the whole fact table.
    """
    root = work_dir(spark, name)
    records = read_topic_batch(spark, path=table_path(tables_dir, "topic_records"))
    warehouse.load_records(records, domain_countries(spark, tables_dir), root, hourly)
    return root


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(store.table_path(root, name)).select(*HOURLY_TABLE_COLUMNS[name])


def hourly_product_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse and return the stored hourly product counts."""
    return _stored(spark, _load_topic(spark, tables_dir, "hourly-product"), "hourly_product")


def hourly_store_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse and return the stored hourly country and store counts."""
    return _stored(spark, _load_topic(spark, tables_dir, "hourly-store"), "hourly_store")


def hourly_referrer_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse and return the stored hourly referrer counts."""
    return _stored(spark, _load_topic(spark, tables_dir, "hourly-referrer"), "hourly_referrer")


def hourly_client_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse and return the stored hourly browser and OS counts."""
    return _stored(spark, _load_topic(spark, tables_dir, "hourly-client"), "hourly_client")


def hourly_country_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse and return the stored hourly country counts (Unknown kept)."""
    return _stored(spark, _load_topic(spark, tables_dir, "hourly-country"), "hourly_country")


def build_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star schema and list every stored dimension member."""
    root = _load_topic(spark, tables_dir, "star", hourly=False)
    parts = [
        spark.read.parquet(store.table_path(root, table)).select(
            F.lit(table).alias("dimension"), "name"
        )
        for table in warehouse.DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, parts)


def star_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star schema, then join the stored facts back to their dimensions."""
    root = _load_topic(spark, tables_dir, "star-roundtrip", hourly=False)
    return warehouse.denormalize(spark, root).select("id", "browser", "os", "country", "referrer")


def topic_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole topic dump into the warehouse and return the stored facts."""
    root = _load_topic(spark, tables_dir, "backfill", hourly=False)
    return warehouse.fact_rows(spark, root)


def warehouse_top_products_job(
    spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY
) -> DataFrame:
    """Store the star schema, then rank the day's products from the stored facts only."""
    root = _load_topic(spark, tables_dir, "warehouse-top", hourly=False)
    return warehouse.top_products_from_star(spark, root, day)


def load_by_date(events: DataFrame, root: str, name: str = "fact_by_date") -> None:
    """Write events into a folder partitioned by event_date, replacing only their dates."""
    store.replace_partitions(events, root, name, ["event_date"])


def fact_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load enriched events by date twice and count the stored rows per date."""
    root = work_dir(spark, "fact-by-date")
    events = store.materialize(enriched_columns(enriched_events(spark, tables_dir)))
    load_by_date(events, root)
    load_by_date(events, root)
    stored = spark.read.parquet(store.table_path(root, "fact_by_date"))
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("facts"))


def merged_events(topic_events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """One row per id of the topic's and the stored events.

    The topic's row wins over stored rows, and among stored rows sharing an
    id the latest load wins.
    """
    ranked = topic_events.withColumn("_source", F.lit(0))
    rows = ranked if stored is None else stored.withColumn("_source", F.lit(1)).unionByName(ranked)
    columns = [c for c in rows.columns if c != "_source"]
    best = rows.groupBy("id").agg(
        F.min_by(F.struct(*columns), F.struct("_source", -F.unix_micros("loaded_at"))).alias("_row")
    )
    return best.select("_row.*")


def merge_events(topic_events: DataFrame, root: str, name: str = "landed_events") -> None:
    """Upsert the topic's events into the stored event table by id.

    The whole table is merged, so an id is never stored twice whatever its date.
    `topic_events` should be a stored table, and not this one. Where its ids differ,
    only their ids are compared with the table's rows, and only the rows that stay
    are set aside while the table is written.
    """
    spark = topic_events.sparkSession
    with store.temporary_tables(spark):
        stored = store.read_stored(spark, root, name)
        named = topic_events.where(F.col("id").isNull()).isEmpty()
        if stored is None or not named or not store.has_unique_keys(topic_events, ["id"]):
            merged = store.materialize(merged_events(topic_events, stored))
        else:
            # The ids grow with the topic, so they are not broadcast.
            others = stored.join(topic_events.select("id").hint("merge"), "id", "left_anti").select(*stored.columns)
            staying = store.first_rows(others, ["id"], [-F.unix_micros("loaded_at")])
            merged = store.materialize(staying).unionByName(topic_events)
        store.overwrite(merged, root, name)


def _all_events(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Some fields of every event that is stored or in the topic, one row per id."""
    wanted = ("id", *fields)
    kept = kept_events(valid_records(topic_records(spark, tables_dir), wanted), wanted)
    topic = kept.select(*wanted, F.col("arrival").alias("loaded_at"))
    return merged_events(topic, read_table(spark, tables_dir, "landed_events").select(*wanted, "loaded_at"))


def visitor_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors of each first day came back on every later day, over all stored and new events."""
    return visitors.visitor_retention(_all_events(spark, tables_dir, "time_stamp", "device_id"))


def pseudonymised_events_job(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """All stored and new events without personal data.

    Runs with the same secret `key` name visitors alike. Without one, a random
    key is used that is forgotten afterwards.
    """
    fields = ("time_stamp", "device_id", "store_id", "collection", "product_id", "current_url", "referrer_url")
    return pseudonymised_events(_all_events(spark, tables_dir, *fields), key or secrets.token_bytes(32))


def unique_visitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different visitors per country on each day and in the week up to it, from stored hourly summaries."""
    root = work_dir(spark, "visitor-summaries")
    events = enriched_events(spark, tables_dir, fields=("id", "time_stamp", "current_url", "user_agent", "device_id"))
    store_visitor_summaries(events, root)
    return daily_unique_visitors(spark.read.parquet(store.table_path(root, SUMMARIES)))


def merge_landed_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the landed events, merge the topic's events into them twice, return the table."""
    root = work_dir(spark, "landed")
    landed = read_table(spark, tables_dir, "landed_events").select(*EVENT_FIELDS, "loaded_at")
    store.overwrite(landed, root, "landed_events")
    kept = kept_events(valid_records(topic_records(spark, tables_dir)), EVENT_FIELDS)
    topic = store.materialize(kept.withColumnRenamed("arrival", "loaded_at").select(*EVENT_FIELDS, "loaded_at"))
    merge_events(topic, root)
    merge_events(topic, root)
    return spark.read.parquet(store.table_path(root, "landed_events")).select(*EVENT_FIELDS, "loaded_at")


def _sync_family(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    root = work_dir(spark, f"sync-{table}")
    store.overwrite(read_table(spark, tables_dir, table).select("name"), root, table)
    agents = read_table(spark, tables_dir, "agent_strings")
    labelled = with_browser(agents) if table == "browser" else with_os(agents)
    names = labelled.select(F.col(table).alias("name"))
    warehouse.sync_dimension(names, root, table)
    warehouse.sync_dimension(names, root, table)
    return spark.read.parquet(store.table_path(root, table)).select("name")


def sync_browser_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the browser families of the user agents to the stored browser dimension."""
    return _sync_family(spark, tables_dir, "browser")


def sync_os_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the OS families of the user agents to the stored os dimension."""
    return _sync_family(spark, tables_dir, "os")


def _long(report: str, day: dt.date, df: DataFrame, label: F.Column) -> DataFrame:
    return reports.ranked_in_ranges(df.select(label.alias("label"), "views"), [], "label").select(
        F.lit(report).alias("report"),
        F.lit(day).alias("report_date"),
        F.col("rank").cast("int").alias("position"),
        "label",
        "views",
    )


def daily_reports(
    spark: SparkSession,
    root: str,
    day: dt.date | str = REPORT_DAY,
    country: str = REPORT_COUNTRY,
    product_id: str = REPORT_PRODUCT,
) -> dict[str, DataFrame]:
    """The six reports of a day, computed from the stored warehouse tables only."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    hourly_product = on_day(spark.read.parquet(store.table_path(root, "hourly_product")), day)
    hourly_referrer = on_day(spark.read.parquet(store.table_path(root, "hourly_referrer")), day)
    hourly_store = spark.read.parquet(store.table_path(root, "hourly_store"))
    hourly_client = on_day(spark.read.parquet(store.table_path(root, "hourly_client")), day)
    hourly_country = on_day(spark.read.parquet(store.table_path(root, "hourly_country")), day)

    def summed(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("views").cast("long").alias("views"))

    hours = spark.range(24).select(F.col("id").cast("int").alias("event_hour"))
    product_hours = hours.join(
        summed(hourly_product.where(F.col("product_id") == product_id), "event_hour"),
        "event_hour",
        "left",
    ).select("event_hour", F.coalesce("views", F.lit(0)).cast("long").alias("views"))
    return {
        "top_products": reports.top_n(summed(hourly_product, "product_id"), "product_id", 10),
        "top_countries": reports.top_n(
            summed(hourly_country.where(F.col("country") != UNKNOWN), "country"), "country", 10
        ),
        "top_referrers": reports.top_n(summed(hourly_referrer, "referrer_url"), "referrer_url", 5),
        "store_views": reports.by_views(
            summed(hourly_store.where(F.col("country") == country), "store_id"), "store_id"
        ),
        "product_hourly_views": product_hours,
        "client_hourly_views": summed(hourly_client, "event_hour", "browser", "os"),
    }


def refresh_daily_reports(spark: SparkSession, root: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """Compute the day's six reports from the warehouse and store each as a report table.

    Each report table is partitioned by report_date and the day's partition
    is replaced, so a refresh can run any number of times. Returns all six
    in one long form: report, report_date, position, label, views.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    labels = {
        "top_products": F.col("product_id"),
        "top_countries": F.col("country"),
        "top_referrers": F.col("referrer_url"),
        "store_views": F.col("store_id"),
        "product_hourly_views": F.format_string("%02d", "event_hour"),
        "client_hourly_views": F.format_string("%02d %s / %s", "event_hour", "browser", "os"),
    }
    parts = []
    for name, df in daily_reports(spark, root, day).items():
        stored = df.withColumn("report_date", F.lit(day))
        store.replace_partitions(stored, root, f"report_{name}", ["report_date"])
        back = spark.read.parquet(store.table_path(root, f"report_{name}"))
        parts.append(_long(name, day, on_day_partition(back, day), labels[name]))
    return reduce(DataFrame.unionByName, parts)


def on_day_partition(df: DataFrame, day: dt.date) -> DataFrame:
    return df.where(F.col("report_date") == F.lit(day)).drop("report_date")


def daily_report_refresh_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """Load the warehouse from the topic dump, then refresh the day's report tables."""
    root = _load_topic(spark, tables_dir, "daily-reports")
    return refresh_daily_reports(spark, root, day)
