"""The reporting warehouse: a star schema of page views stored as Parquet.

Tables under one root folder:

- fact_view: one row per event id, partitioned by event_date and the load
  that stored it, with one hashed key per dimension.
- browser, os, country, referrer: <name>_key = xxhash64(name) and a unique,
  non-NULL name. Hashed keys let facts be written without a lookup.
- fact_view_option: one row per (id, pos) product option.
- rejected_event: one row per rejected topic position, with its reason.
- hourly_product, hourly_store, hourly_referrer, hourly_client,
  hourly_country: view counts per report date and hour, recomputed for every
  date a load touches.

Dimensions are written before facts, an event id is stored once and every
load can be replayed without changing any table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import reports
from vitrine.operators.decode import judged_records, rejected_among, valid_among
from vitrine.operators.dedupe import kept_events
from vitrine.operators.dimensions import new_members
from vitrine.operators.enrich import ENRICHED_COLUMNS, enrich
from vitrine.operators.filters import on_day
from vitrine.operators.joins import lookup_join
from vitrine.operators.options import event_options
from vitrine.schema import UNKNOWN
from vitrine.sources import store
from vitrine.sources.id_index import remember_ids, unstored_rows

# Dimension tables and the enriched column each one names.
DIMENSIONS = {"browser": "browser", "os": "os", "country": "country", "referrer": "referrer_url"}

# Fact columns besides the dimension keys; personal data (ip, device_id,
# email_address) is never stored.
FACT_COLUMNS = (
    "id",
    "event_ts",
    "event_date",
    "event_hour",
    "collection",
    "product_id",
    "store_id",
    "current_url",
    "referrer_url",
)

# The kept record's arrival, so a later delivery never replaces an earlier one.
FACT_ORDER = ("arrival", "partition", "offset")

# Partitions of facts and options, and the `load` of rows merged by a backfill.
FACT_PARTITIONS = ("event_date", "load")
MERGED = "merged"

# Payload fields a warehouse load reads.
LOAD_FIELDS = (
    "id",
    "time_stamp",
    "user_agent",
    "store_id",
    "current_url",
    "referrer_url",
    "collection",
    "product_id",
    "option",
)

# Dimensions whose names a fact does not hold itself.
NAMED_BY_KEY = ("browser", "os", "country")

# Largest dimension, in rows, that is broadcast when facts are joined back.
DIMENSION_BROADCAST_ROWS = 1_000_000


def dimension_name(column: str) -> F.Column:
    """A dimension member's name: the value, or 'Unknown' when NULL or empty."""
    return F.when(F.col(column).isNull() | (F.col(column) == ""), F.lit(UNKNOWN)).otherwise(
        F.col(column)
    )


def dimension_key(name: F.Column) -> F.Column:
    return F.xxhash64(name)


def star_dimensions(events: DataFrame) -> dict[str, DataFrame]:
    """The distinct member names of each dimension seen in enriched events."""
    return {
        table: events.select(dimension_name(column).alias("name")).distinct()
        for table, column in DIMENSIONS.items()
    }


def star_facts(events: DataFrame) -> DataFrame:
    """Fact rows: the event columns, one hashed key per dimension and the arrival order."""
    keys = [
        dimension_key(dimension_name(column)).alias(f"{table}_key")
        for table, column in DIMENSIONS.items()
    ]
    return events.select(*FACT_COLUMNS, *keys, *FACT_ORDER)


def build_star(events: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split enriched events into the fact table and its four dimensions."""
    return star_facts(events), star_dimensions(events)


def sync_dimension(names: DataFrame, root: str, table: str, key: str | None = None) -> None:
    """Append the names the stored dimension does not hold yet; never update or delete.

    A second run with the same names appends nothing. One writer per
    dimension is assumed.
    """
    spark = names.sparkSession
    stored = store.read_stored(spark, root, table)
    fresh = names.select("name").distinct() if stored is None else new_members(names, stored)
    fresh = fresh.where(F.col("name").isNotNull())
    if key is not None:
        fresh = fresh.withColumn(key, dimension_key(F.col("name")))
    fresh = store.materialize(fresh)
    if stored is None or not fresh.isEmpty():
        store.append(fresh, root, table)


def load_dimensions(events: DataFrame, root: str) -> None:
    for table, names in star_dimensions(events).items():
        sync_dimension(names, root, table, key=f"{table}_key")


def _store_by_id(rows: DataFrame, root: str, table: str, keys: list[str], load: str | None) -> None:
    if load is None:
        merged = rows.withColumn("load", F.lit(MERGED))
        store.upsert(merged, root, table, keys, FACT_ORDER, FACT_PARTITIONS, scoped=False)
    else:
        named = rows.withColumn("load", F.lit(load))
        store.replace_partitions(named, root, table, FACT_PARTITIONS, cluster=True)


def load_facts(events: DataFrame, root: str, load: str | None = None) -> None:
    """Store facts: appended under the name of their load, or merged by id without one.

    A named load adds files and replaces only what it wrote itself before;
    its events must be new (`unstored_rows`). A merge rewrites the table,
    and the earliest delivery of an id wins.
    """
    ids = events.select("id")
    stored = store.read_stored(events.sparkSession, root, "fact_view") if load is None else None
    remember_ids(ids if stored is None else ids.union(stored.select("id")), root, "fact_view", load or MERGED)
    _store_by_id(star_facts(events), root, "fact_view", ["id"], load)


def load_options(events: DataFrame, root: str, load: str | None = None) -> None:
    """Store the events' options, one row per (id, pos), the way their facts are stored."""
    options = event_options(events, "id", "event_date", *FACT_ORDER)
    _store_by_id(options, root, "fact_view_option", ["id", "pos"], load)


def load_rejects(rejected: DataFrame, root: str) -> None:
    """Upsert rejected positions by topic position; a replay stores nothing twice.

    The table is partitioned by the UTC date of arrival, which never changes
    for a position, so a micro-batch rewrites only the days it received.
    """
    arrival_date = F.date_from_unix_date(F.floor(F.unix_seconds("arrival") / 86400).cast("int"))
    rows = rejected.select(
        "topic", "partition", "offset", "reason", "arrival", arrival_date.alias("arrival_date")
    )
    store.upsert(
        rows, root, "rejected_event", ["topic", "partition", "offset"], ["reason"], ["arrival_date"]
    )


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(store.table_path(root, "fact_view"))


def denormalize(spark: SparkSession, root: str, tables: Sequence[str] = tuple(DIMENSIONS)) -> DataFrame:
    """Stored facts joined to the named dimensions, all four by default; one row per fact.

    Small dimensions are broadcast after a row-count check; a dimension
    that outgrows the limit (referrer URLs can) falls back to a shuffle join.
    """
    rows = stored_facts(spark, root)
    for table in tables:
        dim = spark.read.parquet(store.table_path(root, table)).select(
            F.col(f"{table}_key"), F.col("name").alias(table)
        )
        rows = lookup_join(rows, dim, f"{table}_key", "left", DIMENSION_BROADCAST_ROWS)
    return rows


def refresh_hourly(spark: SparkSession, root: str, touched: DataFrame) -> None:
    """Recount the hourly tables for every date in `touched` from the stored star.

    Counts are recomputed from all stored facts of a date and replace that
    date's partition, so a rerun replaces and never adds to counts. The facts
    of those dates are joined to their dimensions once and written out, and
    the four tables are counted from that copy.
    """
    facts = store.restrict_to_partitions(denormalize(spark, root, NAMED_BY_KEY), touched, ["event_date"])
    scoped = store.materialize(
        facts.select(
            "event_date", "event_hour", "product_id", "store_id", "referrer_url",
            "browser", "os", "country",
        )
    )
    tables = {
        "hourly_product": reports.hourly_views(
            scoped.where(F.col("product_id").isNotNull() & (F.col("product_id") != "")), "product_id"
        ),
        "hourly_store": reports.hourly_views(
            scoped.where(F.col("store_id").isNotNull() & (F.col("store_id") != "")),
            "country",
            "store_id",
        ),
        "hourly_referrer": reports.hourly_views(
            scoped.where(F.col("referrer_url").isNotNull() & (F.col("referrer_url") != "")),
            "referrer_url",
        ),
        "hourly_client": reports.hourly_views(scoped, "browser", "os"),
        "hourly_country": reports.hourly_views(scoped, "country"),
    }
    for name, counts in tables.items():
        store.replace_partitions(counts, root, name, ["event_date"], cluster=True)


def load_events(events: DataFrame, root: str, hourly: bool = True, load: str | None = None) -> None:
    """Load enriched events: dimensions first, then facts, options and hourly counts."""
    spark = events.sparkSession
    events = store.materialize(events)
    if load is not None:
        events = store.materialize(unstored_rows(events, root, "fact_view", load))
        if events.isEmpty():
            return
    load_dimensions(events, root)
    load_facts(events, root, load)
    load_options(events, root, load)
    if hourly:
        refresh_hourly(spark, root, events)


def load_records(
    records: DataFrame, countries: DataFrame, root: str, hourly: bool = True, load: str | None = None
) -> None:
    """Validate, deduplicate, enrich and load topic records; rejects go to their table.

    A micro-batch gives the name of its `load`, appends the events that are not
    stored yet and changes nothing when it is replayed. A backfill gives none
    and merges the whole fact table. Payloads are parsed once for all tables.
    """
    with store.temporary_tables(records.sparkSession):
        judged = store.materialize(judged_records(records, LOAD_FIELDS))
        load_rejects(rejected_among(judged), root)
        kept = kept_events(valid_among(judged), LOAD_FIELDS)
        load_events(enrich(kept, countries), root, hourly, load)


def fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts with their dimension names, in the enriched-event columns."""
    return denormalize(spark, root, NAMED_BY_KEY).select(*ENRICHED_COLUMNS)


def top_products_from_star(spark: SparkSession, root: str, day) -> DataFrame:
    """The day's top products read from the stored facts alone.

    The day filter prunes the scan to one event_date partition.
    """
    return reports.top_products(on_day(stored_facts(spark, root), day), day)
