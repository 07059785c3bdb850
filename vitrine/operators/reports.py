"""The storefront reports: grouped view counts, rankings and hourly spreads.

Every report is a row count over enriched events, where each event is one
view unless a view filter narrowed them first. Counting is a hash aggregate
with a map-side combine, so hot products or stores are pre-summed in every
task before the shuffle. Rankings keep views descending, then the key
ascending as text, and never return more than the asked number of rows.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.url import url_host
from vitrine.operators.filters import as_date, for_product, in_country, on_day, present
from vitrine.schema import UNKNOWN
from vitrine.sources.store import materialize


def count_views(events: DataFrame, *keys: str) -> DataFrame:
    """Number of events per combination of keys, as 'views' (bigint)."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("views"))


def by_views(counts: DataFrame, key: str) -> DataFrame:
    """All groups, views descending, then key ascending."""
    return counts.orderBy(F.desc("views"), F.asc(key))


def top_n(counts: DataFrame, key: str, n: int) -> DataFrame:
    """The n groups with the most views; Spark plans this as a top-k, not a full sort."""
    return by_views(counts, key).limit(n)


def ranked(counts: DataFrame, partition: Sequence[str], key: str, n: int | None = None) -> DataFrame:
    """Add 'rank' (1 = most views, ties by key ascending) within each partition.

    With n, only ranks up to n are kept; Spark then trims every task's rows to
    the top n of each partition before the shuffle, so one partition's groups
    never gather in a single task.
    """
    order = Window.partitionBy(*partition).orderBy(F.desc("views"), F.asc(key))
    out = counts.withColumn("rank", F.row_number().over(order))
    if n is not None:
        out = out.where(F.col("rank") <= n)
    return out


def ranked_in_ranges(counts: DataFrame, partition: Sequence[str], key: str) -> DataFrame:
    """Like `ranked` without n, for partitions too large for one task.

    The groups are sorted into ranges over all tasks and stored; each range is
    ranked on its own and shifted by the number of groups in the ranges before.
    """
    order = [F.desc("views"), F.asc(key)]
    ranges = counts.repartitionByRange(*[F.asc(c) for c in partition], *order)
    ranges = materialize(ranges.withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*partition, "_range").agg(F.count(F.lit(1)).alias("_size"))
    shifts = sizes.withColumn("_shift", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    within = Window.partitionBy(*partition, "_range").orderBy(*order)
    placed = ranges.join(shifts, [*partition, "_range"])
    return placed.withColumn("rank", F.row_number().over(within) + F.col("_shift")).drop("_range", "_shift")


def ranked_key_filter(key: str) -> F.Column:
    """Which values of a ranking key are reportable."""
    if key == "country":
        return F.col(key).isNotNull() & (F.col(key) != UNKNOWN)
    return present(key)


def top_products(events: DataFrame, day: dt.date | str | None = None, n: int = 10) -> DataFrame:
    """The n product ids with the most views in the report day."""
    counted = count_views(on_day(events, day).where(present("product_id")), "product_id")
    return top_n(counted, "product_id", n)


def top_countries(events: DataFrame, day: dt.date | str | None = None, n: int = 10) -> DataFrame:
    """The n countries with the most views in the report day; Unknown is left out."""
    counted = count_views(on_day(events, day).where(ranked_key_filter("country")), "country")
    return top_n(counted, "country", n)


def top_referrers(events: DataFrame, day: dt.date | str | None = None, n: int = 5) -> DataFrame:
    """The n referrer URLs, as exact text, with the most views in the report day."""
    counted = count_views(on_day(events, day).where(present("referrer_url")), "referrer_url")
    return top_n(counted, "referrer_url", n)


def store_views(events: DataFrame, country: str, day: dt.date | str | None = None) -> DataFrame:
    """Every store of one country with its views, most viewed first; all days by default."""
    scoped = in_country(events, country)
    if day is not None:
        scoped = on_day(scoped, day)
    return by_views(count_views(scoped.where(present("store_id")), "store_id"), "store_id")


def product_hourly_views(
    events: DataFrame, product_id: str, day: dt.date | str | None = None
) -> DataFrame:
    """Views of one product in each of the 24 hours of the report day, zeros included."""
    counted = count_views(for_product(on_day(events, day), product_id), "event_hour")
    hours = events.sparkSession.range(24).select(F.col("id").cast("int").alias("event_hour"))
    return (
        hours.join(counted, "event_hour", "left")
        .select("event_hour", F.coalesce("views", F.lit(0)).cast("long").alias("views"))
        .orderBy("event_hour")
    )


def hourly_views(events: DataFrame, *keys: str, day: dt.date | str | None = None) -> DataFrame:
    """Views per report date, hour and keys; only combinations that occur."""
    scoped = events if day is None else on_day(events, day)
    return count_views(scoped, "event_date", "event_hour", *keys)


def client_hourly_views(
    events: DataFrame, by: Sequence[str] = ("browser", "os"), day: dt.date | str | None = None
) -> DataFrame:
    """Hourly views for each browser and OS pair, or for either alone; all days by default."""
    return hourly_views(events, *by, day=day)


def daily_top(events: DataFrame, key: str, n: int) -> DataFrame:
    """For every report day, its top-n ranking of `key` (the daily report backfilled)."""
    counted = count_views(events.where(ranked_key_filter(key)), "event_date", key)
    return ranked(counted, ["event_date"], key, n).select(
        "event_date", F.col("rank").cast("int").alias("rank"), key, "views"
    )


def daily_top_referrer_hosts(events: DataFrame, n: int = 5) -> DataFrame:
    """For every report day, the n referrer hosts with the most views.

    Referrer URLs carry query strings and click ids, so the same source
    appears under many URLs; grouping by the lower-cased host ranks sources.
    Referrers without a recognisable host are left out.
    """
    hosted = events.withColumn("referrer_host", url_host(F.col("referrer_url")))
    return daily_top(hosted, "referrer_host", n)


def store_views_all_countries(events: DataFrame) -> DataFrame:
    """Each country's stores ranked by views, for every known country at once."""
    counted = count_views(
        events.where(ranked_key_filter("country") & present("store_id")), "country", "store_id"
    )
    return ranked_in_ranges(counted, ["country"], "store_id").select(
        "country", "store_id", F.col("rank").cast("int").alias("rank"), "views"
    )


def daily_collection_views(events: DataFrame) -> DataFrame:
    """Views per report day and event type; a missing type is its own group."""
    return count_views(events, "event_date", "collection")


# User agents of crawlers, link previewers and uptime checks; "cubot" is a phone.
CRAWLERS = "(?i)(?<!cu)bot|crawl|spider|preview|externalhit|uptime|monitor"


def crawler_views(events: DataFrame) -> DataFrame:
    """Views per report day, and how many of them no person saw."""
    crawled = F.coalesce(F.col("user_agent").rlike(CRAWLERS), F.lit(False)).cast("bigint")
    return events.groupBy("event_date").agg(F.count("*").alias("views"), F.sum(crawled).alias("crawler_views"))


def trending_products(events: DataFrame, day: dt.date | str | None = None, n: int = 10) -> DataFrame:
    """The n products whose views on a day rose most above their average of the seven days before."""
    day = as_date(day)
    week = events.where(F.col("event_date").between(day - dt.timedelta(days=7), day) & present("product_id"))
    today = (F.col("event_date") == F.lit(day)).cast("bigint")
    counts = week.groupBy("product_id").agg(F.sum(today).alias("views"), F.sum(1 - today).alias("earlier_views"))
    risen = counts.withColumn("rise", 7 * F.col("views") - F.col("earlier_views")).where(F.col("rise") > 0)
    top = risen.orderBy(F.desc("rise"), "product_id").limit(n)
    order = Window.orderBy(F.desc("rise"), "product_id")
    return top.select(F.row_number().over(order).alias("rank"), "product_id", "views", "earlier_views")
