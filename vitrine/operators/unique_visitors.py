"""Numbers of different visitors over any range of days, from small stored summaries.

A summary is a distinct-count sketch of the visitors of one hour and country. It
holds no device ids. Summaries can be merged in any combination, and a visitor
of several hours, days or countries still counts once.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.filters import as_date, present
from vitrine.sources import store

SUMMARIES = "visitor_summaries"

# Base-2 logarithm of a sketch's counters: a standard error of 0.8 percent, and at most 16 KB each.
SKETCH_BITS = 14

ALL_COUNTRIES = "All"


def visitor_summaries(events: DataFrame) -> DataFrame:
    """One sketch of the visitors for each hour and country with any."""
    return events.where(present("device_id")).groupBy("event_date", "event_hour", "country").agg(
        F.hll_sketch_agg("device_id", SKETCH_BITS).alias("visitors")
    )


def store_visitor_summaries(events: DataFrame, root: str) -> None:
    """Store the summaries of whole days of events; those days' earlier summaries are replaced."""
    store.replace_partitions(visitor_summaries(events), root, SUMMARIES, ["event_date"], cluster=True)


def _with_total(summaries: DataFrame) -> DataFrame:
    both = F.explode(F.array("country", F.lit(ALL_COUNTRIES)))
    return summaries.select("event_date", both.alias("country"), "visitors")


def unique_visitors(summaries: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Different visitors of each country, and of all, from the `first` to the `last` day."""
    days = summaries.where(F.col("event_date").between(as_date(first), as_date(last)))
    merged = F.hll_union_agg("visitors")
    return _with_total(days).groupBy("country").agg(F.hll_sketch_estimate(merged).alias("visitors"))


def daily_unique_visitors(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Different visitors of each day, and of the `days` days that end with it, by country.

    Hours are merged into days first, and only these are merged into weeks.
    """
    merged = F.hll_union_agg("visitors").alias("visitors")
    daily = _with_total(summaries).groupBy("event_date", "country").agg(merged)
    reach = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    counted = daily.select("event_date", "country", "visitors", reach.alias("later"))
    own_day = F.max(F.when(F.col("later") == 0, F.hll_sketch_estimate("visitors")))
    return (
        counted.groupBy(F.date_add("event_date", F.col("later")).alias("event_date"), "country")
        .agg(own_day.alias("day_visitors"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("week_visitors"))
        .where(F.col("day_visitors").isNotNull())
    )
