"""Hours in which a country's views were far from usual: outages, broken tracking, floods of traffic."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.timefns import DEFAULT_UTC_OFFSET, offset_seconds
from vitrine.sources.store import materialize

# An hour is compared with the same hour of so many days before; an odd number has a middle value.
DAYS_BEFORE = 7

# Differences beyond so many times the usual spread are reported.
LIMIT = 3

# Events stamped later than this after their own arrival have a wrong clock and are not counted.
FUTURE_TOLERANCE = dt.timedelta(minutes=5)


def traffic_alarms(events: DataFrame, limit: float = LIMIT, utc_offset: str = DEFAULT_UTC_OFFSET) -> DataFrame:
    """One row per country and hour whose views differ from the days before by over `limit` times their spread.

    The median of the days before is expected. The spread is the median distance
    from it, but at least its square root, which chance alone explains, and 1.
    Hours without any event count as zero views. An hour is judged once events
    after it have come and if all days before it have events. Only hourly
    counts are compared, so the work after counting doesn't grow with traffic.
    """
    counted = events.where(F.col("event_ts") <= F.col("arrival") + F.lit(FUTURE_TOLERANCE))
    # Kept with the counts, so that the events are read once.
    counts = counted.groupBy("country", "event_date", "event_hour").agg(F.count("*").alias("views"), F.max("event_ts").alias("latest"))
    counts = materialize(counts)
    first, last, latest = counts.agg(F.min("event_date"), F.max("event_date"), F.max(F.unix_seconds("latest"))).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("event_date")
    hours = counts.select("country").distinct().select("country", days).select(
        "country", "event_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("event_hour")
    )
    active = counts.select("event_date", F.lit(1).alias("active")).distinct()
    every_hour = hours.join(counts.drop("latest"), ["country", "event_date", "event_hour"], "left").join(active, "event_date", "left")
    before = Window.partitionBy("country", "event_hour").orderBy("event_date").rowsBetween(-DAYS_BEFORE, -1)
    views = F.coalesce("views", F.lit(0))
    compared = every_hour.select(
        "country", "event_date", "event_hour", views.alias("views"),
        F.sort_array(F.collect_list(views).over(before)).alias("earlier"), F.count("active").over(before).alias("days"),
    ).where(F.col("days") == DAYS_BEFORE)
    middle = F.lit(DAYS_BEFORE // 2)
    expected = compared.withColumn("expected", F.get("earlier", middle))
    distances = F.sort_array(F.transform("earlier", lambda one: F.abs(one - F.col("expected"))))
    spread = F.greatest(F.lit(1.0), F.sqrt("expected"), F.get(distances, middle).cast("double"))
    ends = F.unix_date("event_date").cast("bigint") * 86400 + (F.col("event_hour") + 1) * 3600 - offset_seconds(utc_offset)
    judged = expected.withColumn("spread", spread).where(ends <= F.lit(latest))
    unusual = F.abs(F.col("views") - F.col("expected")) > limit * F.col("spread")
    return judged.where(unusual).select("country", "event_date", "event_hour", "views", "expected", "spread")
