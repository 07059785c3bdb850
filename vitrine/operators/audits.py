"""Feed-health measures: late arrivals, redeliveries and rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.agents import browser_family
from vitrine.schema import EVENT_FIELDS, OTHER

# An event arriving more than this many seconds after its stamp may miss live counts.
LATE_AFTER_SECONDS = 7200


def late_event_audit(events: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per report day: events, how many arrived late, and the largest delay in seconds.

    The delay is the kept record's arrival minus event_ts, rounded down to
    whole seconds; it is negative for events stamped in the future.
    """
    delay = F.floor(
        (F.unix_micros("arrival") - F.unix_micros("event_ts")) / F.lit(1_000_000)
    ).cast("long")
    return (
        events.withColumn("delay", delay)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("delay") > late_after, 1)).alias("late"),
            F.max("delay").alias("max_delay"),
        )
    )


def redelivery_audit(events_with_deliveries: DataFrame) -> DataFrame:
    """Per report day: events, those delivered more than once, and the extra deliveries."""
    return events_with_deliveries.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count(F.when(F.col("deliveries") > 1, 1)).alias("redelivered"),
        F.sum(F.col("deliveries") - 1).cast("long").alias("extra"),
    )


def rejected_by_reason(rejected: DataFrame) -> DataFrame:
    """Number of rejected record positions per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def unlabelled_agent_patterns(events: DataFrame) -> DataFrame:
    """User agents without a browser family, grouped into patterns with their views and variants.

    Versions and model names, the parts with a digit, become '*', so that one
    rule for a pattern would label all its agents.
    """
    unlabelled = (browser_family(F.col("user_agent")) == OTHER) & F.col("user_agent").rlike("[^ \\t\\r\\n]")
    agents = events.where(unlabelled).groupBy("user_agent").agg(F.count("*").alias("views"))
    changing = F.regexp_replace("user_agent", "[^ \\t\\r\\n/();,0-9]*+[0-9][^ \\t\\r\\n/();,]*+", "*")
    pattern = F.btrim(F.regexp_replace(changing, "[ \\t\\r\\n]+", " "))
    return agents.groupBy(pattern.alias("pattern")).agg(F.sum("views").alias("views"), F.count("*").alias("agents"))


def _content(events: DataFrame) -> F.Column:
    """All event fields as one comparable value; the order of an option's keys is ignored."""
    option = F.transform("option", lambda entry: F.array_sort(F.map_entries(entry)))
    return F.struct(*[option.alias(f) if f == "option" else events[f] for f in EVENT_FIELDS])


def landed_events_audit(events: DataFrame, landed: DataFrame) -> DataFrame:
    """Per report day: events, those the stored table lacks, and those it only holds with other content."""
    stored = landed.select("id", _content(landed).alias("stored"))
    compared = events.select("id", "event_date", _content(events).alias("content")).join(stored, "id", "left")
    per_event = compared.groupBy("id", "event_date").agg(
        F.count("stored").alias("copies"),
        F.count(F.when(F.col("content") == F.col("stored"), 1)).alias("equal_copies"),
    )
    return per_event.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("copies") == 0, 1)).alias("missing"),
        F.count(F.when((F.col("copies") > 0) & (F.col("equal_copies") == 0), 1)).alias("changed"),
    )
