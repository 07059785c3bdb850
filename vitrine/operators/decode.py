"""Decode topic records into events and split off those that cannot be counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collections.abc import Sequence

from vitrine.functions.payload import VALIDATION_FIELDS, parse_event, payload_text, reject_reason
from vitrine.schema import EVENT_FIELDS, POSITION


def with_payload(records: DataFrame) -> DataFrame:
    """Add 'payload', the value read as UTF-8 text."""
    return records.withColumn("payload", payload_text(F.col("value")))


def with_event(records: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Add 'payload' and the parsed 'event' struct of `fields`; one row out per row in.

    The parse sits in a one-element explode. A later filter on the event's
    fields (validation) then stays above it, so each payload is parsed once;
    otherwise Catalyst copies the parse into the filter once per field read.
    The explode also hides which fields are read later, so callers name them.
    """
    return with_payload(records).select(
        "*", F.explode(F.array(parse_event(F.col("payload"), fields))).alias("event")
    )


def flatten_event(df: DataFrame, *keep: str) -> DataFrame:
    """Select the kept columns followed by the parsed event fields, in schema order."""
    return df.select(*keep, "event.*")


def decode_events(records: DataFrame, *keep: str) -> DataFrame:
    """Every record decoded into the sixteen typed fields, none dropped or added.

    Bad payloads give NULL fields instead of failing, so one broken message
    never stops a batch or a stream.
    """
    return flatten_event(with_event(records), *keep)


def payload_frame(records: DataFrame) -> DataFrame:
    """Each record's undecoded payload text next to its position."""
    return records.select("partition", "offset", payload_text(F.col("value")).alias("payload"))


def with_reason(records: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Decode `fields` and add 'reason', NULL for records that count as events."""
    decoded = with_event(records, fields)
    return decoded.withColumn("reason", reject_reason(F.col("event"), F.col("payload")))


def judged_records(records: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Every record's position, arrival time, 'event' (of `fields`) and 'reason', without its payload.

    Stored, it gives valid and rejected records without parsing payloads again.
    """
    return with_reason(records, fields).select(*POSITION, "timestamp", "event", "reason")


def valid_among(judged: DataFrame) -> DataFrame:
    """The judged records that count as events."""
    return judged.where(F.col("reason").isNull()).drop("reason")


def rejected_positions(records: DataFrame) -> DataFrame:
    """Rejected topic positions with their reason and broker arrival time, each once."""
    return rejected_among(with_reason(records, VALIDATION_FIELDS))


def rejected_among(judged: DataFrame) -> DataFrame:
    """The positions of the judged records that do not count as events, each once."""
    return (
        judged.where(F.col("reason").isNotNull())
        .select(*POSITION, "reason", F.col("timestamp").alias("arrival"))
        .distinct()
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that cannot be counted, one row per topic position, with the reason."""
    return rejected_positions(records).select("partition", "offset", "reason")


def valid_records(records: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Records that pass validation, still carrying 'event' (of `fields`) and their
    topic columns.

    Exact copies of a record (same position) are kept; callers that need one
    row per position use distinct_positions.
    """
    return (
        with_reason(records, fields).where(F.col("reason").isNull()).drop("reason", "payload")
    )


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per topic position.

    Rows at one position are copies, so grouping on every raw column is exact
    and lets Spark hash-aggregate with a map-side combine.
    """
    return records.distinct()
