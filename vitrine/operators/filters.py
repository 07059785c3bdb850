"""Row filters applied before the reports count anything."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timefns import DEFAULT_UTC_OFFSET


def views(events: DataFrame, collections: Sequence[str] | None = None) -> DataFrame:
    """Events that count as views: all of them, or those of the listed event types.

    With a list, the collection must equal one of the names exactly, and
    events without a collection are dropped.
    """
    if collections is None:
        return events
    return events.where(F.col("collection").isin(list(collections)))


def as_date(day: dt.date | str | None) -> dt.date:
    """A report day from a date or ISO text; None means today where report days are counted."""
    if day is None:
        zone = dt.datetime.fromisoformat(f"2000-01-01T00:00{DEFAULT_UTC_OFFSET}").tzinfo
        return dt.datetime.now(zone).date()
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    return day


def on_day(events: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Events of one report day."""
    return events.where(F.col("event_date") == F.lit(as_date(day)))


def in_country(events: DataFrame, country: str) -> DataFrame:
    """Events of one country, as derived from the storefront domain."""
    return events.where(F.col("country") == F.lit(country))


def for_product(events: DataFrame, product_id: str) -> DataFrame:
    """Events of one product id, compared as exact text."""
    return events.where(F.col("product_id") == F.lit(product_id))


def present(column: str) -> F.Column:
    """Condition: the text column is neither NULL nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")
