"""Enrich events with time, browser, operating system and country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.agents import BROWSER_RULES, OS_RULES, browser_family, os_family
from vitrine.functions.timefns import (
    DEFAULT_UTC_OFFSET,
    event_ts,
    parse_local_time,
    report_date,
    report_hour,
)
from vitrine.functions.url import host_tld, url_host
from vitrine.operators.joins import lookup_join
from vitrine.schema import UNKNOWN

# Columns of an enriched event, in output order.
ENRICHED_COLUMNS = (
    "id",
    "event_ts",
    "event_date",
    "event_hour",
    "collection",
    "product_id",
    "store_id",
    "current_url",
    "referrer_url",
    "browser",
    "os",
    "country",
)


def with_time(events: DataFrame, utc_offset: str = DEFAULT_UTC_OFFSET) -> DataFrame:
    """Add event_ts (UTC instant), event_date and event_hour at the report offset."""
    stamp = F.col("time_stamp")
    return events.withColumns(
        {
            "event_ts": event_ts(stamp),
            "event_date": report_date(stamp, utc_offset),
            "event_hour": report_hour(stamp, utc_offset),
        }
    )


def with_local_ts(events: DataFrame) -> DataFrame:
    """Add local_ts, the logged wall clock typed as TIMESTAMP_NTZ."""
    return events.withColumn("local_ts", parse_local_time(F.col("local_time")))


def with_browser(
    df: DataFrame, column: str = "user_agent", rules: Sequence[tuple[str, str]] = BROWSER_RULES
) -> DataFrame:
    """Add 'browser', the family of the user agent in `column`."""
    return df.withColumn("browser", browser_family(F.col(column), rules))


def with_os(
    df: DataFrame, column: str = "user_agent", rules: Sequence[tuple[str, str]] = OS_RULES
) -> DataFrame:
    """Add 'os', the operating-system family of the user agent in `column`."""
    return df.withColumn("os", os_family(F.col(column), rules))


def with_host(events: DataFrame, column: str = "current_url") -> DataFrame:
    """Add 'host' and 'tld' of the URL in `column`."""
    host = url_host(F.col(column))
    return events.withColumn("host", host).withColumn("tld", host_tld(F.col("host")))


def country_lookup(domain_countries: DataFrame) -> DataFrame:
    """The lookup keyed by lower-cased label, one row per label.

    Repeated labels, also those differing only in case, collapse to one row;
    a label mapped to a country wins over a generic (NULL) mapping.
    """
    return domain_countries.groupBy(F.lower("tld").alias("_tld")).agg(
        F.max("country").alias("_country")
    )


def with_country(events: DataFrame, domain_countries: DataFrame) -> DataFrame:
    """Add 'country' from the storefront domain's last label; 'Unknown' when not found."""
    hosted = events if "tld" in events.columns else with_host(events)
    joined = lookup_join(
        hosted.withColumn("_tld", F.lower("tld")), country_lookup(domain_countries), "_tld"
    )
    return joined.withColumn("country", F.coalesce("_country", F.lit(UNKNOWN))).drop(
        "_tld", "_country"
    )


def enrich(
    events: DataFrame, domain_countries: DataFrame, utc_offset: str = DEFAULT_UTC_OFFSET
) -> DataFrame:
    """Time, browser, OS and country for decoded events; the input columns stay."""
    return with_country(with_os(with_browser(with_time(events, utc_offset))), domain_countries)
