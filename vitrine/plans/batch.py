"""Batch jobs over a folder of tables: decoding, enrichment and the reports.

Each job takes a session and the folder holding the named Parquet tables and
returns a DataFrame; nothing is collected. Report parameters have defaults
so a job can run unattended, and every one can be overridden.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.timefns import DEFAULT_UTC_OFFSET
from vitrine.operators import alarms, audits, reports, visitors
from vitrine.operators.decode import (
    decode_events,
    distinct_positions,
    flatten_event,
    payload_frame,
    rejected_records,
    valid_records,
)
from vitrine.operators.dedupe import deliveries, kept_events
from vitrine.operators.dimensions import agent_family_pairs, new_members
from vitrine.operators.enrich import (
    with_browser,
    with_country,
    with_host,
    with_local_ts,
    with_os,
    with_time,
)
from vitrine.operators.filters import for_product, in_country, on_day, views
from vitrine.operators.options import event_options
from vitrine.operators.visit_patterns import visit_patterns
from vitrine.plans.events import (
    domain_countries,
    enriched_columns,
    enriched_events,
    topic_records,
)
from vitrine.sources.store import materialize
from vitrine.sources.tables import read_table

# Report parameters used when a job is run with only a session and a folder.
REPORT_DAY = dt.date(2024, 7, 8)
REPORT_COUNTRY = "DE"
REPORT_PRODUCT = "117342"
VIEW_COLLECTIONS = ("view_product_detail", "select_product_option")


def _kept(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    wanted = ("id", *fields)
    return kept_events(valid_records(topic_records(spark, tables_dir), wanted), wanted)


def _timed(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Events with their time and only the payload fields a report reads."""
    return with_time(_kept(spark, tables_dir, "time_stamp", *fields))


def _placed(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Events with time and country and only the payload fields a report reads."""
    events = _timed(spark, tables_dir, "current_url", *fields)
    return with_country(events, domain_countries(spark, tables_dir))


# --- decoding and validation -------------------------------------------------


def decode_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded into the sixteen event fields, with its position."""
    return decode_events(topic_records(spark, tables_dir), "partition", "offset")


def payload_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record's undecoded payload text with its position."""
    return payload_frame(topic_records(spark, tables_dir))


def rejected_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record positions that cannot be counted as events, with the reason."""
    return rejected_records(topic_records(spark, tables_dir))


def valid_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records decoded, one row per topic position."""
    valid = valid_records(distinct_positions(topic_records(spark, tables_dir)))
    return flatten_event(valid, "partition", "offset")


def dedupe_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the earliest delivery kept and the number of deliveries."""
    return deliveries(valid_records(topic_records(spark, tables_dir), ("id",)))


def rejected_by_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected record positions counted per reason."""
    return audits.rejected_by_reason(rejected_records(topic_records(spark, tables_dir)))


# --- per-event enrichment ----------------------------------------------------


def event_time_job(spark: SparkSession, tables_dir: str, utc_offset: str = DEFAULT_UTC_OFFSET) -> DataFrame:
    """Each event's instant, report day and hour, and logged wall clock."""
    kept = _kept(spark, tables_dir, "time_stamp", "local_time")
    return with_local_ts(with_time(kept, utc_offset)).select(
        "id", "event_ts", "event_date", "event_hour", "local_ts"
    )


def event_options_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's product options, one row per option."""
    return event_options(_kept(spark, tables_dir, "option"))


def url_host_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's storefront host and its last label."""
    return with_host(_kept(spark, tables_dir, "current_url")).select("id", "host", "tld")


def country_from_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's country, from the storefront domain."""
    kept = _kept(spark, tables_dir, "current_url")
    return with_country(kept, domain_countries(spark, tables_dir)).select("id", "country")


def browser_family_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user agent with its browser family."""
    return with_browser(read_table(spark, tables_dir, "agent_strings")).select("user_agent", "browser")


def os_family_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user agent with its operating-system family."""
    return with_os(read_table(spark, tables_dir, "agent_strings")).select("user_agent", "os")


def agent_family_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct user agent with browser, OS and row count."""
    return agent_family_pairs(read_table(spark, tables_dir, "agent_strings"))


def enrich_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events, one per id, with time, browser, OS and country."""
    return enriched_columns(enriched_events(spark, tables_dir))


# --- filters -----------------------------------------------------------------


def view_filter_job(
    spark: SparkSession, tables_dir: str, collections: Sequence[str] | None = VIEW_COLLECTIONS
) -> DataFrame:
    """Events whose type counts as a view."""
    return views(_kept(spark, tables_dir, "collection"), collections).select("id", "collection")


def events_on_day_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """Events of one report day."""
    return on_day(_timed(spark, tables_dir), day).select("id", "event_ts", "event_hour")


def events_in_country_job(spark: SparkSession, tables_dir: str, country: str = REPORT_COUNTRY) -> DataFrame:
    """Events of one country."""
    return in_country(_placed(spark, tables_dir, "store_id"), country).select("id", "store_id")


def events_for_product_job(
    spark: SparkSession, tables_dir: str, product_id: str = REPORT_PRODUCT
) -> DataFrame:
    """Events of one product."""
    return for_product(_timed(spark, tables_dir, "product_id"), product_id).select(
        "id", "event_date", "event_hour"
    )


# --- the six reports -----------------------------------------------------------


def top_products_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """The ten most viewed products of the report day."""
    return reports.top_products(_timed(spark, tables_dir, "product_id"), day)


def top_countries_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """The ten countries with the most views in the report day."""
    return reports.top_countries(_placed(spark, tables_dir), day)


def top_referrers_job(spark: SparkSession, tables_dir: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """The five referrer URLs with the most views in the report day."""
    return reports.top_referrers(_timed(spark, tables_dir, "referrer_url"), day)


def store_views_job(spark: SparkSession, tables_dir: str, country: str = REPORT_COUNTRY) -> DataFrame:
    """One country's stores by views, over all days."""
    return reports.store_views(_placed(spark, tables_dir, "store_id"), country)


def product_hourly_views_job(
    spark: SparkSession,
    tables_dir: str,
    product_id: str = REPORT_PRODUCT,
    day: dt.date | str = REPORT_DAY,
) -> DataFrame:
    """One product's views in each hour of the report day."""
    return reports.product_hourly_views(_timed(spark, tables_dir, "product_id"), product_id, day)


def browser_os_hourly_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly views per browser and OS pair, all days."""
    events = _timed(spark, tables_dir, "user_agent")
    return reports.client_hourly_views(with_os(with_browser(events)), ("browser", "os"))


def browser_hourly_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly views per browser family, all days."""
    return reports.client_hourly_views(with_browser(_timed(spark, tables_dir, "user_agent")), ("browser",))


def os_hourly_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly views per OS family, all days."""
    return reports.client_hourly_views(with_os(_timed(spark, tables_dir, "user_agent")), ("os",))


# --- backfills and breakdowns ------------------------------------------------------


def daily_top_products_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-ten product ranking of every day."""
    return reports.daily_top(_timed(spark, tables_dir, "product_id"), "product_id", 10)


def daily_top_countries_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-ten country ranking of every day."""
    return reports.daily_top(_placed(spark, tables_dir), "country", 10)


def daily_top_referrers_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-five referrer ranking of every day."""
    return reports.daily_top(_timed(spark, tables_dir, "referrer_url"), "referrer_url", 5)


def daily_top_referrer_hosts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-five referrer hosts of every day."""
    return reports.daily_top_referrer_hosts(_timed(spark, tables_dir, "referrer_url"))


def store_views_all_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's stores ranked by views."""
    return reports.store_views_all_countries(_placed(spark, tables_dir, "store_id"))


def daily_collection_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per day and event type."""
    return reports.daily_collection_views(_timed(spark, tables_dir, "collection"))


def crawler_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per day from crawlers and link previewers beside all views."""
    return reports.crawler_views(_timed(spark, tables_dir, "user_agent"))


def trending_products_job(
    spark: SparkSession, tables_dir: str, day: dt.date | str | None = REPORT_DAY
) -> DataFrame:
    """The ten products whose views rose most above their average of the week before."""
    return reports.trending_products(_timed(spark, tables_dir, "product_id"), day)


# --- feed audits -----------------------------------------------------------------


def late_event_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many events arrived over two hours late, and the largest delay."""
    return audits.late_event_audit(_timed(spark, tables_dir))


def redelivery_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many events the topic delivered more than once."""
    valid = valid_records(topic_records(spark, tables_dir), ("id", "time_stamp"))
    return audits.redelivery_audit(with_time(deliveries(valid, "time_stamp")))


def landed_events_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many events the stored event table lacks or holds differently."""
    events = with_time(kept_events(valid_records(topic_records(spark, tables_dir))))
    return audits.landed_events_audit(events, read_table(spark, tables_dir, "landed_events"))


def unlabelled_agent_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patterns of the user agents that no browser rule recognises, with their views."""
    return audits.unlabelled_agent_patterns(_kept(spark, tables_dir, "user_agent"))


def traffic_alarms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a country's views were far from those of the week before."""
    return alarms.traffic_alarms(_placed(spark, tables_dir))


# --- visitors --------------------------------------------------------------------


def visitor_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's visits with their length, extent and entry point."""
    return visitors.visitor_sessions(_placed(spark, tables_dir, "device_id", "referrer_url", "product_id"))


def visitor_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first day and country, how many visitors got to the cart and to checkout."""
    events = _placed(spark, tables_dir, "device_id", "collection")
    steps = events.select("id", "event_ts", "event_date", "device_id", "country", "collection")
    return visitors.visitor_funnel(materialize(steps))


def checkout_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outside sites that brought visitors, with the checkouts they led to."""
    fields = ("device_id", "collection", "current_url", "referrer_url")
    return visitors.checkout_sources(_timed(spark, tables_dir, *fields))


def product_option_choices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which option values visitors choose for each product."""
    return visitors.product_option_choices(_kept(spark, tables_dir, "collection", "product_id", "option"))


def related_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the ten that most often interest the same visitors on the same day."""
    return visitors.related_products(_timed(spark, tables_dir, "device_id", "product_id", "user_agent"))


def recommendation_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the views and cart events that a recommendation led to."""
    return visitors.recommendation_results(_timed(spark, tables_dir, "device_id", "collection", "product_id", "current_url"))


def visit_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequences of actions that many visits share."""
    return visit_patterns(_timed(spark, tables_dir, "device_id", "collection"))


# --- dimensions ------------------------------------------------------------------


def new_dimension_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser families seen in the events that the stored browser dimension lacks."""
    incoming = with_browser(_kept(spark, tables_dir, "user_agent")).select(F.col("browser").alias("name"))
    return new_members(incoming, read_table(spark, tables_dir, "browser"))
