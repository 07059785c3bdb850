"""Every batch job equals its reference SQL on the sample tables and the odd ones."""

import os

import pytest

from tests.compare import assert_same_rows
from vitrine.plans import batch
from vitrine.plans import reference_sql as ref
from vitrine.plans import repair

CASES = [
    (batch.decode_events_job, ref.DECODE_EVENTS_SQL),
    (batch.payload_text_job, ref.PAYLOAD_TEXT_SQL),
    (batch.rejected_events_job, ref.REJECTED_EVENTS_SQL),
    (batch.valid_events_job, ref.VALID_EVENTS_SQL),
    (batch.dedupe_events_job, ref.DEDUPE_EVENTS_SQL),
    (batch.rejected_by_reason_job, ref.REJECTED_BY_REASON_SQL),
    (batch.event_time_job, ref.EVENT_TIME_SQL),
    (batch.event_options_job, ref.EVENT_OPTIONS_SQL),
    (batch.url_host_parts_job, ref.URL_HOST_PARTS_SQL),
    (batch.country_from_domain_job, ref.COUNTRY_FROM_DOMAIN_SQL),
    (batch.browser_family_job, ref.BROWSER_FAMILY_SQL),
    (batch.os_family_job, ref.OS_FAMILY_SQL),
    (batch.agent_family_pairs_job, ref.AGENT_FAMILY_PAIRS_SQL),
    (batch.enrich_events_job, ref.ENRICH_EVENTS_SQL),
    (batch.view_filter_job, ref.VIEW_FILTER_SQL),
    (batch.events_on_day_job, ref.EVENTS_ON_DAY_SQL),
    (batch.events_in_country_job, ref.EVENTS_IN_COUNTRY_SQL),
    (batch.events_for_product_job, ref.EVENTS_FOR_PRODUCT_SQL),
    (batch.top_products_job, ref.TOP_PRODUCTS_SQL),
    (batch.top_countries_job, ref.TOP_COUNTRIES_SQL),
    (batch.top_referrers_job, ref.TOP_REFERRERS_SQL),
    (batch.store_views_job, ref.STORE_VIEWS_SQL),
    (batch.product_hourly_views_job, ref.PRODUCT_HOURLY_VIEWS_SQL),
    (batch.browser_os_hourly_views_job, ref.BROWSER_OS_HOURLY_VIEWS_SQL),
    (batch.browser_hourly_views_job, ref.BROWSER_HOURLY_VIEWS_SQL),
    (batch.os_hourly_views_job, ref.OS_HOURLY_VIEWS_SQL),
    (batch.daily_top_products_history_job, ref.DAILY_TOP_PRODUCTS_HISTORY_SQL),
    (batch.daily_top_countries_history_job, ref.DAILY_TOP_COUNTRIES_HISTORY_SQL),
    (batch.daily_top_referrers_history_job, ref.DAILY_TOP_REFERRERS_HISTORY_SQL),
    (batch.store_views_all_countries_job, ref.STORE_VIEWS_ALL_COUNTRIES_SQL),
    (batch.daily_top_referrer_hosts_job, ref.DAILY_TOP_REFERRER_HOSTS_SQL),
    (batch.daily_collection_views_job, ref.DAILY_COLLECTION_VIEWS_SQL),
    (batch.crawler_views_job, ref.CRAWLER_VIEWS_SQL),
    (batch.trending_products_job, ref.TRENDING_PRODUCTS_SQL),
    (batch.late_event_audit_job, ref.LATE_EVENT_AUDIT_SQL),
    (batch.redelivery_audit_job, ref.REDELIVERY_AUDIT_SQL),
    (batch.landed_events_audit_job, ref.LANDED_EVENTS_AUDIT_SQL),
    (batch.visitor_sessions_job, ref.VISITOR_SESSIONS_SQL),
    (batch.visitor_funnel_job, ref.VISITOR_FUNNEL_SQL),
    (batch.checkout_sources_job, ref.CHECKOUT_SOURCES_SQL),
    (batch.product_option_choices_job, ref.PRODUCT_OPTION_CHOICES_SQL),
    (batch.unlabelled_agent_patterns_job, ref.UNLABELLED_AGENT_PATTERNS_SQL),
    (batch.traffic_alarms_job, ref.TRAFFIC_ALARMS_SQL),
    (batch.recommendation_results_job, ref.RECOMMENDATION_RESULTS_SQL),
    (batch.related_products_job, ref.RELATED_PRODUCTS_SQL),
    (repair.repair_offset_gaps_job, ref.OFFSET_GAPS_SQL),
    (batch.new_dimension_members_job, ref.NEW_DIMENSION_MEMBERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_root, folder, job, sql):
    tables_dir = os.path.join(tables_root, folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
