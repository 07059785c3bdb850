"""Warehouse jobs store tables whose contents equal the reference SQL."""

import os

import pytest

from tests.compare import assert_same_rows
from vitrine.plans import reference_sql as ref
from vitrine.plans import warehouse_jobs as wj

CASES = [
    (wj.hourly_product_table_job, ref.HOURLY_PRODUCT_TABLE_SQL),
    (wj.hourly_store_table_job, ref.HOURLY_STORE_TABLE_SQL),
    (wj.hourly_referrer_table_job, ref.HOURLY_REFERRER_TABLE_SQL),
    (wj.hourly_client_table_job, ref.HOURLY_CLIENT_TABLE_SQL),
    (wj.hourly_country_table_job, ref.HOURLY_COUNTRY_TABLE_SQL),
    (wj.build_star_job, ref.BUILD_STAR_SQL),
    (wj.star_roundtrip_job, ref.STAR_ROUNDTRIP_SQL),
    (wj.fact_by_date_job, ref.FACT_BY_DATE_SQL),
    (wj.warehouse_top_products_job, ref.WAREHOUSE_TOP_PRODUCTS_SQL),
    (wj.topic_backfill_job, ref.TOPIC_BACKFILL_SQL),
    (wj.merge_landed_events_job, ref.MERGE_LANDED_EVENTS_SQL),
    (wj.visitor_retention_job, ref.VISITOR_RETENTION_SQL),
    (wj.sync_browser_dimension_job, ref.SYNC_BROWSER_DIMENSION_SQL),
    (wj.sync_os_dimension_job, ref.SYNC_OS_DIMENSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_warehouse_job_matches_sql(spark, tables_root, folder, job, sql):
    tables_dir = os.path.join(tables_root, folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
