"""Streaming jobs equal their batch counterparts, or stay within the lateness bounds."""

import datetime as dt
import os
import uuid

import pytest

from tests.compare import assert_same_rows, multiset
from tests.stream_bounds import assert_ranking, assert_within, group_bounds, included_events
from vitrine.plans import batch
from vitrine.plans import reference_sql as ref
from vitrine.plans import warehouse
from vitrine.streaming import jobs
from vitrine.streaming.warehouse_stream import start_warehouse_load

DAY = dt.date(2024, 7, 8)


@pytest.fixture(scope="module")
def odd_dir(tables_root):
    return os.path.join(tables_root, "odd")


@pytest.fixture(scope="module")
def sample_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="module")
def events(sample_dir):
    return included_events(sample_dir)


def test_stream_decode_equals_batch_decode(spark, odd_dir):
    streamed = jobs.stream_decode_job(spark, odd_dir)
    batch_rows = batch.decode_events_job(spark, odd_dir).drop("partition", "offset")
    assert multiset(streamed.collect()) == multiset(batch_rows.collect())


def test_raw_payloads_keep_every_record(spark, odd_dir):
    streamed = jobs.raw_payloads_job(spark, odd_dir)
    batch_rows = batch.payload_text_job(spark, odd_dir).select("payload")
    assert multiset(streamed.collect()) == multiset(batch_rows.collect())


def test_stream_rejects_equal_batch_rejects(spark, odd_dir):
    assert_same_rows(jobs.stream_rejected_events_job(spark, odd_dir), odd_dir, ref.REJECTED_EVENTS_SQL)


def test_landing_survives_restart_exactly_once(spark, odd_dir):
    landed = jobs.stream_events_to_folder_job(spark, odd_dir)
    expected = batch.valid_events_job(spark, odd_dir).select("partition", "offset", "id", "time_stamp")
    assert multiset(landed.collect()) == multiset(expected.collect())


def test_stream_to_warehouse_equals_enrich(spark, odd_dir):
    assert_same_rows(jobs.stream_to_warehouse_job(spark, odd_dir), odd_dir, ref.ENRICH_EVENTS_SQL)


def test_a_new_stream_stores_no_event_again(spark, odd_dir):
    run = jobs.StreamRun(spark, odd_dir, "two-streams")
    for checkpoint in (run.checkpoint, f"{run.checkpoint}-new"):
        run.run(lambda: start_warehouse_load(run.stream(), run.countries, run.root, checkpoint))
    facts = warehouse.stored_facts(spark, run.root)
    assert facts.count() == facts.select("id").distinct().count()
    streams = {r.load.rpartition("-")[0] for r in facts.select("load").distinct().collect()}
    assert len(streams) == 1 and uuid.UUID(streams.pop())


def test_stream_restart_equals_enrich(spark, odd_dir):
    assert_same_rows(jobs.stream_restart_job(spark, odd_dir), odd_dir, ref.ENRICH_EVENTS_SQL)


def test_stream_dedupe_passes_each_id_once(spark, sample_dir, events):
    ids = [r.id for r in jobs.stream_dedupe_job(spark, sample_dir).collect()]
    assert len(ids) == len(set(ids))
    flags = {e["id"]: e["late"] for e in events}
    assert set(ids) <= set(flags)
    assert all(flags[i] for i in set(flags) - set(ids))


def _rows(df, *cols):
    return {tuple(getattr(r, c) for c in cols[:-1]): getattr(r, cols[-1]) for r in df.collect()}


def test_stream_top_products_within_bounds(spark, sample_dir, events):
    got = _rows(jobs.stream_top_products_job(spark, sample_dir, DAY), "product_id", "views")
    bounds = group_bounds(events, lambda e: (e["product_id"],),
                          lambda e: e["event_date"] == DAY and e["product_id"])
    assert_ranking(got, bounds, 10)


def test_stream_top_countries_within_bounds(spark, sample_dir, events):
    got = _rows(jobs.stream_top_countries_job(spark, sample_dir, DAY), "country", "views")
    bounds = group_bounds(events, lambda e: (e["country"],),
                          lambda e: e["event_date"] == DAY and e["country"] != "Unknown")
    assert_ranking(got, bounds, 10)


def test_stream_top_referrers_within_bounds(spark, sample_dir, events):
    got = _rows(jobs.stream_top_referrers_job(spark, sample_dir, DAY), "referrer_url", "views")
    bounds = group_bounds(events, lambda e: (e["referrer_url"],),
                          lambda e: e["event_date"] == DAY and e["referrer_url"])
    assert_ranking(got, bounds, 5)


def test_stream_store_views_within_bounds(spark, sample_dir, events):
    got = _rows(jobs.stream_store_views_job(spark, sample_dir, "DE"), "store_id", "views")
    bounds = group_bounds(events, lambda e: (e["store_id"],),
                          lambda e: e["country"] == "DE" and e["store_id"])
    assert_within(got, bounds)


def test_stream_product_hourly_within_bounds(spark, sample_dir, events):
    got = _rows(jobs.stream_product_hourly_views_job(spark, sample_dir, "117342", DAY), "event_hour", "views")
    assert sorted(k[0] for k in got) == list(range(24))
    bounds = group_bounds(events, lambda e: (e["event_hour"],),
                          lambda e: e["event_date"] == DAY and e["product_id"] == "117342")
    for (hour,), views in got.items():
        lo, hi = bounds.get((hour,), (0, 0))
        assert lo <= views <= hi


def test_stream_client_hourly_within_bounds(spark, sample_dir, events):
    got = _rows(jobs.stream_client_hourly_views_job(spark, sample_dir),
                "event_date", "event_hour", "browser", "os", "views")
    bounds = group_bounds(events, lambda e: (e["event_date"], e["event_hour"], e["browser"], e["os"]))
    assert_within(got, bounds)


def test_stream_hourly_views_within_bounds(spark, sample_dir, events):
    got = _rows(jobs.stream_hourly_views_job(spark, sample_dir), "window_start", "product_id", "views")
    bounds = group_bounds(
        events,
        lambda e: (e["event_ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None), e["product_id"]),
        lambda e: bool(e["product_id"]),
    )
    assert_within(got, bounds)


def test_late_event_report_adds_up(spark, sample_dir, events):
    rows = jobs.stream_late_events_job(spark, sample_dir).collect()
    assert all(r.events == r.counted + r.dropped for r in rows)
    assert sum(r.events for r in rows) == len(events)
    late = sum(1 for e in events if e["late"])
    assert sum(r.dropped for r in rows) <= late
