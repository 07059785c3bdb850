"""Warehouse loads are idempotent and scoped; reports handle ties and empty days."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from tests.compare import multiset
from vitrine.operators import reports
from vitrine.operators.dimensions import new_members
from vitrine.plans import batch, warehouse
from vitrine.plans.events import domain_countries, enriched_events, topic_records
from vitrine.plans.warehouse_jobs import daily_report_refresh_job, load_by_date
from vitrine.session import checkpoint_dir
from vitrine.sources import store


def _root(spark, name):
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _snapshot(spark, root, tables):
    return {t: multiset(spark.read.parquet(store.table_path(root, t)).collect()) for t in tables}


def test_loading_twice_changes_nothing(spark, tables_root):
    tables_dir = os.path.join(tables_root, "odd")
    root = _root(spark, "twice")
    records = topic_records(spark, tables_dir)
    countries = domain_countries(spark, tables_dir)
    warehouse.load_records(records, countries, root)
    tables = ["fact_view", "fact_view_option", "rejected_event", "browser", "os", "country",
              "referrer", "hourly_product", "hourly_store", "hourly_referrer", "hourly_client",
              "hourly_country"]
    first = _snapshot(spark, root, tables)
    warehouse.load_records(records, countries, root)
    assert _snapshot(spark, root, tables) == first
    facts = spark.read.parquet(store.table_path(root, "fact_view"))
    assert facts.count() == facts.select("id").distinct().count()
    assert "ip" not in facts.columns and "email_address" not in facts.columns


def _made_up_records(spark, events):
    """Topic records of made-up events: id and epoch seconds, arriving in the order given."""
    payloads = [
        (f'{{"id": "{id}", "time_stamp": {at}, "product_id": "1", "option": [{{"option_id": "7"}}]}}', offset)
        for offset, (id, at) in enumerate(events)
    ]
    return spark.createDataFrame(payloads, "text string, offset long").select(
        F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"),
        F.lit("product_view").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.timestamp_seconds(F.col("offset") + 1720000000).alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def test_named_loads_store_an_id_once_and_rewrite_no_other_load(spark, tables_root):
    root = _root(spark, "append")
    countries = domain_countries(spark, os.path.join(tables_root, "odd"))
    day = 86400
    first = _made_up_records(spark, [("a", 1720000000), ("b", 1720000000)])
    again = _made_up_records(spark, [("a", 1720000000 + day), ("b", 1720000000), ("c", 1720000000)])
    warehouse.load_records(first, countries, root, load="q-0")
    files = set(warehouse.stored_facts(spark, root).inputFiles())
    warehouse.load_records(again, countries, root, load="q-1")
    assert files < set(warehouse.stored_facts(spark, root).inputFiles())
    tables = ["fact_view", "fact_view_option", "hourly_product"]
    stored = _snapshot(spark, root, tables)
    loads = {r.id: r.load for r in warehouse.stored_facts(spark, root).collect()}
    assert loads == {"a": "q-0", "b": "q-0", "c": "q-1"} and warehouse.stored_facts(spark, root).count() == 3
    for records, load in ((again, "q-1"), (first, "q-0")):
        warehouse.load_records(records, countries, root, load=load)
        assert _snapshot(spark, root, tables) == stored
    warehouse.load_records(again, countries, root)
    assert warehouse.stored_facts(spark, root).count() == 3


def test_every_fact_key_resolves_to_one_member(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.01")
    root = _root(spark, "keys")
    warehouse.load_records(topic_records(spark, tables_dir), domain_countries(spark, tables_dir), root, hourly=False)
    facts = warehouse.stored_facts(spark, root)
    for table in warehouse.DIMENSIONS:
        dim = spark.read.parquet(store.table_path(root, table))
        assert dim.where(F.col("name").isNull()).count() == 0
        assert dim.count() == dim.select("name").distinct().count()
        missing = facts.join(dim, f"{table}_key", "left_anti").count()
        assert missing == 0


def test_load_by_date_leaves_other_dates_untouched(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.01")
    root = _root(spark, "bydate")
    events = store.materialize(enriched_events(spark, tables_dir).select("id", "event_date", "product_id"))
    load_by_date(events, root)
    full = spark.read.parquet(store.table_path(root, "fact_by_date"))
    before = {r.event_date: r.n for r in full.groupBy("event_date").agg(F.count("*").alias("n")).collect()}
    one_day = events.where(F.col("event_date") == dt.date(2024, 7, 8))
    load_by_date(one_day.limit(5), root)
    after = {
        r.event_date: r.n
        for r in spark.read.parquet(store.table_path(root, "fact_by_date"))
        .groupBy("event_date").agg(F.count("*").alias("n")).collect()
    }
    assert after[dt.date(2024, 7, 8)] == 5
    assert {d: n for d, n in after.items() if d != dt.date(2024, 7, 8)} == {
        d: n for d, n in before.items() if d != dt.date(2024, 7, 8)
    }


def _names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "name string")


def test_new_members_is_a_set_difference(spark):
    got = new_members(_names(spark, ["A", "B", "B", None]), _names(spark, ["A", None]))
    assert sorted(r.name for r in got.collect()) == ["B"]
    assert new_members(_names(spark, ["A", "a", "A "]), _names(spark, ["A"])).count() == 2


def test_sync_dimension_cases(spark):
    cases = [
        ([], ["Chrome", "Firefox"], ["Chrome", "Firefox"]),
        (["Chrome"], ["Chrome", "Firefox", "Firefox"], ["Chrome", "Firefox"]),
        (["Chrome", "Firefox"], ["Chrome", "Firefox"], ["Chrome", "Firefox"]),
        (["Chrome", None], ["Firefox", None], ["Chrome", None, "Firefox"]),
    ]
    for stored, incoming, expected in cases:
        root = _root(spark, "sync")
        if stored:
            store.overwrite(_names(spark, stored), root, "browser")
        warehouse.sync_dimension(_names(spark, incoming), root, "browser")
        warehouse.sync_dimension(_names(spark, incoming), root, "browser")
        got = [r.name for r in spark.read.parquet(store.table_path(root, "browser")).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_upsert_keeps_the_first_in_order(spark):
    root = _root(spark, "upsert")
    rows = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, "early"), ("b", 5, "only")], "id string, arrival int, v string"
    )
    store.upsert(rows, root, "t", ["id"], ["arrival"])
    store.upsert(rows.where(F.col("v") == "late"), root, "t", ["id"], ["arrival"])
    got = {r.id: r.v for r in spark.read.parquet(store.table_path(root, "t")).collect()}
    assert got == {"a": "early", "b": "only"}


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "id string, event_date date, event_hour int, product_id string, country string"
    )


def test_top_n_ties_and_cut(spark):
    day = dt.date(2024, 7, 9)
    rows = [(f"e{i}", day, 9, p, "SE") for i, p in enumerate(["b", "a", "c", "c", "", None])]
    got = reports.top_products(_events(spark, rows), day, n=2).collect()
    assert [(r.product_id, r.views) for r in got] == [("c", 2), ("a", 1)]


def test_empty_day(spark):
    rows = [("e1", dt.date(2024, 7, 9), 9, "p", "SE")]
    events = _events(spark, rows)
    assert reports.top_products(events, dt.date(2024, 7, 10)).count() == 0
    spread = reports.product_hourly_views(events, "p", dt.date(2024, 7, 10)).collect()
    assert [r.views for r in spread] == [0] * 24
    spread = reports.product_hourly_views(events, "p", dt.date(2024, 7, 9)).collect()
    assert sum(r.views for r in spread) == 1 and spread[9].views == 1


def test_reports_stay_in_generated_code(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    for job in (batch.top_products_job, batch.browser_os_hourly_views_job, batch.store_views_job):
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stored_report_reads_one_date(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    root = _root(spark, "prune")
    warehouse.load_records(topic_records(spark, tables_dir), domain_countries(spark, tables_dir), root, hourly=False)
    plan = warehouse.top_products_from_star(spark, root, dt.date(2024, 7, 8))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in text and "2024-07-08" in text


def test_daily_report_refresh_equals_batch_reports(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.01")
    day = dt.date(2024, 7, 8)
    long = daily_report_refresh_job(spark, tables_dir, day).collect()
    by_report = {}
    for r in long:
        by_report.setdefault(r.report, []).append((r.position, r.label, r.views))
    events = enriched_events(spark, tables_dir)

    def ranked(df, key):
        return [(i + 1, getattr(r, key), r.views) for i, r in enumerate(df.collect())]

    assert sorted(by_report["top_products"]) == ranked(reports.top_products(events, day), "product_id")
    assert sorted(by_report["top_countries"]) == ranked(reports.top_countries(events, day), "country")
    assert sorted(by_report["top_referrers"]) == ranked(reports.top_referrers(events, day), "referrer_url")
    assert sorted(by_report["store_views"]) == ranked(reports.store_views(events, "DE"), "store_id")
    hours = reports.product_hourly_views(events, "117342", day).collect()
    assert sorted((int(label), v) for _, label, v in by_report["product_hourly_views"]) == [
        (r.event_hour, r.views) for r in hours
    ]
    clients = reports.client_hourly_views(events, day=day).collect()
    assert sum(v for *_, v in by_report["client_hourly_views"]) == sum(r.views for r in clients)
    assert len(by_report["client_hourly_views"]) == len(clients)


def test_unscoped_upsert_moves_a_key_between_partitions(spark):
    root = _root(spark, "move")
    first = spark.createDataFrame([("a", 2, "d1"), ("b", 1, "d1")], "id string, arrival int, day string")
    store.upsert(first, root, "t", ["id"], ["arrival"], ["day"])
    moved = spark.createDataFrame([("a", 1, "d2")], "id string, arrival int, day string")
    store.upsert(moved, root, "t", ["id"], ["arrival"], ["day"], scoped=False)
    got = sorted((r.id, r.day) for r in spark.read.parquet(store.table_path(root, "t")).collect())
    assert got == [("a", "d2"), ("b", "d1")]


def test_scoped_reads_prune_to_touched_partitions(spark):
    root = _root(spark, "prune-upsert")
    rows = spark.range(300).select(
        F.col("id").cast("string").alias("id"), (F.col("id") % 30).alias("day"), F.col("id").alias("arrival")
    )
    store.overwrite(rows, root, "t", ["day"])
    touched = spark.createDataFrame([("5", 5, 1), ("6", 7, 1)], "id string, day long, arrival long")
    scoped = store.stored_partitions(spark, root, "t", touched, ["day"])
    plan = scoped._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [day" in plan and "IN (5,7)" in plan
    assert sorted({r.day for r in scoped.collect()}) == [5, 7]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_combined_before_shuffles(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    top = batch.top_products_job(spark, tables_dir)
    top.collect()
    plan = _plan(top)
    assert "partial_min_by" in plan and "partial_count" in plan
    history = batch.daily_top_products_history_job(spark, tables_dir)
    history.collect()
    plan = _plan(history)
    assert "WindowGroupLimit" in plan and "Partial" in plan
