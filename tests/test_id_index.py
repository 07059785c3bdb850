"""Ids that other loads stored are found exactly, and only loads that may hold one are read."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vitrine.schema import RECORD_SCHEMA
from vitrine.sources import id_index, store
from vitrine.streaming import live

START = dt.datetime(2024, 7, 9, tzinfo=dt.timezone.utc)


def _ids(spark, first, end):
    return spark.range(first, end).select(F.format_string("event-%d", "id").alias("id"))


def _store(ids, root, load):
    id_index.remember_ids(ids, root, "t", load)
    store.replace_partitions(ids.withColumn("load", F.lit(load)), root, "t", ["load"], cluster=True)


def test_only_loads_that_may_hold_an_id_are_read(spark, tmp_path):
    root = str(tmp_path)
    assert id_index.possible_loads(_ids(spark, 0, 5), root, "t", "x") is None
    for number in range(12):  # loads of 1 to about 3,000 ids
        _store(_ids(spark, number * 10_000, number * 10_000 + number * 270 + 1), root, f"load-{number}")
    new = _ids(spark, 500_000, 502_000)
    again = _ids(spark, 30_005, 30_020).union(_ids(spark, 110_000, 110_001))
    batch = store.materialize(new.union(again))
    possible = store.materialize(id_index.possible_loads(batch, root, "t", "load-x"))
    files = id_index.stored_candidates(possible, root, "t").select(F.input_file_name().alias("file")).distinct().collect()
    assert {row.file.split("load=")[1].split("/")[0] for row in files} == {"load-3", "load-11"}
    got = {row.id for row in id_index.unstored_rows(batch, root, "t", "load-x").collect()}
    assert got == {row.id for row in new.collect()}
    # What a load stored itself is new to it when it is replayed.
    assert id_index.unstored_rows(batch, root, "t", "load-3").count() == 2000 + 15


def test_ids_are_not_broadcast_to_find_their_loads(spark, tmp_path):
    _store(_ids(spark, 0, 1000), str(tmp_path), "first")
    possible = id_index.possible_loads(store.materialize(_ids(spark, 900, 2000)), str(tmp_path), "t", "second")
    assert possible.count() == 100
    assert "Broadcast" not in possible._jdf.queryExecution().executedPlan().toString()


def _records(spark, deliveries, first_offset):
    rows = []
    for offset, (event_id, stamp, arrival, product) in enumerate(deliveries, first_offset):
        payload = json.dumps({"id": event_id, "time_stamp": int(START.timestamp()) + stamp, "product_id": product})
        rows.append((None, payload.encode(), "product_view", 0, offset, START + dt.timedelta(seconds=arrival), 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_an_id_counts_once_whenever_it_returns(spark, tmp_path):
    # Made-up deliveries in hours: "a" returns after 12 hours with a new stamp, when the stream's state has forgotten it.
    hour = 3600
    batches = [
        [("a", 0, 0, "1"), ("b", 60, 60, "1"), ("b", 60, 61, "1")],
        [("c", 6 * hour, 6 * hour, "2"), ("d", 7 * hour, 7 * hour, "1")],
        [("e", 12 * hour, 12 * hour, "2")],
        [("a", 12 * hour + 5, 12 * hour + 5, "1"), ("a", 25 * hour, 25 * hour, "1"), ("f", 25 * hour, 25 * hour, "2")],
    ]
    countries = spark.createDataFrame([("de", "DE")], "tld string, country string")
    root, offset = str(tmp_path), 0
    topic = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{root}/landing/*")
    _records(spark, batches[0], 0).write.parquet(f"{root}/landing/0")
    report = lambda counts: counts.groupBy("product_id").agg(F.sum("views").alias("views"))
    query = live.start_live_counts(topic, countries, ["product_id"], root, "counts", f"{root}/checkpoint", report, report_on="counts_daily")
    try:
        for number, deliveries in enumerate(batches):
            if number:
                _records(spark, deliveries, offset).write.parquet(f"{root}/landing/{number}")
            offset += len(deliveries)
            query.processAllAvailable()
    finally:
        query.stop()
    totals = {row.product_id: row.views for row in spark.read.parquet(f"{root}/counts_report").collect()}
    assert totals == {"1": 3, "2": 3}
    hourly, daily = spark.read.parquet(f"{root}/counts"), spark.read.parquet(f"{root}/counts_daily")
    recount = hourly.groupBy("event_date", "product_id").agg(F.sum("views").alias("views"))
    assert sorted(recount.collect()) == sorted(daily.select(recount.columns).collect())


def test_a_replayed_micro_batch_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    events = spark.createDataFrame(
        [(f"e{i}", START + dt.timedelta(hours=7 * i), str(i % 2)) for i in range(9)], "id string, event_ts timestamp, product_id string"
    )
    first, second = events.where("id < 'e6'"), events.where("id > 'e3'")

    def run(batch, number):
        unseen = live.store_unseen(batch, number, root, "events")
        live.add_counts(live.hourly_counts(unseen, "product_id"), number, root, "counts", ["product_id"])
        return sorted(spark.read.parquet(f"{root}/counts").select("window_start", "product_id", "views").collect())

    run(first, 0)
    once = run(second, 1)
    assert run(second, 1) == once and sum(row.views for row in once) == 9
