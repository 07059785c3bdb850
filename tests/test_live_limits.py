"""Live dedupe at the edge of the lateness allowance and after its state has gone; following a topic."""

import datetime as dt
import json
import threading
import time

from tests.stream_bounds import included_events
from vitrine.__main__ import main
from vitrine.operators.reports import ranked, ranked_in_ranges
from vitrine.schema import RECORD_SCHEMA
from vitrine.streaming import jobs

START = dt.datetime(2024, 7, 9, tzinfo=dt.timezone.utc)
HOUR = 3600

# Invented deliveries: id, event time and arrival in seconds after START.
DELIVERIES = [
    ("first", 0, 0),
    ("newest", 3 * HOUR, 3 * HOUR),
    ("two hours late", HOUR, 3 * HOUR + 1),
    ("later than that", HOUR - 1, 3 * HOUR + 2),
    ("next", 6 * HOUR, 6 * HOUR),
    ("first", 6 * HOUR + 1, 6 * HOUR + 1),
    ("last", 6 * HOUR + 2, 6 * HOUR + 2),
]


def _write_topic(spark, folder):
    rows = []
    for offset, (event_id, stamp, arrival) in enumerate(DELIVERIES):
        payload = json.dumps({"id": event_id, "time_stamp": int(START.timestamp()) + stamp})
        arrived = START + dt.timedelta(seconds=arrival)
        rows.append((None, payload.encode(), "product_view", 0, offset, arrived, 0))
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/topic_records.parquet")
    countries = spark.createDataFrame([("de", "DE")], "tld string, country string")
    countries.write.parquet(f"{folder}/domain_countries.parquet")


def test_two_hours_late_is_kept_and_an_old_id_is_not_passed_again(spark, tmp_path):
    _write_topic(spark, tmp_path)
    passed = sorted(r.id for r in jobs.stream_dedupe_job(spark, str(tmp_path)).collect())
    assert passed == ["first", "last", "newest", "next", "two hours late"]


def test_active_visitors_within_bounds(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    exact, on_time = {}, {}
    for e in included_events(folder):
        if not e["device_id"]:
            continue
        stamp = e["time_stamp"]
        for start in range(stamp - stamp % 300 - 1500, stamp + 1, 300):
            key = (dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None), e["country"])
            exact.setdefault(key, set()).add(e["device_id"])
            if not e["late"]:
                on_time.setdefault(key, set()).add(e["device_id"])
    rows = jobs.stream_active_visitors_job(spark, folder).collect()
    got = {(r.window_start, r.country): r.visitors for r in rows}
    assert len(got) == len(rows) and set(on_time) <= set(got)
    assert all(len(on_time.get(k, ())) <= visitors <= len(exact[k]) for k, visitors in got.items())


def test_ranking_in_ranges_equals_a_window(spark):
    counts = spark.range(5000).selectExpr(
        "if(id % 10 = 0, 'B', 'A') AS country", "string(id) AS store_id", "id % 7 AS views"
    )
    spread = ranked_in_ranges(counts, ["country"], "store_id").select("country", "store_id", "rank")
    whole = ranked(counts, ["country"], "store_id").select("country", "store_id", "rank")
    assert sorted(spread.collect()) == sorted(whole.collect())


def test_follow_runs_until_stopped(spark, tmp_path):
    _write_topic(spark, tmp_path)
    ended = []
    follower = threading.Thread(target=lambda: ended.append(main(["follow", f"{tmp_path}/topic_records.parquet"])))
    follower.start()
    deadline = time.time() + 60
    while not spark.streams.active and time.time() < deadline:
        time.sleep(0.1)
    (query,) = spark.streams.active
    query.processAllAvailable()
    assert follower.is_alive() and query.recentProgress[0]["numInputRows"] == len(DELIVERIES)
    query.stop()
    follower.join(60)
    assert ended == [0]


def test_daily_jobs_report_on_today_by_default(spark, tables_root, tmp_path):
    assert main(["events_on_day", f"{tables_root}/sf0.001", "--output", f"{tmp_path}/today"]) == 0
    assert spark.read.parquet(f"{tmp_path}/today").count() == 0
