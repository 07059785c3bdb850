"""Visits end only after a silence longer than the gap, wherever the blocks of time begin."""

import random

from vitrine.operators.visitors import visitor_sessions


def test_visits_equal_a_plain_reading(spark):
    rng, rows = random.Random(4), []
    for device in ("a", "b", "busy", "", None):
        at = 1_720_000_000
        for number in range(600 if device == "busy" else 60):
            at += rng.choice([0, 1, 300, 1799, 1800, 1801, 5000]) if device != "busy" else rng.choice([1, 200])
            rows.append((f"{device}{number:04d}", device, at, rng.choice(["1", "2", "3", "", None]), f"url {number}", None, "DE"))
    schema = "id string, device_id string, at bigint, product_id string, current_url string, referrer_url string, country string"
    events = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_seconds(at) AS event_ts").repartition(7)
    expected, visit = [], None
    for row in sorted((row for row in rows if row[1]), key=lambda row: (row[1], row[2], row[0])):
        if visit is None or visit[0] != row[1] or row[2] - visit[2] > 1800:
            visit = [row[1], row[2], row[2], 0, set(), row[4]]
            expected.append(visit)
        visit[2], visit[3] = row[2], visit[3] + 1
        visit[4] |= {row[3]} - {"", None}
    seconds = lambda value: int(value.timestamp())
    got = [(r.device_id, seconds(r.session_start), seconds(r.session_end), r.events, r.products, r.entry_url) for r in visitor_sessions(events).collect()]
    assert sorted(got) == sorted((*visit[:4], len(visit[4]), visit[5]) for visit in expected)
