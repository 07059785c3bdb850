"""Column functions on small hand-built rows, with hand-written expected values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.functions.agents import browser_family, os_family
from vitrine.functions.payload import reject_reason
from vitrine.functions.timefns import (
    event_ts,
    offset_seconds,
    parse_local_time,
    report_date,
    report_hour,
)
from vitrine.functions.url import host_tld, url_host
from vitrine.operators.decode import decode_events, with_reason
from vitrine.operators.enrich import with_country
from vitrine.schema import RECORD_SCHEMA

# User agents with the families a person assigned by reading them.
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Chrome/92.0.4515.107 Safari/537.36", "Chrome", "Windows"),
    ("Mozilla/5.0 (Windows NT x.y; Win64; x64; rv:10.0) Gecko/20100101 Firefox/10.0", "Firefox", "Windows"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 13_4_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) "
     "Version/13.1 Mobile/15E148 Safari/604.1", "Mobile Safari", "iOS"),
    ("facebookexternalhit/1.1 (+http://www.facebook.com/externalhit_uatext.php)", "FacebookBot", "Other"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 13_4 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) "
     "GSA/109.0.312706133 Mobile/15E148 Safari/604.1", "Google", "iOS"),
    ("Mozilla/5.0 (Linux; Android 9; SM-A105FN) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Chrome/81.0.4044.117 Mobile Safari/537.36", "Chrome Mobile", "Android"),
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Chrome/120.0.0.0 Safari/537.36 Edg/120.0.0.0", "Edge", "Windows"),
    ("Mozilla/5.0 (Linux; Android 12; SM-A137F Build/SP1A; wv) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Version/4.0 Chrome/116.0.0.0 Mobile Safari/537.36", "Chrome Mobile WebView", "Android"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) "
     "Version/17.1 Safari/605.1.15", "Safari", "Mac OS X"),
    ("Mozilla/5.0 (X11; CrOS x86_64 14541.0.0) AppleWebKit/537.36 (KHTML, like Gecko) "
     "Chrome/125.0.0.0 Safari/537.36", "Chrome", "Chrome OS"),
    ("Mozilla/5.0 (compatible; Googlebot/2.1)", "Googlebot", "Other"),
    ("Mozilla/5.0 (Android 13; Mobile; rv:115.0) Gecko/115.0 Firefox/115.0", "Firefox Mobile", "Android"),
    ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", "IE", "Windows"),
    ("  MOZILLA/5.0 (WINDOWS NT 10.0) CHROME/1.0  ", "Other", "Other"),
    ("curl/8.4.0", "Other", "Other"),
    ("", "Other", "Other"),
    (None, "Other", "Other"),
]


def test_browser_and_os_families(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AGENTS], "user_agent string")
    got = df.select(browser_family(F.col("user_agent")).alias("b"), os_family(F.col("user_agent")).alias("o"))
    assert [(r.b, r.o) for r in got.collect()] == [(b, o) for _, b, o in AGENTS]


URLS = [
    ("https://www.aurelquin.de/rings/", "www.aurelquin.de", "de", "DE"),
    ("https://u@WWW.shop.co.uk:8443/x", "www.shop.co.uk", "uk", "GB"),
    ("https://www.shop.fr/search?q=a b|c", "www.shop.fr", "fr", "FR"),
    ("HTTPS://WWW.AURELQUIN.SE/", "www.aurelquin.se", "se", "SE"),
    ("https://www.shop.com/", "www.shop.com", "com", "Unknown"),
    ("http://203.0.113.40/earrings/", "203.0.113.40", "40", "Unknown"),
    ("www.aurelquin.nl/necklaces/", None, None, "Unknown"),
    ("", None, None, "Unknown"),
    (None, None, None, "Unknown"),
]


def test_host_tld_and_country(spark):
    lookup = spark.createDataFrame(
        [("de", "DE"), ("uk", "GB"), ("fr", "FR"), ("SE", "SE"), ("se", "SE"), ("com", None), ("fr", "FR")],
        "tld string, country string",
    )
    df = spark.createDataFrame([(i, u) for i, (u, *_rest) in enumerate(URLS)], "id int, current_url string")
    hosted = df.withColumn("host", url_host(F.col("current_url"))).withColumn("tld", host_tld(F.col("host")))
    rows = {r.id: r for r in with_country(hosted, lookup).collect()}
    for i, (_, host, tld, country) in enumerate(URLS):
        assert (rows[i].host, rows[i].tld, rows[i].country) == (host, tld, country)


def test_day_and_hour_at_utc_plus_seven(spark):
    df = spark.createDataFrame([(1720544399,), (1720544400,), (0,)], "s long")
    got = df.select(report_date(F.col("s")).alias("d"), report_hour(F.col("s")).alias("h")).collect()
    assert [(r.d, r.h) for r in got] == [
        (dt.date(2024, 7, 9), 23),
        (dt.date(2024, 7, 10), 0),
        (dt.date(1970, 1, 1), 7),
    ]


def test_day_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1720544399,)], "s long")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(report_date(F.col("s")).alias("d"), report_hour(F.col("s")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.d, row.h) == (dt.date(2024, 7, 9), 23)


@pytest.mark.parametrize(
    "text,offset", [("+07:00", 25200), ("UTC+7", 25200), ("-05:30", -19800), ("UTC", 0)]
)
def test_offset_parsing(text, offset):
    assert offset_seconds(text) == offset


def test_local_time_parsing(spark):
    df = spark.createDataFrame(
        [("2024-07-09 09:05:30",), ("2024-02-30 00:00:00",), ("2024-07-09",), ("junk",), (None,)],
        "t string",
    )
    got = [r.ts for r in df.select(parse_local_time(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 7, 9, 9, 5, 30), None, None, None, None]


def _records(spark, payloads):
    rows = [
        (None, None if p is None else p.encode("utf-8"), "product_view", 0, i, dt.datetime(2024, 7, 9), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


# Payloads made up for the test, one per kind of damage seen on the topic.
PAYLOADS = [
    ('{"id":"a","time_stamp":1720490730,"store_id":12,"option":[{"option_id":"1"}]}', None),
    ('{"id":"b","time_stamp":"1720490730"}', "bad_time_stamp"),
    ('{"id":"c","time_stamp":1720490730.5}', "bad_time_stamp"),
    ('{"id":"d","time_stamp":1720490730000}', "bad_time_stamp"),
    ('{"id":"e","time_stamp":-1}', "bad_time_stamp"),
    ('{"id":"f","time_stamp":9223372036854775807}', "bad_time_stamp"),
    ('{"id":"g"}', "bad_time_stamp"),
    ('{"time_stamp":1720490730}', "missing_id"),
    ('{"id":"","time_stamp":1720490730}', "missing_id"),
    ('{"ID":"h","time_stamp":1720490730}', "missing_id"),
    ('{"id":"i","time_stamp":1720490730,"option":{"option_id":"1"}}', None),
    ('[{"id":"j","time_stamp":1720490730}]', "unparseable"),
    ('{"id":"k","time_stamp":17204', "unparseable"),
    ("", "unparseable"),
    (None, "unparseable"),
    ('{"id":"\\u00e9l\\u00e9","time_stamp":1720490730,"email":"x","extra":1}', None),
]


def test_reject_reasons(spark):
    records = _records(spark, [p for p, _ in PAYLOADS])
    got = {r.offset: r.reason for r in with_reason(records).select("offset", "reason").collect()}
    assert [got[i] for i in range(len(PAYLOADS))] == [reason for _, reason in PAYLOADS]


def test_decode_keeps_every_row_and_partial_fields(spark):
    records = _records(spark, [p for p, _ in PAYLOADS])
    rows = {r.offset: r for r in decode_events(records, "offset").collect()}
    assert len(rows) == len(PAYLOADS)
    assert rows[0].store_id == "12" and rows[0].option == [{"option_id": "1"}]
    assert rows[1].id == "b" and rows[1].time_stamp is None
    assert rows[10].id == "i" and rows[10].option is None and rows[10].time_stamp == 1720490730
    assert all(v is None for v in rows[11][1:])
    assert rows[15].id == "élé" and rows[15].email_address is None


def test_reject_reason_never_throws_on_any_text(spark):
    texts = ["{", "}", "[]", "null", "true", "1", '{"id":null}', '{"id":{"x":1},"time_stamp":1}', "\u0000"]
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    from vitrine.functions.payload import parse_event

    out = df.select(reject_reason(parse_event(F.col("payload")), F.col("payload")).alias("r")).collect()
    assert len(out) == len(texts)


def test_time_functions_never_throw(spark):
    df = spark.createDataFrame([(9223372036854775807,), (-9223372036854775807,), (None,), (1720490730,)], "s long")
    rows = df.select(
        event_ts(F.col("s")).alias("ts"), report_date(F.col("s")).alias("d"), report_hour(F.col("s")).alias("h")
    ).collect()
    assert [r.d for r in rows[:3]] == [None, None, None]
    assert rows[3].d == dt.date(2024, 7, 9) and rows[3].h == 9
