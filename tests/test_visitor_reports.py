"""Visitor reports without an exact SQL form: patterns, estimates and pseudonyms."""

import itertools
import os
import random
from collections import Counter

import pytest

from tests.compare import duckdb_rows, multiset
from vitrine.operators.pseudonyms import impersonal_url, pseudonym
from vitrine.operators.unique_visitors import SUMMARIES, store_visitor_summaries, unique_visitors
from vitrine.operators.visit_patterns import join_steps, visit_patterns
from vitrine.plans import batch, warehouse_jobs
from vitrine.plans import reference_sql as ref

KEY = b"a made-up key for tests only"


def patterns_of(steps, longest=5):
    """All patterns that a list of steps follows."""
    found = {()}
    for step in steps:
        found |= {pattern + (step,) for pattern in found if len(pattern) < longest}
    return found


def without_repeats(steps):
    return [step for step, _ in itertools.groupby(steps)]


def brute_force(visits, least_percent=2):
    counted = [steps for steps in map(without_repeats, visits) if len(steps) > 1]
    followed = Counter(pattern for steps in counted for pattern in patterns_of(steps) if len(pattern) > 1)
    return {" > ".join(p): (len(p), n, n / len(counted)) for p, n in followed.items() if 100 * n >= least_percent * len(counted)}


def test_joined_steps_follow_the_same_patterns():
    rng = random.Random(2)
    for _ in range(300):
        steps = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 60))
        cuts = sorted(rng.sample(range(1, len(steps)), min(len(steps) - 1, 5)))
        parts = [join_steps([[step] for step in steps[a:b]]) for a, b in zip([0, *cuts], [*cuts, len(steps)])]
        assert patterns_of(join_steps(parts)) == patterns_of(without_repeats(steps))


def test_a_very_long_visit_becomes_short():
    steps = random.Random(3).choices("abcdefgh", k=50_000)
    assert len(join_steps([[step] for step in steps])) < 500


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visit_patterns_equal_brute_force(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    _, visits = duckdb_rows(tables_dir, ref.VISIT_STEPS_SQL)
    got = {r.pattern: (r.steps, r.visits, r.share) for r in batch.visit_patterns_job(spark, tables_dir).collect()}
    assert got and got == brute_force([steps for steps, in visits])


def test_no_visits_have_no_patterns(spark):
    events = spark.createDataFrame([], "id string, device_id string, event_ts timestamp, collection string")
    assert visit_patterns(events).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_visitors_are_near_the_exact_numbers(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    _, rows = duckdb_rows(tables_dir, ref.UNIQUE_VISITORS_SQL)
    exact = {row[:2]: row[2:] for row in rows}
    got = {(r.event_date, r.country): r[2:] for r in warehouse_jobs.unique_visitors_job(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for key, numbers in exact.items():
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(got[key], numbers)), (key, got[key], numbers)


def test_summaries_are_replaced_and_answer_any_range(spark, tmp_path):
    rows = [(f"2024-07-0{day}", hour, country, f"visitor {n}") for day in (1, 2, 3) for hour in (0, 5)
            for country in ("DE", "FR") for n in range(100 * day)]
    events = spark.createDataFrame(rows, "day string, event_hour int, country string, device_id string")
    events = events.selectExpr("CAST(day AS DATE) AS event_date", "event_hour", "country", "device_id")
    for _ in range(2):
        store_visitor_summaries(events, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/{SUMMARIES}")
    assert stored.count() == 12 and "device_id" not in stored.columns
    for last, exact in (("2024-07-01", 100), ("2024-07-03", 300)):
        got = {r.country: r.visitors for r in unique_visitors(stored, "2024-07-01", last).collect()}
        assert got.keys() == {"DE", "FR", "All"} and all(abs(n - exact) <= 0.05 * exact for n in got.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_events(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    published = warehouse_jobs.pseudonymised_events_job(spark, tables_dir, KEY)
    assert published.columns == ["id", "time_stamp", "visitor", "store_id", "collection", "product_id", "page", "referrer"]
    got = published.selectExpr("id", "time_stamp", "visitor IS NOT NULL", "store_id", "collection", "product_id", "page", "referrer")
    assert multiset(got.collect()) == multiset(duckdb_rows(tables_dir, ref.PUBLISHED_EVENTS_SQL)[1])


def test_pseudonyms_depend_on_the_key_and_plans_do_not_show_it(spark):
    devices = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "device string").coalesce(1)
    named = devices.select(pseudonym(devices.device, KEY).alias("visitor"))
    first, second, again, nobody = [r.visitor for r in named.collect()]
    assert first == again and first != second and nobody is None
    assert first != devices.select(pseudonym(devices.device, KEY + b"!")).first()[0]
    plan = named._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonym(devices.device, b"short")


def test_urls_lose_their_personal_parts(spark):
    # Made-up addresses.
    cases = {
        "https://ann:pw@shop.example:80/a@b/c?mail=x#y": "https://shop.example:80/a@b/c",
        "https://a@b@shop.example": "https://shop.example",
        "https://shop.example/x://ann@y": "https://shop.example/x://ann@y",
        "ann@shop.example/a": "ann@shop.example/a",
        "#top?x": "", "": "", None: None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert {r.url: r.page for r in urls.select("url", impersonal_url(urls.url).alias("page")).collect()} == cases
