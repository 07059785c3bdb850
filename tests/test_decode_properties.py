"""Decoding and rejection agree with a plain-Python reading of the same rules."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.functions.payload import MAX_EPOCH_SECONDS
from vitrine.operators.decode import decode_events, with_reason
from vitrine.schema import RECORD_SCHEMA

SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
)
VALUES = st.recursive(
    SCALARS, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=6,
)
KEYS = st.sampled_from(["id", "ID", "time_stamp", "Time_Stamp", "store_id", "option", "email", "extra"])
RANDOM_OBJECTS = st.dictionaries(KEYS, VALUES, max_size=6)
# Mostly valid events: an id and an in-range stamp, with random other fields.
EVENTS = st.fixed_dictionaries(
    {
        "id": st.one_of(st.text(min_size=1, max_size=8), st.integers(), st.just("")),
        "time_stamp": st.one_of(st.integers(min_value=0, max_value=MAX_EPOCH_SECONDS - 1), SCALARS),
    },
    optional={"store_id": VALUES, "option": VALUES, "email": VALUES},
)
OBJECTS = st.one_of(RANDOM_OBJECTS, EVENTS).map(json.dumps)
# Text that is not a JSON object; no '{' so that it can never start one.
NOISE = st.text(alphabet=st.characters(blacklist_characters="{"), max_size=12)
PAYLOADS = st.lists(st.one_of(OBJECTS, NOISE, st.none()), min_size=1, max_size=40)


def expected_reason(text):
    """The rejection rules, read with Python's json module."""
    if text is None or text == "":
        return "unparseable"
    try:
        obj = json.loads(text)
    except ValueError:
        return "unparseable"
    if not isinstance(obj, dict):
        return "unparseable"
    event_id = obj.get("id")
    if event_id is None or event_id == "":
        return "missing_id"
    stamp = obj.get("time_stamp")
    if isinstance(stamp, bool) or not isinstance(stamp, int) or not 0 <= stamp < MAX_EPOCH_SECONDS:
        return "bad_time_stamp"
    return None


def _records(spark, payloads):
    rows = [
        (None, None if p is None else p.encode("utf-8"), "product_view", 0, i, dt.datetime(2024, 7, 9), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=PAYLOADS)
def test_reasons_match_python_reading(spark, payloads):
    records = _records(spark, payloads)
    got = {r.offset: r.reason for r in with_reason(records, ("id", "time_stamp")).select("offset", "reason").collect()}
    assert len(got) == len(payloads)
    for i, text in enumerate(payloads):
        assert got[i] == expected_reason(text), text


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=PAYLOADS)
def test_decoded_ids_and_stamps_match(spark, payloads):
    rows = {r.offset: r for r in decode_events(_records(spark, payloads), "offset").collect()}
    assert len(rows) == len(payloads)
    for i, text in enumerate(payloads):
        if expected_reason(text) is None:
            obj = json.loads(text)
            assert rows[i].time_stamp == obj["time_stamp"]
            if isinstance(obj["id"], str):
                assert rows[i].id == obj["id"]
