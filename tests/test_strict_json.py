"""Only valid JSON objects count as events; text below is broken on purpose."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.functions import payload
from vitrine.functions.payload import END_KEY, has_rewritten_number, is_single_value, parse_event
from vitrine.operators.decode import decode_events, rejected_records
from vitrine.operators.filters import as_date
from vitrine.schema import EVENT_FIELDS
from vitrine.sources import store
from vitrine.streaming.live import watermark_delay

GOOD = '{"id": "a", "time_stamp": 1709600400}'
BROKEN = ["{'id': 'a', 'time_stamp': 5}", GOOD + " x", GOOD + GOOD, GOOD + "}", '{"id": "a", "time_stamp": 5, "ip": NaN}',
          '{"id": "a", "time_stamp"', "[" + GOOD + "]", "", " ",
          GOOD + "] x", GOOD + "]", GOOD + '], {"a": [1]}', GOOD + ', "b": 2', "{'time_stamp': 5}"]


def test_broken_json_gives_no_fields_and_is_rejected(spark):
    rows = [(p.encode(), "t", 0, i, dt.datetime(2024, 3, 5)) for i, p in enumerate([GOOD, *BROKEN])]
    records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp")
    decoded = {r.offset: r for r in decode_events(records, "offset").collect()}
    assert decoded[0].id == "a"
    assert all(decoded[i][name] is None for i in range(1, len(rows)) for name in EVENT_FIELDS)
    assert {(r.offset, r.reason) for r in rejected_records(records).collect()} == {
        (i, "unparseable") for i in range(1, len(rows))
    }


def test_numbers_keep_their_text(spark):
    # Made-up payloads with numbers where text is expected.
    numbers = ["1.10", "1e2", "-0", "12345678901234567890123", "0.1000000000000000000001", "12", "-5", "1E+2", "true"]
    rows = [(f'{{"id": {n}, "time_stamp": 17 , "ip":"a 1.10, \\" 2.50", "store_id":{n},"option":[{{"x":{n},"y":"1.0"}}], "product_id": {{"z": 1.50}}}}',) for n in numbers]
    table = spark.createDataFrame(rows, "text string")
    got = table.select(parse_event(table["text"]).alias("e")).select("e.*").collect()
    assert [(r.id, r.store_id, r.option) for r in got] == [(n, n, [{"x": n, "y": "1.0"}]) for n in numbers]
    assert {(r.time_stamp, r.ip, r.product_id) for r in got} == {(17, 'a 1.10, " 2.50', '{"z":1.5}')}
    fractions = spark.createDataFrame([('{"id": 1.0, "time_stamp": 1.5}',), ('{"id": "a", "time_stamp": "17"}',)], "text string")
    assert [r[0] for r in fractions.select(parse_event(fractions["text"])["time_stamp"]).collect()] == [None, None]


def test_upsert_keeps_rows_of_a_null_partition_beyond_the_pruning_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "STATIC_PRUNING_LIMIT", 1)
    schema = "id int, part string"
    store.append(spark.createDataFrame([(1, None), (2, "a")], schema), str(tmp_path), "t", ["part"])
    incoming = spark.createDataFrame([(3, None), (4, "a"), (5, "b")], schema)
    store.upsert(incoming, str(tmp_path), "t", ["id"], ["id"], ["part"])
    assert {r.id for r in store.read_stored(spark, str(tmp_path), "t").collect()} == {1, 2, 3, 4, 5}


def test_today_is_the_report_day():
    assert as_date(None) == (dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=7)).date()


def test_lateness_allows_the_full_delay():
    assert watermark_delay("2 hours") == "2 hours 1 millisecond"


def test_a_payload_is_parsed_once_for_each_reading(spark):
    texts = spark.createDataFrame([('{"id": 1.50, "time_stamp": 5, "store_id": "7"}',)], "payload string")
    parsed = texts.select(parse_event(F.col("payload")).alias("event"))
    assert parsed.select("event.id", "event.time_stamp", "event.store_id").first() == ("1.50", 5, "7")
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 3


def test_only_real_numbers_ask_for_a_second_reading(spark):
    # Made-up payloads: an address, a time and a link are no numbers.
    plain = ['{"ip":"2001:db8:3e12::1","id":"a"}', '{"local_time":"2024-07-01 08:3e1"}', '{"current_url":"http://a.example:8.0/"}', '{"id": 17}']
    numbers = ['{"id":1.50}', '{"id" :\n -0}', '{"ip":"::3e1","option":[ 1e3]}', '{"id":123456789012345678}', '{"option":[{"x":1},2.5]}']
    texts = spark.createDataFrame([(t,) for t in plain + numbers], "text string")
    found = {r.text for r in texts.where(has_rewritten_number(texts["text"])).collect()}
    assert found == set(numbers)


def test_a_text_is_one_value_whatever_keys_follow_it(spark):
    # Made-up surplus, some of it shaped like the key that marks the end of a text.
    surplus = ["}", "]", "}]", "]}", ',"b":2', f',"{END_KEY}":0}} x', ',"\\u007eend~":0} x', f'}},"{END_KEY}":0']
    single = [GOOD, GOOD + " \n", f'{{"id":"{END_KEY}"}}', '{"id":"\\u00e9"}']
    texts = spark.createDataFrame([(t,) for t in [*single, *(GOOD + s for s in surplus)]], "text string")
    assert {r.text for r in texts.where(is_single_value(texts["text"])).collect()} == set(single)


def test_only_texts_with_an_unusual_number_are_searched_for_it(spark, monkeypatch):
    searched = F.raise_error(F.lit("searched")).cast("boolean")
    monkeypatch.setattr(payload, "has_rewritten_number", lambda text: searched)
    usual = '{"id": "0eafdb9d-cd2f", "time_stamp": 5, "store_id": 7, "option": [{"option_id": "201225"}]}'
    texts = spark.createDataFrame([(usual,)], "payload string")
    event = texts.select(parse_event(F.col("payload"), ("store_id", "option")).alias("event")).first().event
    assert (event.id, event.time_stamp, event.store_id) == ("0eafdb9d-cd2f", 5, "7")
