"""Intermediate tables: planned by their real size, deleted when their block ends."""

import os

from pyspark.sql import functions as F

from vitrine.plans import warehouse_jobs
from vitrine.sources import store


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_stored_rows_are_planned_by_their_own_size(spark):
    few = spark.range(10)
    many = few.select("id", F.explode(F.sequence(F.lit(1), F.lit(20_000))).alias("n"), F.uuid().alias("text"))
    size = store.materialize(many)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size > 200_000 * 16


def test_temporary_tables_are_deleted_and_others_stay(spark):
    kept = store.materialize(spark.range(3))
    with store.temporary_tables(spark):
        outer = _folder(store.materialize(spark.range(4)))
        with store.temporary_tables(spark):
            inner = _folder(store.materialize(spark.range(5)))
        assert os.path.exists(outer) and not os.path.exists(inner)
    assert not os.path.exists(outer)
    assert kept.count() == 3


def test_first_rows_of_a_table_are_only_merged_where_keys_repeat(spark, tmp_path, monkeypatch):
    merged = []
    first_rows = store.first_rows
    monkeypatch.setattr(store, "first_rows", lambda *args: merged.append(args) or first_rows(*args))
    rows = spark.createDataFrame([("a", 0, 2), ("a", 1, 3), (None, 0, 4)], "id string, pos int, arrival int")
    store.upsert(rows, str(tmp_path), "different", ["id", "pos"], ["arrival"])
    assert not merged
    assert store.read_stored(spark, str(tmp_path), "different").count() == 3
    twice = rows.union(spark.createDataFrame([(None, 0, 1)], rows.schema))
    store.upsert(twice, str(tmp_path), "repeated", ["id", "pos"], ["arrival"])
    assert sorted(r.arrival for r in store.read_stored(spark, str(tmp_path), "repeated").collect()) == [1, 2, 3]


def test_a_merge_sets_aside_only_the_rows_that_stay(spark, tmp_path, monkeypatch):
    schema = "id string, product_id string, loaded_at timestamp"
    day = lambda number: F.expr(f"timestamp'2024-07-0{number} 00:00:00'")
    rows = lambda *values: spark.createDataFrame([(i, p) for i, p, _ in values], "id string, product_id string").withColumn(
        "loaded_at", F.element_at(F.array(*[day(d) for _, _, d in values]), F.col("product_id").cast("int"))
    )
    stored = rows(("a", "1", 1), ("a", "2", 3), ("a", "3", 2), ("b", "4", 5), (None, "5", 1), (None, "6", 2))
    topic = rows(("b", "1", 1), ("c", "2", 1))
    assert stored.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    store.overwrite(stored, str(tmp_path), "landed_events")
    aside = []
    materialize = store.materialize
    monkeypatch.setattr(store, "materialize", lambda df: aside.append(df.count()) or materialize(df))
    for _ in range(2):
        warehouse_jobs.merge_events(topic, str(tmp_path))
        got = store.read_stored(spark, str(tmp_path), "landed_events").select("id", "product_id").collect()
        assert {tuple(r) for r in got} == {("a", "2"), ("b", "1"), ("c", "2"), (None, "6")} and len(got) == 4
    assert aside == [2, 2]
