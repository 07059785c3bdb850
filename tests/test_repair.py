"""Gaps between a topic and its store: found, loaded, and gone afterwards."""

import json

import pytest

from vitrine.operators import offsets
from vitrine.plans import repair
from vitrine.plans.events import topic_records
from vitrine.plans.warehouse_jobs import merge_landed_events_job
from vitrine.schema import EVENT_FIELDS
from vitrine.sources import store
from vitrine.sources.tables import read_table

POSITION = "topic string, partition int, offset bigint"


def plain_gaps(positions):
    gaps, last = [], None
    for topic, partition, offset, loaded in sorted(positions):
        if loaded:
            last = None
        elif last and last[:2] == [topic, partition]:
            last[3:] = offset, last[4] + 1
        else:
            last = [topic, partition, offset, offset, 1]
            gaps.append(last)
    return sorted(map(tuple, gaps))


@pytest.mark.parametrize("block", [1, 3, 10, 1000])
def test_gaps_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(offsets, "BLOCK_OFFSETS", block)
    positions = [("t", p, o, (o * o + p) % 7 in (1, 2) and not 30 < o < 60) for p in range(3) for o in range(100) if o % 5]
    positions += [("u", 0, o, False) for o in range(0, 40, 13)] + [("u", 1, 5, True)]
    got = offsets.offset_gaps(spark.createDataFrame(positions, f"{POSITION}, loaded boolean"))
    assert sorted(map(tuple, got.collect())) == plain_gaps(positions)


@pytest.mark.parametrize("few", [0, 200])
def test_only_records_in_ranges_are_read(spark, monkeypatch, few):
    monkeypatch.setattr(offsets, "FILTER_RANGES", few)
    monkeypatch.setattr(offsets, "BLOCK_OFFSETS", 10)
    records = spark.createDataFrame([("t", p, o, f"{p}-{o}") for p in range(2) for o in [*range(60), 7]], f"{POSITION}, value string")
    ranges = [("t", 0, 3, 3), ("t", 0, 5, 31), ("t", 1, 0, 9), ("t", 1, 40, 40), ("t", 1, 42, 99), ("u", 0, 0, 99)]
    table = spark.createDataFrame(ranges, "topic string, partition int, first_offset bigint, last_offset bigint")
    got = sorted(r.value for r in offsets.records_in_ranges(records, table).collect())
    assert got == sorted(
        r.value for r in records.collect() if any((r.topic, r.partition) == (t, p) and a <= r.offset <= b for t, p, a, b in ranges)
    )
    options = offsets.broker_range_options(table)
    assert json.loads(options["assign"]) == {"t": [0, 1], "u": [0]}
    assert json.loads(options["startingOffsets"])["t"] == {"0": 3, "1": 0}
    assert json.loads(options["endingOffsets"])["t"] == {"0": 32, "1": 100}


def test_repair_gives_the_full_table_back(spark, tables_root, tmp_path):
    folder, root = f"{tables_root}/odd", str(tmp_path)
    records = topic_records(spark, folder)
    before = read_table(spark, folder, "landed_events").select(*EVENT_FIELDS, "loaded_at")
    store.overwrite(before, root, "landed_events")
    gaps = repair.repair_stored_events(records, root)
    assert gaps.count() > 0
    after = store.read_stored(spark, root, "landed_events")
    columns = [c for c in before.columns if c != "option"]  # maps can't be compared as rows
    assert before.select(columns).exceptAll(after.select(columns)).count() == 0
    added = after.count() - before.count()
    ids = {r.id for r in merge_landed_events_job(spark, folder).select("id").collect()}
    known = {r.id for r in before.select("id").collect()}
    assert {r.id for r in after.select("id").collect()} == ids and added == len(ids - known)
    assert repair.repair_stored_events(records, root).count() == 0
    assert store.read_stored(spark, root, "landed_events").count() == before.count() + added


def test_a_removed_range_is_found(spark, tables_root, tmp_path):
    folder, root = f"{tables_root}/odd", str(tmp_path)
    records = topic_records(spark, folder)
    store.overwrite(read_table(spark, folder, "landed_events").select(*EVENT_FIELDS, "loaded_at").limit(0), root, "landed_events")
    repair.repair_stored_events(records, root)
    full = store.read_stored(spark, root, "landed_events")
    lost = records.where("partition = 1 and offset between 20 and 45")
    lost_ids = repair.valid_records(lost, ("id",)).selectExpr("event.id AS id").distinct()
    store.overwrite(full.join(lost_ids, "id", "left_anti").select(full.columns), root, "damaged")
    gaps = repair.repair_stored_events(records, root, "damaged")
    assert {(r.partition, r.first_offset >= 20, r.last_offset <= 45) for r in gaps.where("partition = 1 and records > 3").collect()} == {(1, True, True)}
    repaired = store.read_stored(spark, root, "damaged")
    key = lambda row: (row.id, row.time_stamp, row.current_url, row.loaded_at)
    assert sorted(map(repr, map(key, repaired.collect()))) == sorted(map(repr, map(key, full.collect())))
