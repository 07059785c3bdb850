"""Topic readers, the arrival-ordered replay and the console sink."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import multiset
from vitrine.session import checkpoint_dir
from vitrine.sources.console import to_console
from vitrine.sources.replay import TopicReplay
from vitrine.sources.tables import table_path
from vitrine.sources.topic import read_topic_batch, read_topic_stream


def test_topic_reader_needs_brokers_or_files(spark):
    with pytest.raises(ValueError):
        read_topic_stream(spark)
    with pytest.raises(ValueError):
        read_topic_batch(spark, options={})


def test_replay_slices_cover_every_record_once_in_arrival_order(spark, tables_root):
    tables_dir = os.path.join(tables_root, "odd")
    records = read_topic_batch(spark, path=table_path(tables_dir, "topic_records"))
    landing = f"{checkpoint_dir(spark)}/replay-{uuid.uuid4().hex[:8]}"
    replay = TopicReplay(records, landing, slices=4)
    assert replay.count == 4
    ranges = []
    for index in range(replay.count):
        replay.land(index)
        part = spark.read.parquet(f"{landing}/slice-{index:05d}")
        ranges.append(part.agg(F.min("timestamp"), F.max("timestamp")).first())
    landed = spark.read.parquet(f"{landing}/*")
    assert multiset(landed.collect()) == multiset(records.collect())
    for before, after in zip(ranges, ranges[1:]):
        assert before[1] < after[0]


def test_console_sink_prints_a_stream(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    records = read_topic_batch(spark, path=table_path(tables_dir, "topic_records"))
    replay = TopicReplay(records, f"{checkpoint_dir(spark)}/console-{uuid.uuid4().hex[:8]}", slices=1)
    replay.land(0)
    stream = replay.stream(spark)
    query = to_console(stream.select(F.col("value").cast("string")), rows=2)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.exception() is None


def test_an_unfinished_slice_never_shows_in_the_landing_folder(spark, tmp_path):
    # Made-up records, one of which cannot be written.
    rows = spark.range(0, 8, 1, 4).select(F.timestamp_seconds("id").alias("timestamp"), F.col("id").alias("offset"))
    broken = rows.withColumn("value", F.when(F.col("offset") == 7, F.raise_error(F.lit("lost"))).otherwise(F.lit("{}")))
    with pytest.raises(Exception, match="lost"):
        TopicReplay(broken, f"{tmp_path}/landing", slices=1).land(0)
    assert not os.path.exists(f"{tmp_path}/landing/slice-00000")
    TopicReplay(rows, f"{tmp_path}/landing", slices=1).land(0)
    TopicReplay(rows, f"{tmp_path}/landing", slices=1).land(0)
    assert spark.read.parquet(f"{tmp_path}/landing/*").count() == 8


def test_the_dump_is_read_once_for_all_slices(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 60, 1, 3).select(F.timestamp_seconds("id").alias("timestamp"), F.col("id").alias("offset"))
    replay = TopicReplay(rows, f"{tmp_path}/landing", slices=6)
    replay.records = rows.mapInArrow(counted, rows.schema)
    for index in range(replay.count):
        replay.land(index)
        landed = spark.read.parquet(f"{tmp_path}/landing/*")
        assert landed.columns == rows.columns
        assert landed.where(~replay.slice_condition(index)).count() < landed.count() <= 60
    assert landed.count() == 60 and read.value == 60


def test_a_slice_without_records_lands_too(spark, tmp_path):
    rows = spark.range(5).select(F.timestamp_seconds(F.lit(7)).alias("timestamp"), F.col("id").alias("offset"))
    replay = TopicReplay(rows, f"{tmp_path}/landing", slices=3)
    for index in range(replay.count):
        replay.land(index)
    assert replay.count == 2 and spark.read.parquet(f"{tmp_path}/landing/*").count() == 5
