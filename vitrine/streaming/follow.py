"""Watch the live topic: decode every message and print each micro-batch."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.decode import decode_events
from vitrine.sources.console import to_console
from vitrine.sources.topic import read_topic_stream


def follow_topic(
    spark: SparkSession,
    options: dict[str, str] | None = None,
    path: str | None = None,
    every: str | None = None,
    rows: int = 20,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start printing the decoded events of a topic; call awaitTermination() to run until stopped.

    `options` are broker options, passed to Kafka's source as they are; without
    them the record files that arrive in the folder `path` are read. The first
    `rows` events of each micro-batch are printed.
    """
    return to_console(decode_events(read_topic_stream(spark, options, path)), every, rows, checkpoint)
