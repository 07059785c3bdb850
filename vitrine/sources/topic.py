"""The page-event topic, from Kafka or from files laid out like Kafka records.

With broker options ('kafka.bootstrap.servers' and the rest, passed through
unchanged) the topic is read with Spark's Kafka source. Without them, a
folder of Parquet files holding Kafka's record columns stands in for the
topic, which is how dumps and landing folders are replayed. Credentials
travel only inside the options and are never logged.
"""

from pyspark.sql import DataFrame, SparkSession

from vitrine.schema import DEFAULT_TOPIC, RECORD_SCHEMA


def _kafka_options(options: dict[str, str]) -> dict[str, str]:
    opts = dict(options)
    if not any(k in opts for k in ("subscribe", "subscribePattern", "assign")):
        opts["subscribe"] = DEFAULT_TOPIC
    return opts


def read_topic_stream(
    spark: SparkSession,
    options: dict[str, str] | None = None,
    path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of topic records (Kafka's seven columns)."""
    if options and "kafka.bootstrap.servers" in options:
        return spark.readStream.format("kafka").options(**_kafka_options(options)).load()
    if path is None:
        raise ValueError("give broker options or a folder of record files")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_topic_batch(
    spark: SparkSession, options: dict[str, str] | None = None, path: str | None = None
) -> DataFrame:
    """Every record of the topic as a bounded batch, from the earliest offsets to the latest."""
    if options and "kafka.bootstrap.servers" in options:
        opts = _kafka_options(options)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load()
    if path is None:
        raise ValueError("give broker options or a record dump")
    return spark.read.schema(RECORD_SCHEMA).parquet(path)
