"""Reading the topic and the lookups, and the shared event pipeline.

topic records -> decode -> validate -> keep the earliest delivery per id
-> time, browser, OS and country. Every report job starts from here.
"""

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.timefns import DEFAULT_UTC_OFFSET
from vitrine.operators.decode import valid_records
from vitrine.operators.dedupe import kept_events
from vitrine.operators.enrich import ENRICHED_COLUMNS, enrich
from vitrine.sources.tables import read_table

# Payload fields the enrichment and the reports read; Spark prunes the JSON
# parse down to these.
REPORT_FIELDS = (
    "id",
    "time_stamp",
    "user_agent",
    "store_id",
    "current_url",
    "referrer_url",
    "collection",
    "product_id",
)


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def domain_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "domain_countries")


def enriched_from_records(
    records: DataFrame,
    countries: DataFrame,
    utc_offset: str = DEFAULT_UTC_OFFSET,
    fields: tuple[str, ...] = REPORT_FIELDS,
) -> DataFrame:
    """Valid events, one per id (earliest arrival), enriched.

    Besides the enriched columns the rows carry the kept record's arrival,
    partition and offset and the payload fields asked for.
    """
    kept = kept_events(valid_records(records, fields), fields)
    return enrich(kept, countries, utc_offset)


def enriched_events(
    spark: SparkSession,
    tables_dir: str,
    utc_offset: str = DEFAULT_UTC_OFFSET,
    fields: tuple[str, ...] = REPORT_FIELDS,
) -> DataFrame:
    """The enriched events of the topic dump in `tables_dir`."""
    return enriched_from_records(
        topic_records(spark, tables_dir), domain_countries(spark, tables_dir), utc_offset, fields
    )


def enriched_columns(events: DataFrame) -> DataFrame:
    """Only the columns of an enriched event, in their documented order."""
    return events.select(*ENRICHED_COLUMNS)
