"""Finding and loading what a store missed of its topic.

After an outage or a lost checkpoint nobody knows which records were stored.
The positions of the topic are compared with the stored ids, and only the
offset ranges that turn out to be missing are loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.decode import valid_records
from vitrine.operators.dedupe import kept_events
from vitrine.operators.offsets import PARTITION, offset_gaps, records_in_ranges
from vitrine.plans.events import topic_records
from vitrine.schema import EVENT_FIELDS
from vitrine.session import work_dir
from vitrine.sources import store
from vitrine.sources.tables import read_table


def stored_event_gaps(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Offset ranges whose valid records have no stored event; rejected records don't matter."""
    positions = valid_records(records, ("id",)).select(*PARTITION, "offset", F.col("event.id").alias("id")).distinct()
    known = stored.select("id", F.lit(True).alias("loaded")).distinct()
    judged = positions.join(known, "id", "left").select(*PARTITION, "offset", F.coalesce("loaded", F.lit(False)).alias("loaded"))
    return offset_gaps(store.materialize(judged))


def repair_stored_events(records: DataFrame, root: str, name: str = "landed_events") -> DataFrame:
    """Load the records of all gaps into a stored event table and return the gaps.

    Each missing id is added once, from its earliest arrival; stored rows stay
    as they are. A second run finds no gap and adds nothing. The rows are added
    in one write, so a run that is stopped can simply be repeated.
    """
    stored = store.read_stored(records.sparkSession, root, name)
    gaps = store.materialize(stored_event_gaps(records, stored))
    if not gaps.isEmpty():
        missed = kept_events(valid_records(records_in_ranges(records, gaps)), EVENT_FIELDS)
        store.append(missed.select(*EVENT_FIELDS, F.col("arrival").alias("loaded_at")), root, name)
    return gaps


def repair_offset_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the offset ranges that the stored events lack, and load them."""
    root = work_dir(spark, "repair")
    store.overwrite(read_table(spark, tables_dir, "landed_events").select(*EVENT_FIELDS, "loaded_at"), root, "landed_events")
    gaps = repair_stored_events(topic_records(spark, tables_dir), root)
    return gaps.select("partition", "first_offset", "last_offset", "records")
