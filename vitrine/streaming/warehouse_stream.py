"""Load the warehouse continuously from the topic stream.

Each micro-batch is a bounded DataFrame, so it goes through the same batch
load as a backfill: rejects to their table, dimensions before facts. Events
that are not stored yet are appended under the name of their micro-batch, so
no stored fact is rewritten and a replayed micro-batch replaces only its own
files. The checkpoint makes a restart resume where the last committed batch
ended. No lateness cut applies: late events are loaded too.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.decode import rejected_positions
from vitrine.plans import warehouse
from vitrine.sources import store


def start_warehouse_load(
    records: DataFrame,
    countries: DataFrame,
    root: str,
    checkpoint: str,
    hourly: bool = False,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start loading every micro-batch of topic records into the warehouse at `root`."""
    countries = store.materialize(countries)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            # The query's id lives in its checkpoint: a restart keeps it, a new stream has another.
            query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            warehouse.load_records(batch, countries, root, hourly, load=f"{query_id}-{batch_id}")

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def start_reject_quarantine(records: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start storing rejected records with their reason; bad payloads never stop the stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with store.temporary_tables(batch.sparkSession):
            rejected = store.materialize(rejected_positions(batch))
            if not rejected.isEmpty():
                warehouse.load_rejects(rejected, root)

    return records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()
