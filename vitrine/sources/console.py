"""Print micro-batches to the console for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def to_console(
    stream: DataFrame,
    every: str | None = None,
    rows: int = 20,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start printing each micro-batch without truncating cells.

    `every` (such as '30 seconds') fires on a fixed processing-time interval;
    by default micro-batches run back to back.
    """
    writer = (
        stream.writeStream.format("console")
        .option("truncate", False)
        .option("numRows", rows)
        .outputMode("append")
    )
    if every:
        writer = writer.trigger(processingTime=every)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def show_batch(batch: DataFrame, rows: int = 20) -> None:
    """Print one micro-batch inside foreachBatch, cells untruncated."""
    batch.show(rows, truncate=False)
