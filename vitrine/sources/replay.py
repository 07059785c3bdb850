"""Replay a topic dump as a live stream, in arrival order.

The dump is cut into slices along the broker timestamp; slice after slice is
moved into a landing folder that a file stream reads, and each slice is
processed before the next one lands. Records with the same timestamp share
a slice, so the stream sees the topic in the order it arrived. The dump is
read once for all slices, which wait beside the landing folder.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.sources.topic import read_topic_stream


class TopicReplay:
    """Lands a dump of topic records into `landing` slice by slice."""

    def __init__(self, records: DataFrame, landing: str, slices: int = 6):
        self.records = records
        self.landing = landing.rstrip("/")
        self.slices = max(1, slices)
        arrival = F.unix_micros("timestamp")
        self._arrival = arrival
        probabilities = [i / self.slices for i in range(1, self.slices)]
        bounds = (
            records.select(arrival.alias("t")).approxQuantile("t", probabilities, 0.001)
            if probabilities
            else []
        )
        self.bounds = sorted(set(int(b) for b in bounds))
        # Folder of the slices that have not landed yet, once they are written.
        self._waiting: str | None = None

    def slice_condition(self, index: int) -> F.Column:
        cond = F.lit(True)
        if index > 0 and index - 1 < len(self.bounds):
            cond = cond & (self._arrival >= F.lit(self.bounds[index - 1]))
        if index < len(self.bounds):
            cond = cond & (self._arrival < F.lit(self.bounds[index]))
        return cond

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def _write_slices(self) -> str:
        """Write every slice to a folder of its own, reading the dump once."""
        number = F.lit(len(self.bounds))
        for index in reversed(range(len(self.bounds))):
            number = F.when(self.slice_condition(index), F.lit(index)).otherwise(number)
        waiting = f"{self.landing}-arriving-{uuid.uuid4().hex[:12]}"
        self.records.withColumn("_slice", number).write.partitionBy("_slice").parquet(waiting)
        return waiting

    def land(self, index: int) -> None:
        """Move a slice into the landing folder in whole.

        A running stream would otherwise take the first files of a slice while the
        others are still on their way, and need several micro-batches for it.
        """
        name = f"slice-{index:05d}"
        spark = self.records.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path
        landed = path(f"{self.landing}/{name}")
        files = landed.getFileSystem(spark._jsc.hadoopConfiguration())
        rows = self.records.where(self.slice_condition(index))
        if files.exists(landed):
            rows.write.mode("overwrite").parquet(landed.toString())
            return
        if self._waiting is None:
            self._waiting = self._write_slices()
        arriving = path(f"{self._waiting}/_slice={index}")
        if not files.exists(arriving):  # a slice without records has no folder yet
            rows.write.parquet(arriving.toString())
        files.mkdirs(landed.getParent())
        if not files.rename(arriving, landed):
            raise OSError(f"{arriving.toString()} could not be moved to {landed.toString()}")

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_topic_stream(spark, path=f"{self.landing}/*")

    def run(
        self,
        start: Callable[[], StreamingQuery],
        stop_after: int | None = None,
    ) -> None:
        """Land every slice and process it; with stop_after, stop the query after that
        slice, or the last but one, and start a fresh one from the same checkpoint for the rest."""
        if stop_after is not None:
            if self.count < 2:
                raise ValueError("a restart needs records of two arrival times at least")
            stop_after = min(stop_after, self.count - 2)
        self.land(0)
        query = start()
        try:
            query.processAllAvailable()
            for index in range(1, self.count):
                if stop_after is not None and index - 1 == stop_after:
                    query.stop()
                    query = start()
                self.land(index)
                query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()
