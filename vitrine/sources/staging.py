"""Intermediate tables of one job, stored where every executor can read them.

A staged table cuts the plan behind it: what was computed is read back instead
of being computed again, also when an executor is lost. Tables lie as Parquet
in a new folder under the session's shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import work_dir


class Staging:
    """Stores tables for one run; knows, and can delete, only what it stored itself."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._paths: dict[int, str] = {}
        self._stored = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write the rows and return them as read back from storage."""
        path = f"{self.root}/{self._stored}"
        self._stored += 1
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this object saved and that no later step reads."""
        path = self._paths.pop(id(stored), None)
        if path is None:
            return
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
