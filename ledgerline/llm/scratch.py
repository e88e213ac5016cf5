"""Intermediate tables of one run, in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import scratch_dir, ship_package


class Scratch:
    """A new folder below ``spark.checkpoint.dir`` for one run's intermediate tables.

    Written tables cut long plans and survive lost executors.  ``drop`` frees a
    table that a later one replaces; a result may still read the others.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_dir(spark, purpose)
        self._written: set[str] = set()
        ship_package(spark)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as table ``name`` and read back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote."""
        path = f"{self.root}/{name}"
        if path in self._written:
            self._written.remove(path)
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
