"""Intermediate tables of one run, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import run_root


class Staging:
    """Writes intermediate results as Parquet and hands back a scan of them.

    A staged table survives a lost executor, is computed once however often it
    is read, and gives the planner its true size, so that small sides are
    broadcast and skewed joins can be split.  The tables lie below
    ``spark.checkpoint.dir``, in a folder of their own for each run, because
    lazy results still read them after the operator returns.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = run_root(spark, purpose)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer reads."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
