"""Reading raw deliveries with their declared schemas."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.schemas import RAW_SCHEMAS

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing = threading.Lock()


def table_path(source_dir: str, name: str) -> str:
    """Location of one raw table inside a delivery folder (``<dir>/<name>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, source_dir: str, name: str) -> dict[str, str]:
    """Where a file stream finds one table: its own folder of part files, or its one file among others."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return {"source": table_path(source_dir, name)}
    return {"source": source_dir, "file_glob": f"{name}.parquet"}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference, no sampling)."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(source_dir, name))
    return df.select(*[f.name for f in schema.fields])


def read_folders(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table that has a folder per server.

    By default Spark lists such folders with one task each, which takes longer than reading them; here a
    few tasks per core share them.  Folders are listed before this returns, so the session's setting is put back.
    """
    with _listing:
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
        try:
            return spark.read.schema(schema).parquet(path)
        finally:
            spark.conf.set(LISTING_TASKS, before)


def read_server_tables(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Union of one-table-per-server inputs stored as ``<folder>/server_id=N/``; each row's server comes from its table's folder."""
    schema = RAW_SCHEMAS[name]
    return read_folders(spark, folder, schema).select(*schema.names)
