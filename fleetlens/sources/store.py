"""The fleet store: Parquet tables under one root, log tables partitioned by server.

Layout (``root`` is any Hadoop-compatible path)::

    root/servers/v<n>/                registry: the newest complete version counts
    root/event_types/v<n>/            event-type names, versioned alike
    root/<log table>/batch=B/server_id=N/  accepted rows, sorted by event time
    root/quarantine/<table>/          rejected rows with their reasons
    root/alerts/alert_type=T/         alerts, one folder per alert kind
    root/hourly_rollup/v<n>/          requests and errors per server-hour, versioned alike

Log files are rebalanced on ``server_id`` and sorted by time before the write,
so a task writes into few server folders and row groups cover narrow time
spans; Parquet min/max statistics then let time filters skip row groups, and a
server scan opens only that server's folders.  A delivery's servers share one
parent folder: the job that commits a delivery moves each server's folder into
it, and would otherwise have to make a parent for every one of them in turn.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fleetlens import schemas
from fleetlens.schemas import LogTable
from fleetlens.sources.tables import read_folders


#: Small tables that are replaced whole, as a new version.
VERSIONED = ("servers", "event_types", "hourly_rollup")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same run."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def quarantine_schema(table_schema: StructType) -> StructType:
    return StructType(list(table_schema.fields) + [StructField("reasons", ArrayType(StringType()), True)])


class MissingTableError(LookupError):
    """A table that every job needs was never stored, or its files are gone."""


class FleetStore:
    """Read and write the fleet's tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: dict[str, list[str]] = {}

    # ------------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def staging_path(self, name: str) -> str:
        return f"{self.root}/_staging/{name}/{uuid.uuid4().hex}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    # ------------------------------------------------------------------ reads
    def _read(self, path: str, schema: StructType) -> DataFrame:
        cols = [f.name for f in schema.fields]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return read_folders(self.spark, path, schema).select(*cols)

    def read(self, name: str) -> DataFrame:
        """A stored table with its declared schema; empty when never written."""
        if name in VERSIONED:
            return self._read(self.newest(name) or self.path(name), _schema_of(name))
        if name == "alerts" and self.exists("withdrawn_alerts"):
            gone = self.spark.read.parquet(self.path("withdrawn_alerts")).distinct()
            return self._read(self.path(name), schemas.ALERTS).join(gone, ["alert_id", "details"], "left_anti") \
                .select(*[f.name for f in schemas.ALERTS.fields])
        return self._read(self.path(name), _schema_of(name))

    def registry(self) -> DataFrame:
        """The stored servers; an error without any, since every log row would then be rejected."""
        if not self.newest("servers"):
            raise MissingTableError(f"{self.path('servers')} holds no complete server registry")
        return self.read("servers")

    def newest(self, name: str) -> str | None:
        """Folder of the newest complete version of a small table; an interrupted write has no success mark."""
        fs, folder = _hadoop_path(self.spark, self.path(name))
        if not fs.exists(folder):
            return None
        done = [str(f.getPath()) for f in fs.listStatus(folder)
                if f.getPath().getName().startswith("v") and path_exists(self.spark, f"{f.getPath()}/_SUCCESS")]
        return max(done, default=None)

    def read_small(self, name: str) -> DataFrame | None:
        """The newest version of a small derived table, or None before its first write."""
        folder = self.newest(name)
        return self.spark.read.parquet(folder) if folder else None

    def read_quarantine(self, name: str) -> DataFrame:
        return self._read(self.quarantine_path(name), quarantine_schema(_schema_of(name)))

    def scan_server(self, name: str, server_id: int | None = None) -> DataFrame:
        """One server's rows of a log table, listing and reading only its folders.

        The scan opens ``server_id=N`` of each delivery with the table root as
        base path, so the server column comes from the folder name and the other
        servers' folders are never listed; with thousands of servers a plain
        partition filter would still list every folder before pruning.
        ``server_id=None`` reads every server.
        """
        if server_id is None:
            return self.read(name)
        schema = _schema_of(name)
        folders = f"{self.path(name)}/*=*/server_id={int(server_id)}"
        fs, pattern = _hadoop_path(self.spark, folders)
        if not fs.globStatus(pattern):
            return self.spark.createDataFrame([], schema)
        df = (self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(folders)
              .select(*[f.name for f in schema.fields]))
        return df.where(F.col("server_id") == F.lit(server_id))

    def read_batches(self, table: LogTable, batch_col: str) -> DataFrame:
        """All stored rows of a log table with the delivery that each came in."""
        schema = StructType([*table.schema.fields, StructField(batch_col, StringType())])
        return read_folders(self.spark, self.path(table.name), schema)

    # ------------------------------------------------------------------ writes
    @staticmethod
    def _by_server(df: DataFrame, table: LogTable) -> DataFrame:
        """Rows grouped so each write task covers few servers, files sorted by time.

        A rebalance on ``server_id`` sends a server's rows to one task unless
        adaptive execution finds that partition skewed, in which case it is
        split across tasks; small partitions are coalesced.  Unlike a range
        partitioning it needs no sampling pass over the input.
        """
        return df.hint("rebalance", "server_id").sortWithinPartitions("server_id", table.time_col)

    def write_batch(self, df: DataFrame, table: LogTable, batch_col: str, batch: str, whole: bool = True) -> None:
        """Write one delivery's rows to ``<table>/<batch_col>=<batch>/server_id=N/``.

        Dynamic partition overwrite replaces only this delivery's folders.
        Those that an earlier run of it filled and that get no rows now are
        overwritten with none, so a rerun leaves nothing of the run before,
        unless ``df`` holds only some servers of the delivery (``whole=False``).
        """
        before = self._batch_files(table.name, batch_col, batch) if whole else {}
        (self._by_server(df.select(*table.columns), table)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("server_id").parquet(f"{self.path(table.name)}/{batch_col}={batch}"))
        if not before:
            return
        after = self._batch_files(table.name, batch_col, batch)
        none = self.spark.createDataFrame([], StructType([f for f in table.schema.fields if f.name != "server_id"]))
        for folder, files in before.items():
            if after.get(folder) == files:
                none.write.mode("overwrite").parquet(folder)

    def _batch_files(self, name: str, batch_col: str, batch: str) -> dict[str, set[str]]:
        """The data files of one delivery in each server's folder, at most one folder a server."""
        fs, pattern = _hadoop_path(self.spark, f"{self.path(name)}/{batch_col}={batch}/server_id=*/*.parquet")
        found: dict[str, set[str]] = {}
        for file in fs.globStatus(pattern) or ():
            found.setdefault(str(file.getPath().getParent()), set()).add(file.getPath().getName())
        return found

    def overwrite_small(self, df: DataFrame, name: str) -> None:
        """Replace a small table by its next version, whatever the current one holds.

        Readers take the newest complete version, so an interrupted write
        changes nothing and the old version can be an input of ``df``.  Of the
        versions that this object wrote, the last three stay.
        """
        written = self._write_aside(df, name)
        while not self._publish(written, name, self._next_version(name)):
            pass

    def update_small(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace a small table by ``change`` of its newest version.

        When another writer publishes a version in the meantime, the change is
        made again on that one, so concurrent updates all take effect.
        """
        while True:
            number = self._next_version(name)
            written = self._write_aside(change(self.read(name)), name)
            if self._publish(written, name, number):
                return
            remove_own_path(self.spark, written)

    def _next_version(self, name: str) -> int:
        fs, folder = _hadoop_path(self.spark, self.path(name))
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n[1:]) for n in names if n.startswith("v")), default=0) + 1

    def _write_aside(self, df: DataFrame, name: str) -> str:
        """Write a version under a name that readers skip."""
        path = f"{self.path(name)}/_new-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def _publish(self, written: str, name: str, number: int) -> bool:
        """Rename a written folder to version ``number``; False, and the folder stays, if that number is taken.

        Where the version exists already, a rename moves the folder into it (readers skip it there), so it is moved back.
        """
        path = f"{self.path(name)}/v{number:012d}"
        if self._next_version(name) != number:
            return False
        fs, source = _hadoop_path(self.spark, written)
        _, target = _hadoop_path(self.spark, path)
        if not fs.rename(source, target):
            return False
        _, inside = _hadoop_path(self.spark, f"{path}/{source.getName()}")
        if fs.exists(inside):
            fs.rename(inside, source)
            return False
        made = self._made.setdefault(name, [])
        made.append(path)
        while len(made) > 3:
            remove_own_path(self.spark, made.pop(0))
        return True

    def purge(self, table: LogTable, batch_col: str, cutoff: str) -> DataFrame:
        """Remove a log table's rows from before ``cutoff``; returns removed and kept rows per server.

        Deliveries that hold such rows are written anew without them, all in one job, and then take the places of the
        old ones, so the work does not grow with the servers that have no row left.  A delivery that an interrupted run
        had moved away but not yet replaced is put back by the next one, so no row to keep is lost.
        """
        time, aside = F.col(table.time_col), self.path(f"_purges/{table.name}")
        expired = time < F.lit(cutoff).cast("timestamp_ntz")
        self._put_back(table, f"{aside}/old")
        counts = self.staging_path(f"purge_counts/{table.name}")
        stored = self.read_batches(table, batch_col)
        (stored.groupBy("server_id", batch_col)
         .agg(F.count_if(expired).alias("removed_rows"), F.count_if(~expired).alias("kept_rows"),
              F.min(F.when(~expired, time)).alias("oldest_kept")).write.parquet(counts))
        found = self.spark.read.parquet(counts)
        old = sorted(r[batch_col] for r in found.where("removed_rows > 0").select(batch_col).distinct().collect())
        if old:
            # Stored files hold one server each, so the rows need no shuffle to be written by server again.
            number = F.array_position(F.lit(old), F.col(batch_col)).alias("_delivery")
            (stored.where(F.col(batch_col).isin(old) & ~expired).select(*table.columns, number)
             .sortWithinPartitions("_delivery", "server_id", table.time_col)
             .write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("_delivery", "server_id").parquet(f"{aside}/new"))
            self._overwrite_parts(table, {f"{batch_col}={batch}": f"{aside}/new/_delivery={i}" for i, batch in enumerate(old, 1)}, f"{aside}/old")
        return found.groupBy("server_id").agg(*[F.sum(c).alias(c) for c in ("removed_rows", "kept_rows")], F.min("oldest_kept").alias("oldest_kept"))

    def _overwrite_parts(self, table: LogTable, parts: dict[str, str], old: str) -> None:
        """Replace folders of a log table by those given for them, or by none where no row was written; ``old`` takes them until then."""
        self._overwrite_with_none(old)
        for name, written in parts.items():
            self._move(f"{self.path(table.name)}/{name}", f"{old}/{name}")
            if path_exists(self.spark, written):
                self._move(written, f"{self.path(table.name)}/{name}")
        self._overwrite_with_none(old)

    def _put_back(self, table: LogTable, old: str) -> None:
        """Return the folders that ``_overwrite_parts`` had moved to ``old``, but not replaced, when it was interrupted."""
        fs, place = _hadoop_path(self.spark, old)
        for name in [f.getPath().getName() for f in fs.listStatus(place) if f.isDirectory()] if fs.exists(place) else []:
            if not path_exists(self.spark, f"{self.path(table.name)}/{name}"):
                self._move(f"{old}/{name}", f"{self.path(table.name)}/{name}")

    def _move(self, source: str, target: str) -> None:
        fs, path = _hadoop_path(self.spark, source)
        if not fs.rename(path, _hadoop_path(self.spark, target)[1]):
            raise OSError(f"{source} could not be moved to {target}")

    def _overwrite_with_none(self, folder: str) -> None:
        self.spark.createDataFrame([], "none int").write.mode("overwrite").parquet(folder)

    def upsert_rollup(self, fresh: DataFrame, as_of: str | None = None,
                      replace: DataFrame | None = None) -> None:
        """Replace rollup rows by ``(server_id, hour_bucket)``; stored keys absent from ``fresh`` stay.

        ``replace`` optionally lists further keys whose stored rows are dropped
        (hours that a recount found empty).

        The rollup is replaced by its next version in few files, since a refresh
        touches most servers and each has only few rows.
        """
        key = ["server_id", "hour_bucket"]
        cols = [f.name for f in schemas.HOURLY_ROLLUP.fields]
        if as_of is not None:
            fresh = fresh.withColumn("last_refreshed", F.lit(as_of).cast("timestamp_ntz"))
        rest = F.struct(*[c for c in cols if c not in key])

        def upsert(existing: DataFrame) -> DataFrame:
            if replace is not None:
                existing = existing.join(replace.select(*key), key, "left_anti")
            # Stored and fresh rows meet in one aggregate, so the fresh ones are computed once.
            both = existing.select(*key, rest.alias("_row"), F.lit(0).alias("_fresh")).unionByName(
                fresh.select(*key, rest.alias("_row"), F.lit(1).alias("_fresh")))
            merged = both.groupBy(*key).agg(F.max_by("_row", "_fresh").alias("_row")).select(*key, "_row.*").select(*cols)
            return merged.sortWithinPartitions(*key)

        self.update_small("hourly_rollup", upsert)

    def append_alerts(self, new: DataFrame) -> None:
        """Append alerts whose ``alert_id`` is not stored yet.

        The id is a natural key (kind, server and the event it came from), so a
        rerun over the same events finds every id stored and writes nothing.
        Appending to a folder that the anti join reads is safe: the file list
        is fixed when the job is planned and new files appear only at commit.
        """
        cols = [f.name for f in schemas.ALERTS.fields]
        stored_ids = self.read("alerts").select("alert_id")
        fresh = new.select(*cols).join(stored_ids, "alert_id", "left_anti")
        fresh.write.mode("append").partitionBy("alert_type").parquet(self.path("alerts"))

    def withdraw_alerts(self, gone: DataFrame) -> None:
        """Hide stored alerts whose event a preferred version has replaced; their files stay as written."""
        gone.select("alert_id", "details").write.mode("append").parquet(self.path("withdrawn_alerts"))


def _schema_of(name: str) -> StructType:
    if name in schemas.RAW_SCHEMAS:
        return schemas.RAW_SCHEMAS[name]
    if name == "alerts":
        return schemas.ALERTS
    if name == "hourly_rollup":
        return schemas.HOURLY_ROLLUP
    raise KeyError(name)
