"""Ingest jobs: validate a delivery and store it, then keep the derived tables current.

A *delivery* is a folder of raw tables (``<dir>/<table>.parquet``).  Each
delivery is written under its own ``batch=<id>`` folder, which holds a folder
per server, with dynamic partition overwrite, and keys are checked only against
rows of *other* deliveries.  Rerunning a delivery, or restarting it after a
failed step, therefore recomputes exactly the same rows and overwrites exactly
the same folders: the store ends in the same state and never holds a key twice.
"""

from __future__ import annotations

import datetime
import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import loading, security, sessions, traffic, validate
from fleetlens.operators.validate import with_accepted
from fleetlens.schemas import LOG_TABLES, LogTable
from fleetlens.session import run_root
from fleetlens.sources.store import FleetStore, path_exists, quarantine_schema
from fleetlens.sources.tables import read_raw, read_server_tables, table_path

BATCH_COL = "batch"
#: Log tables whose rows expire.
EXPIRING = ("metrics", "app_logs", "security_logs", "production_logs")
READMISSIONS = "server_id long, quarantined_rows long, readmitted_rows long, remaining_rows long"
PURGES = "table_name string, server_id long, removed_rows long, kept_rows long, oldest_kept timestamp_ntz"


def delivery_id(spark: SparkSession, source_dir: str, name: str) -> str:
    """A stable id of one table's files in a delivery: names, sizes and modification times.

    Rerunning a delivery lands in the same batch folders; new files under a
    path used before are a new delivery.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    files = []
    while found.hasNext():
        file = found.next()
        files.append((file.getPath().getName(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:16]


class RejectedRowsError(ValueError):
    """A strict ingest found rows breaking the table's rules; nothing was written."""

    def __init__(self, table_name: str, counts: dict[str, int]):
        self.table_name = table_name
        self.counts = counts
        super().__init__(f"{table_name}: rejected rows by reason {counts}")


@dataclass
class IngestResult:
    table_name: str
    accepted: DataFrame
    rejected: DataFrame


class FleetIngest:
    """Validation and storage of deliveries into one ``FleetStore``."""

    def __init__(self, store: FleetStore):
        self.store = store
        self.spark = store.spark

    # ------------------------------------------------------------------ registry
    def load_registry(self, servers: DataFrame, event_types: DataFrame) -> IngestResult:
        """Validate and store the registry and the event-type names (both replaced whole).

        A server that was stored before keeps its ``last_seen`` if that is later.
        """
        split = validate.split_servers(servers)
        self.store.update_small("servers", lambda before: sessions.merge_last_seen(
            split.accepted, before.select("server_id", F.col("last_seen").alias("_latest"))))
        self.store.overwrite_small(event_types.select(*[f.name for f in schemas.EVENT_TYPES.fields]),
                                   "event_types")
        q = quarantine_schema(schemas.SERVERS)
        split.rejected.select(*[f.name for f in q.fields]).write.mode("overwrite") \
            .parquet(self.store.quarantine_path("servers"))
        return IngestResult("servers", self.store.read("servers"), self.store.read_quarantine("servers"))

    def onboard(self, new_servers: DataFrame, batch: str) -> IngestResult:
        """Add servers to the stored registry; ids or addresses already registered are rejected.

        The rejected rows of this batch replace its own quarantine folder, so
        running the same batch twice leaves registry and quarantine unchanged.
        """
        self.store.registry()  # an error without any

        def add(existing: DataFrame) -> DataFrame:
            split = validate.split_servers(new_servers, existing=existing)
            # The rejected rows are derived from the registry's current files, so
            # they are written before the registry itself is replaced.
            q = [f.name for f in quarantine_schema(schemas.SERVERS).fields]
            split.rejected.select(*q).write.mode("overwrite") \
                .parquet(f"{self.store.quarantine_path('servers_onboarding')}/{BATCH_COL}={batch}")
            return existing.unionByName(split.accepted)

        self.store.update_small("servers", add)
        return IngestResult("servers", self.store.read("servers"),
                            self.spark.read.parquet(self.store.quarantine_path("servers_onboarding")))

    # ------------------------------------------------------------------ log tables
    def _other_batches_keys(self, table: LogTable, batch: str, raw: DataFrame) -> DataFrame | None:
        """Keys that other deliveries stored, within the range of ids in ``raw``; files beyond it are skipped by their statistics."""
        if not self.store.exists(table.name):
            return None
        ids = raw.agg(F.min(table.id_col).alias("least"), F.max(table.id_col).alias("most")).first()
        stored = self.store.read_batches(table, BATCH_COL)
        return stored.where((F.col(BATCH_COL) != F.lit(batch)) & F.col(table.id_col).between(ids["least"], ids["most"])).select(*table.key)

    def ingest_log(self, raw: DataFrame, table: LogTable, batch: str, strict: bool = False) -> IngestResult:
        """Validate one delivery of one log table against the stored registry and store it.

        Accepted rows go to ``<table>/batch=<batch>/server_id=N/`` (see
        ``FleetStore.write_batch``), rejected rows with their reasons to
        ``quarantine/<table>/batch=<batch>/``.
        With ``strict=True`` a delivery holding any rejected row raises
        ``RejectedRowsError`` before anything is written, as a database with
        constraints would refuse the whole insert.
        """
        registry = self.store.registry()
        split = validate.split_log(raw, table, registry, self._other_batches_keys(table, batch, raw), persist=True)
        try:
            if strict:
                counts = (split.rejected.select(F.explode("reasons").alias("reason"))
                          .groupBy("reason").count().collect())
                if counts:
                    raise RejectedRowsError(table.name, {r["reason"]: r["count"] for r in counts})
            rejected_cols = [f.name for f in quarantine_schema(table.schema).fields]
            (split.rejected.select(*rejected_cols).write.mode("overwrite")
             .parquet(f"{self.store.quarantine_path(table.name)}/{BATCH_COL}={batch}"))
            self.store.write_batch(split.accepted.select(*table.columns), table, BATCH_COL, batch)
        finally:
            split.release()
        return IngestResult(table.name, self.store.read(table.name),
                            self.store.read_quarantine(table.name))

    def readmit(self, table: LogTable) -> DataFrame:
        """Check the quarantined rows of servers that are registered by now again, and store those that pass.

        Rows of a server that was unknown are all in the quarantine, so it is checked as if its deliveries came anew:
        what passes goes to the folders of its delivery, the rest stays in the quarantine with its current reasons.
        The quarantine is replaced last, so an interrupted run is repeated in full, and a second run finds nothing to do.

        Returns for each server with such rows ``quarantined_rows``, ``readmitted_rows`` and ``remaining_rows``.
        """
        place, columns = self.store.quarantine_path(table.name), [*table.columns, "reasons"]
        if not path_exists(self.spark, place):
            return self.spark.createDataFrame([], READMISSIONS)
        aside = run_root(self.spark, f"readmit_{table.name}")
        quarantined = self.spark.read.schema(quarantine_schema(table.schema).add(BATCH_COL, "string")).parquet(place)
        unknown = quarantined.where(F.array_contains("reasons", "unknown_server"))
        # One pass counts the rows and tells which deliveries hold rows of which servers.
        unknown.groupBy("server_id", BATCH_COL).agg(F.count("*").alias("quarantined_rows")).write.parquet(f"{aside}/before")
        before = self.spark.read.schema(f"server_id long, {BATCH_COL} string, quarantined_rows long").parquet(f"{aside}/before")
        registry = self.store.registry()
        known = before.join(registry, "server_id", "left_semi").select("server_id", BATCH_COL)
        readmitted = self.spark.createDataFrame([], "server_id long")
        # One turn for each delivery that has such rows, since each is replaced as a whole.
        for batch in sorted(r[BATCH_COL] for r in known.select(BATCH_COL).distinct().collect()):
            mine, servers = quarantined.where(F.col(BATCH_COL) == batch), known.where(F.col(BATCH_COL) == batch)
            again = mine.join(servers, "server_id", "left_semi").select(*table.columns)
            split = validate.split_log(again, table, registry, self._other_batches_keys(table, batch, again), persist=True)
            split.accepted.write.parquet(f"{aside}/{batch}/accepted")
            others = mine.join(servers, "server_id", "left_anti").select(*columns)
            others.unionByName(split.rejected.select(*columns)).write.parquet(f"{aside}/{batch}/rejected")
            split.release()
            accepted = self.spark.read.schema(table.schema).parquet(f"{aside}/{batch}/accepted")
            self.store.write_batch(accepted, table, BATCH_COL, batch, whole=False)
            self.spark.read.parquet(f"{aside}/{batch}/rejected").write.mode("overwrite").parquet(f"{place}/{BATCH_COL}={batch}")
            readmitted = readmitted.union(accepted.select("server_id"))
        stored = readmitted.groupBy("server_id").agg(F.count("*").alias("readmitted_rows"))
        found = before.groupBy("server_id").agg(F.sum("quarantined_rows").alias("quarantined_rows")).join(stored, "server_id", "left").fillna(0)
        return found.select("*", (F.col("quarantined_rows") - F.col("readmitted_rows")).alias("remaining_rows"))

    def purge_expired(self, as_of: str, keep_days: int) -> DataFrame:
        """Remove log rows older than the retention period; sessions, alerts, rollup and registry keep the full history.

        Returns per table and server ``removed_rows``, ``kept_rows`` and ``oldest_kept``.
        """
        cutoff = str(datetime.datetime.fromisoformat(as_of) - datetime.timedelta(days=keep_days))
        parts = [self.store.purge(LOG_TABLES[name], BATCH_COL, cutoff).select(F.lit(name).alias("table_name"), "*")
                 for name in EXPIRING if self.store.exists(name)]
        if not parts:
            return self.spark.createDataFrame([], PURGES)
        return reduce(DataFrame.unionByName, parts)

    # ------------------------------------------------------------------ derived tables
    def refresh_last_seen(self) -> DataFrame:
        """Raise ``last_seen`` in the stored registry to each server's latest stored startup."""
        self.store.update_small("servers", lambda servers: sessions.refresh_last_seen(servers, self.store.read("sessions")))
        return self.store.read("servers")

    def raise_security_alerts(self, as_of: str, security_logs: DataFrame | None = None) -> DataFrame:
        """Append SECURITY_BLOCK alerts of the stored (or given) security rows not yet raised."""
        rows = self.store.read("security_logs") if security_logs is None else security_logs
        self.store.append_alerts(security.security_alerts(rows, as_of))
        return self.store.read("alerts")

    def correct_security_alerts(self, events: DataFrame, as_of: str) -> None:
        """Append alerts of these accepted events, and withdraw alerts of other versions of them."""
        due = security.security_alerts(events, as_of)
        if not self.store.exists("alerts"):  # none to withdraw, so the events are read once
            self.store.append_alerts(due)
            return
        ids = events.select(F.concat_ws("/", F.lit("SECURITY_BLOCK"), "server_id", "sec_log_id").alias("alert_id"))
        gone = (self.store.read("alerts").join(ids, "alert_id", "left_semi")
                .join(due.select("alert_id", "details"), ["alert_id", "details"], "left_anti"))
        if not gone.isEmpty():
            self.store.withdraw_alerts(gone)
        self.store.append_alerts(due)

    def refresh_hourly_rollup(self, as_of: str, app_logs: DataFrame | None = None) -> DataFrame:
        """Recompute the rollup from the stored (or given) requests and upsert it."""
        rows = self.store.read("app_logs") if app_logs is None else app_logs
        self.store.upsert_rollup(traffic.hourly_rollup(rows, as_of))
        return self.store.read("hourly_rollup")

    def detect_brute_force(self, as_of: str, security_logs: DataFrame | None = None) -> DataFrame:
        """Append BRUTE_FORCE alerts of bursts in the stored (or given) rows not yet alerted."""
        rows = self.store.read("security_logs") if security_logs is None else security_logs
        self.store.append_alerts(security.brute_force_alerts(rows, as_of=as_of))
        return self.store.read("alerts")

    # ------------------------------------------------------------------ legacy layout
    def consolidate(self, tables: dict[int, DataFrame] | str, batch: str = "legacy") -> DataFrame:
        """Merge one-table-per-server request logs into the server-partitioned request store.

        ``tables`` maps servers to their tables, or names a folder that holds each as ``server_id=N/``.  All tables
        of a folder are read by one scan, so thousands of servers need no plan of thousands of tables.

        Rows are kept exactly as given (no validation, repeats included), so the
        store gains the union of the inputs as a multiset.  They form the
        delivery ``batch``, which a rerun replaces.
        """
        merged = (read_server_tables(self.spark, tables, "app_logs") if isinstance(tables, str)
                  else loading.consolidate_server_tables(tables))
        self.store.write_batch(merged, LOG_TABLES["app_logs"], BATCH_COL, batch)
        return self.store.read("app_logs")


# ---------------------------------------------------------------------------- jobs


def new_store(spark: SparkSession, purpose: str) -> FleetStore:
    """An empty store in a fresh folder under the shared checkpoint folder."""
    return FleetStore(spark, run_root(spark, purpose))


def ingest_table(spark: SparkSession, source_dir: str, name: str,
                 store: FleetStore | None = None) -> IngestResult:
    """Load the delivery's registry, then ingest one log table of it."""
    store = store or new_store(spark, f"ingest_{name}")
    job = FleetIngest(store)
    job.load_registry(read_raw(spark, source_dir, "servers"), read_raw(spark, source_dir, "event_types"))
    return job.ingest_log(read_raw(spark, source_dir, name), LOG_TABLES[name], delivery_id(spark, source_dir, name))


def load_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and store the registry and event types of a delivery; returns the stored registry."""
    job = FleetIngest(new_store(spark, "load_registry"))
    return job.load_registry(read_raw(spark, source_dir, "servers"),
                             read_raw(spark, source_dir, "event_types")).accepted


def ingest_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the delivery's valid sessions and raise ``last_seen`` from their startups."""
    store = new_store(spark, "ingest_sessions")
    result = ingest_table(spark, source_dir, "sessions", store)
    FleetIngest(store).refresh_last_seen()
    return result.accepted


def ingest_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_table(spark, source_dir, "metrics").accepted


def ingest_app_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_table(spark, source_dir, "app_logs").accepted


def ingest_security_logs(spark: SparkSession, source_dir: str,
                         as_of: str = "2026-04-02 00:00:00") -> DataFrame:
    """Store the delivery's valid security events and raise their SECURITY_BLOCK alerts."""
    store = new_store(spark, "ingest_security_logs")
    result = ingest_table(spark, source_dir, "security_logs", store)
    FleetIngest(store).raise_security_alerts(as_of)
    return result.accepted


def ingest_production_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_table(spark, source_dir, "production_logs").accepted


# Stored tables reported by a full delivery run, in report order.
FLEET_TABLES = ("servers", "sessions", "metrics", "app_logs", "security_logs", "production_logs",
                "alerts", "hourly_rollup")


def run_fleet_batch(spark: SparkSession, source_dir: str, store: FleetStore,
                    as_of: str = "2026-04-02 00:00:00") -> None:
    """One delivery end to end: registry, five log tables, then the four derived tables."""
    job = FleetIngest(store)
    job.load_registry(read_raw(spark, source_dir, "servers"), read_raw(spark, source_dir, "event_types"))
    for name in LOG_TABLES:
        job.ingest_log(read_raw(spark, source_dir, name), LOG_TABLES[name], delivery_id(spark, source_dir, name))
    job.refresh_last_seen()
    job.raise_security_alerts(as_of)
    job.refresh_hourly_rollup(as_of)
    job.detect_brute_force(as_of)


def fleet_batch_summary(store: FleetStore) -> DataFrame:
    """Stored and quarantined row counts per stored table."""
    spark = store.spark
    rows = []
    for name in FLEET_TABLES:
        stored = store.read(name).count()
        if name in ("alerts", "hourly_rollup"):
            rejected = 0
        else:
            rejected = store.read_quarantine(name).count()
        rows.append((name, stored, rejected))
    return spark.createDataFrame(rows, "table_name string, stored_rows bigint, rejected_rows bigint")


def ingest_fleet_batch(spark: SparkSession, source_dir: str,
                       as_of: str = "2026-04-02 00:00:00") -> DataFrame:
    """Run one delivery into an empty store and report what each stored table holds."""
    store = new_store(spark, "ingest_fleet_batch")
    run_fleet_batch(spark, source_dir, store, as_of)
    return fleet_batch_summary(store)


def purge_expired_logs(spark: SparkSession, source_dir: str, as_of: str = "2026-04-02 00:00:00", keep_days: int = 30) -> DataFrame:
    """Run one delivery into an empty store and remove log rows older than the retention period."""
    store = new_store(spark, "purge_expired_logs")
    run_fleet_batch(spark, source_dir, store, as_of)
    return FleetIngest(store).purge_expired(as_of, keep_days)


# ---------------------------------------------------------------------------- reference SQL
# DuckDB statements of what each ingest job stores for an empty store, over the
# raw tables registered as views under their own names.

LOAD_REGISTRY_SQL = with_accepted() + "SELECT * FROM accepted_servers"
INGEST_SESSIONS_SQL = with_accepted("sessions") + "SELECT * FROM accepted_sessions"
INGEST_METRICS_SQL = with_accepted("metrics") + "SELECT * FROM accepted_metrics"
INGEST_APP_LOGS_SQL = with_accepted("app_logs") + "SELECT * FROM accepted_app_logs"
INGEST_SECURITY_LOGS_SQL = with_accepted("security_logs") + "SELECT * FROM accepted_security_logs"
INGEST_PRODUCTION_LOGS_SQL = with_accepted("production_logs") + "SELECT * FROM accepted_production_logs"

# What a first run of a whole delivery stores, per table: the accepted rows, the
# input rows rejected (input minus accepted), the two kinds of alert and the
# server-hours holding requests.
INGEST_FLEET_BATCH_SQL = with_accepted("sessions", "metrics", "app_logs", "security_logs", "production_logs") + """
, counts AS (
  SELECT 'servers' AS table_name, (SELECT count(*) FROM accepted_servers) AS stored_rows,
         (SELECT count(*) FROM servers) - (SELECT count(*) FROM accepted_servers) AS rejected_rows
  UNION ALL SELECT 'sessions', (SELECT count(*) FROM accepted_sessions),
         (SELECT count(*) FROM sessions) - (SELECT count(*) FROM accepted_sessions)
  UNION ALL SELECT 'metrics', (SELECT count(*) FROM accepted_metrics),
         (SELECT count(*) FROM metrics) - (SELECT count(*) FROM accepted_metrics)
  UNION ALL SELECT 'app_logs', (SELECT count(*) FROM accepted_app_logs),
         (SELECT count(*) FROM app_logs) - (SELECT count(*) FROM accepted_app_logs)
  UNION ALL SELECT 'security_logs', (SELECT count(*) FROM accepted_security_logs),
         (SELECT count(*) FROM security_logs) - (SELECT count(*) FROM accepted_security_logs)
  UNION ALL SELECT 'production_logs', (SELECT count(*) FROM accepted_production_logs),
         (SELECT count(*) FROM production_logs) - (SELECT count(*) FROM accepted_production_logs)
  UNION ALL SELECT 'alerts',
         (SELECT count(*) FROM accepted_security_logs WHERE security_level IN ('Blocked', 'Suspicious'))
         + (SELECT count(*) FROM (
              SELECT 1 FROM accepted_security_logs
              WHERE security_level IN ('Suspicious', 'Blocked') AND lower(end_point) IN ('/login', '/admin')
              GROUP BY server_id, client_ip, date_trunc('minute', sec_timestamp) HAVING count(*) >= 3)), 0
  UNION ALL SELECT 'hourly_rollup',
         (SELECT count(*) FROM (SELECT DISTINCT server_id, date_trunc('hour', app_timestamp) FROM accepted_app_logs)), 0)
SELECT * FROM counts
"""

PURGE_EXPIRED_LOGS_SQL = with_accepted("metrics", "app_logs", "security_logs", "production_logs") + """
, stored AS (
  SELECT 'metrics' AS table_name, server_id, metric_timestamp AS t FROM accepted_metrics
  UNION ALL SELECT 'app_logs', server_id, app_timestamp FROM accepted_app_logs
  UNION ALL SELECT 'security_logs', server_id, sec_timestamp FROM accepted_security_logs
  UNION ALL SELECT 'production_logs', server_id, prod_timestamp FROM accepted_production_logs)
SELECT table_name, server_id, count(*) FILTER (t < TIMESTAMP '2026-03-03 00:00:00') AS removed_rows,
       count(*) FILTER (t >= TIMESTAMP '2026-03-03 00:00:00') AS kept_rows,
       min(t) FILTER (t >= TIMESTAMP '2026-03-03 00:00:00') AS oldest_kept
FROM stored GROUP BY table_name, server_id
"""
