"""Structured Streaming jobs that keep the store and its derived tables current.

All jobs read raw files with ``readStream`` and the declared schema and do
their work in ``foreachBatch``.  Every write of a micro-batch goes to a folder
named by the batch id with dynamic partition overwrite, or is an insert that
skips ids already stored, so a replayed micro-batch (Spark replays the last
one after a restart) rewrites exactly what it wrote before.

Key enforcement must not depend on how rows were split into micro-batches:
the row kept for a repeated key is the earliest one *over the whole input*.
So each stream stores every valid version it sees (``VersionLog``) and the
accepted table is the earliest version per key, computed when read.  Derived
tables are recomputed, per micro-batch, only for the groups the batch touches
(hours, minutes, endpoints, sessions), from that accepted view.
"""

from __future__ import annotations

import datetime
import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions import text, timeops
from fleetlens.operators import fleet, health, security, sessions, traffic, validate
from fleetlens.plans.ingest import FleetIngest
from fleetlens.schemas import LOG_TABLES, LogTable
from fleetlens.session import run_root
from fleetlens.sources.store import FleetStore
from fleetlens.sources.tables import read_raw, stream_source

BATCH_COL = "batch"


class VersionLog:
    """Every row version that one stream has seen of a log table: valid and normalised, or, for ingest, as delivered.

    Stored as ``<root>/versions/<stream>/batch=E/``: micro-batches are
    numbered per stream, so each has a log of its own.  A micro-batch touches most servers with
    few rows each, so its files hold many servers, sorted.  ``accepted()``
    keeps the earliest version per key, exactly as batch ingestion would over
    the same rows.
    """

    def __init__(self, store: FleetStore, table: LogTable, stream: str):
        self.store = store
        self.table = table
        self.stream = stream
        self.path = store.path(f"versions/{stream}")

    def write(self, valid: DataFrame, epoch: int) -> None:
        (valid.select(*self.table.columns).sortWithinPartitions("server_id", self.table.time_col)
         .write.mode("overwrite").parquet(self._folder(epoch)))

    def _folder(self, epoch: int) -> str:
        return f"{self.path}/{BATCH_COL}={int(epoch)}"

    def versions_of(self, epoch: int) -> DataFrame:
        """The rows that one micro-batch brought."""
        return self.store.spark.read.schema(self.table.schema).parquet(self._folder(epoch))

    def all_versions(self) -> DataFrame:
        spark = self.store.spark
        if not self.store.exists(f"versions/{self.stream}"):
            return spark.createDataFrame([], self.table.schema)
        return spark.read.schema(self.table.schema).parquet(self.path).select(*self.table.columns)

    def accepted(self) -> DataFrame:
        return validate.keep_first(self.all_versions(), self.table)

    def accepted_for(self, keys: DataFrame) -> DataFrame:
        """Accepted rows of the given keys only (a semi join before the key aggregate)."""
        rows = self.all_versions().join(keys.select(*self.table.key).distinct(), self.table.key, "left_semi")
        return validate.keep_first(rows, self.table)

    def versions_for(self, keys: DataFrame) -> DataFrame:
        return self.all_versions().join(keys.select(*self.table.key).distinct(), self.table.key, "left_semi")

    def accepted_in(self, touched: DataFrame, derived: dict[str, Column] | None = None) -> DataFrame:
        """Accepted rows that fall in the ``touched`` groups, without aggregating the whole log.

        ``touched`` holds group columns; ``derived`` names group columns
        computed from a row (an hour or minute bucket, an endpoint group).
        A key's accepted row can lie in a touched group only if one of the
        key's versions does, so the key aggregate runs over those keys alone;
        the result is then cut to the touched groups.
        """
        derived = derived or {}
        group_cols = touched.columns

        def with_groups(df: DataFrame) -> DataFrame:
            for name, expr in derived.items():
                df = df.withColumn(name, expr)
            return df

        groups = touched.distinct()
        keys = with_groups(self.all_versions()).join(groups, group_cols, "left_semi").select(*self.table.key)
        rows = with_groups(self.accepted_for(keys)).join(groups, group_cols, "left_semi")
        return rows.drop(*derived)


def _now() -> str:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")


def _validate_batch(batch: DataFrame, log: VersionLog, epoch: int) -> DataFrame:
    """Check one micro-batch: rejects to the quarantine, valid versions to the log.

    Returns the keys of the batch's valid rows.  The quarantine keeps only
    rule breaks here; repeated keys are resolved by the accepted view.
    The batch is checked once for each of the two writes: cached rows are many times larger than the files they came from.
    """
    store, table = log.store, log.table
    checked = validate.check_log_rows(batch, table, store.registry())
    (validate.as_delivered(checked.where(F.size("reasons") > 0), table).write.mode("overwrite")
     .parquet(f"{store.quarantine_path(log.stream)}/{BATCH_COL}={int(epoch)}"))
    log.write(checked.where(F.size("reasons") == 0), epoch)
    keys = log.versions_of(epoch).select(*table.key).distinct().persist()
    keys.count()
    return keys


def _launch(spark: SparkSession, source: str, table: LogTable, handler: Callable[[DataFrame, int], None],
            checkpoint: str, max_files_per_trigger: int | None = None, trigger: dict | None = None,
            file_glob: str | None = None, prepare: Callable[[DataFrame], DataFrame] | None = None,
            mode: str = "append") -> StreamingQuery:
    """Start to run ``handler`` on every micro-batch of the files landing in folder ``source``.

    ``file_glob`` restricts the stream to matching file names (a delivery
    folder holds every table's files side by side).  ``prepare`` plans
    stateful steps before the handler, which then gets what ``mode`` emits.
    """
    reader = spark.readStream.schema(table.schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    stream = prepare(stream) if prepare else stream
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(mode)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


class FleetStreams:
    """Streaming maintenance of one store.  Each ``run_*`` starts, drains and stops one query.

    ``trigger`` defaults to ``availableNow`` (process what has landed, then
    stop); pass ``{"processingTime": "5 minutes"}`` to keep a job running on a
    schedule, which then never returns.
    """

    def __init__(self, store: FleetStore, checkpoint_root: str | None = None):
        self.store = store
        self.spark = store.spark
        self.checkpoint_root = checkpoint_root or store.path("_checkpoints")

    def _checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root}/{name}"

    def _run(self, name: str, source: str, table: LogTable, handler, **kw) -> None:
        _launch(self.spark, source, table, handler, self._checkpoint(name), **kw).awaitTermination()

    def _timely(self, table: LogTable, lateness: str) -> Callable[[DataFrame], DataFrame]:
        """Plans valid rows, one per key, of which those later than ``lateness`` are dropped; ``event_time`` is theirs.

        Keys are remembered for as long, so state stays bounded and no version log is kept.
        Of a key's versions the first to arrive counts.
        """
        def plan(raw: DataFrame) -> DataFrame:
            checked = validate.check_log_rows(raw, table, self.store.registry())
            event_time = F.timestamp_seconds(timeops.seconds(table.time_col)).alias("event_time")
            return (checked.where(F.size("reasons") == 0).select(*table.columns, event_time)
                    .withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(list(table.key)))
        return plan

    # ---------------------------------------------------------------- ingest
    def run_ingest(self, source: str, table_name: str, **kw) -> DataFrame:
        """Validate and store files of one log table as they land; returns the stored table.

        Accepted rows and rejected ones, repeated keys included, are those that
        ingesting the whole input at once would give.  They form the delivery
        ``stream`` of the store, brought up to date when a run has drained the
        landed files, or after each micro-batch of a run that never ends.
        """
        log = VersionLog(self.store, LOG_TABLES[table_name], f"ingest_{table_name}")
        endless = "processingTime" in (kw.get("trigger") or {})

        def handle(batch: DataFrame, epoch: int) -> None:
            log.write(batch, epoch)
            if endless:
                self._settle(log)

        self._run(log.stream, source, log.table, handle, **kw)
        self._settle(log)
        return self.store.read(table_name)

    def _settle(self, log: VersionLog) -> None:
        """Check all rows that an ingest stream has landed, as delivered, and store them as the delivery ``stream``."""
        FleetIngest(self.store).ingest_log(log.all_versions(), log.table, "stream")

    def run_fleet(self, sources: dict[str, dict], **kw) -> DataFrame:
        """Ingest several log tables at once and keep all derived tables current; returns ``fleet_status``.

        ``sources`` gives for each table where its files land (``source`` and, if needed, ``file_glob``).
        Every table has a stream and a checkpoint of its own.  Landed rows are checked and stored, and what follows from
        them is refreshed, when all streams have drained, or after each micro-batch of a run that never ends.  One
        table is settled at a time, so streams never write the registry or the alerts together.
        """
        endless, turn = "processingTime" in (kw.get("trigger") or {}), threading.Lock()
        if self.store.read_small("servers_as_loaded") is None:
            self.store.overwrite_small(self.store.registry(), "servers_as_loaded")
        logs = {name: VersionLog(self.store, LOG_TABLES[name], f"ingest_{name}") for name in sources}

        def settle(log: VersionLog) -> None:
            with turn:
                self._settle(log)
                self._refresh(log.table.name)

        def handler(log: VersionLog) -> Callable[[DataFrame, int], None]:
            def handle(batch: DataFrame, epoch: int) -> None:
                log.write(batch, epoch)
                if endless:
                    settle(log)
            return handle

        running = [_launch(self.spark, table=log.table, handler=handler(log), checkpoint=self._checkpoint(log.stream),
                           **sources[name], **kw) for name, log in logs.items()]
        try:
            for query in running:
                query.awaitTermination()
        finally:
            for query in running:
                query.stop()
        for log in logs.values():
            settle(log)
        return fleet.fleet_status(**{name: self.store.read(name) for name in (
            "servers", *LOG_TABLES, "hourly_rollup", "alerts")})

    def _refresh(self, name: str) -> None:
        """Bring the tables that follow from a stored log table up to date with it."""
        job = FleetIngest(self.store)
        if name == "sessions":
            # From the values as loaded, so that a session replaced by an earlier one counts no more.
            self._raise_last_seen(sessions.latest_startups(self.store.read(name)))
        elif name == "app_logs":
            # The stream holds every request, so hours that a recount finds empty go.
            self.store.upsert_rollup(traffic.hourly_rollup(self.store.read(name), _now()), replace=self.store.read("hourly_rollup"))
        elif name == "security_logs":
            job.correct_security_alerts(self.store.read(name), _now())
            job.detect_brute_force(_now())

    # ---------------------------------------------------------------- last seen
    def _raise_last_seen(self, latest: DataFrame) -> None:
        """Set ``last_seen`` of the servers in ``latest`` to their latest startup, or their value as loaded if that is later."""
        loaded = self.store.read_small("servers_as_loaded").select("server_id", F.col("last_seen").alias("_loaded"))
        raised = F.when(F.col("_latest").isNotNull(), F.greatest(F.col("_loaded"), F.col("_latest"))).otherwise(F.col("last_seen"))
        self.store.update_small("servers", lambda current: (
            current.join(latest, "server_id", "left").join(loaded, "server_id", "left")
            .withColumn("last_seen", raised).select(*current.columns)))

    def run_last_seen(self, source: str, **kw) -> DataFrame:
        """Keep ``last_seen`` in the stored registry current from streamed sessions.

        Each micro-batch recomputes, for the servers it touches only, the
        latest accepted startup over everything seen so far and raises the
        registry value as loaded with it; the other servers keep their current
        value.  Starting from the loaded value (not the current one) matters
        when a later, earlier-dated version of a key replaces a session, so
        arrival order and replays do not change the result.
        """
        log = VersionLog(self.store, LOG_TABLES["sessions"], "last_seen")
        if self.store.read_small("servers_as_loaded") is None:
            self.store.overwrite_small(self.store.registry(), "servers_as_loaded")

        def handle(batch: DataFrame, epoch: int) -> None:
            keys = _validate_batch(batch, log, epoch)
            self._raise_last_seen(sessions.latest_startups(log.accepted_in(keys.select("server_id"))))
            keys.unpersist()

        self._run("last_seen", source, log.table, handle, **kw)
        return self.store.read("servers").select("server_id", "last_seen")

    # ---------------------------------------------------------------- alerts
    def run_security_alerts(self, source: str, **kw) -> DataFrame:
        """SECURITY_BLOCK alerts for streamed events, one per accepted event.

        Ids already stored are skipped.  If a version that arrives later
        replaces an event, the alert of the old version is withdrawn.
        """
        log = VersionLog(self.store, LOG_TABLES["security_logs"], "security_alerts")

        def handle(batch: DataFrame, epoch: int) -> None:
            keys = _validate_batch(batch, log, epoch)
            FleetIngest(self.store).correct_security_alerts(log.accepted_for(keys), _now())
            keys.unpersist()

        self._run("security_alerts", source, log.table, handle, **kw)
        return self.store.read("alerts").where(F.col("alert_type") == "SECURITY_BLOCK")

    def run_brute_force(self, source: str, settle_seconds: int = 600, closed: bool = False,
                        lateness: str | None = None, **kw) -> DataFrame:
        """BRUTE_FORCE alerts for bursts, each written once with its final count.

        Every micro-batch recounts the bursts of the (server, address, minute)
        groups it touches over all accepted rows seen so far, so a burst that
        spans micro-batches is counted whole, and stores them in a small burst
        table (replaced group by group).  Alerts never change once written, so
        a burst is alerted only once it is settled: when its minute ended
        ``settle_seconds`` before the latest event time seen, whatever the
        trigger.  A hit that arrives later still can leave the alert's count
        short, and an earlier late hit yields a second alert with the earlier
        first attempt.  ``closed`` tells that the landed files complete the
        history: no burst is then alerted before all are counted.

        With ``lateness`` (``"10 minutes"``) hits that arrive later than that behind the latest event are
        dropped.  Each burst is then alerted once, when its minute closes, from the
        stream's own state: no stored rows are read, and rejected rows are left to the ingest stream.
        """
        if lateness:
            table = LOG_TABLES["security_logs"]

            def bursts(raw: DataFrame) -> DataFrame:
                hits = security.burst_candidates(self._timely(table, lateness)(raw))
                return (hits.groupBy("server_id", "client_ip", F.window("event_time", "1 minute"))
                        .agg(F.count(F.lit(1)).alias("attempt_count"), F.min("sec_timestamp").alias("first_attempt"),
                             F.max("sec_timestamp").alias("last_attempt"))
                        .where(F.col("attempt_count") >= security.BURST_MIN_ATTEMPTS))

            def alert(batch: DataFrame, epoch: int) -> None:
                self.store.append_alerts(security.burst_alerts(batch, _now()))

            self._run("brute_force_timely", source, table, alert, prepare=bursts, **kw)
            return self.store.read("alerts").where(F.col("alert_type") == "BRUTE_FORCE")
        log = VersionLog(self.store, LOG_TABLES["security_logs"], "brute_force")
        state = "brute_force_bursts"
        group = ["server_id", "client_ip", "_minute"]
        minute = timeops.minute_start("sec_timestamp")

        def settled_alerts(latest_seen: Column | None) -> None:
            bursts = self.store.read_small(state)
            if bursts is None:
                return
            if latest_seen is not None:
                horizon = 60 + int(settle_seconds)
                bursts = bursts.where(timeops.plus_seconds("_minute", horizon) <= latest_seen)
            self.store.append_alerts(security.burst_alerts(bursts.drop("_minute"), _now()))

        def handle(batch: DataFrame, epoch: int) -> None:
            keys = _validate_batch(batch, log, epoch)
            versions = log.versions_for(keys)
            touched = security.burst_candidates(versions).select("server_id", "client_ip", minute.alias("_minute"))
            rows = security.burst_candidates(log.accepted_in(touched, {"_minute": minute}))
            fresh = (security.brute_force_bursts(rows)
                     .withColumn("_minute", timeops.minute_start("first_attempt")))
            self._replace_groups(state, fresh, touched.distinct(), group)
            if not closed:
                latest = self._raise_latest_seen("brute_force", versions, "sec_timestamp")
                if latest is not None:
                    settled_alerts(timeops.ntz(latest))
            keys.unpersist()

        self._run("brute_force", source, log.table, handle, **kw)
        if closed:
            settled_alerts(None)
        return self.store.read("alerts").where(F.col("alert_type") == "BRUTE_FORCE")

    def _raise_latest_seen(self, name: str, rows: DataFrame, time_col: str) -> str | None:
        """The latest event time a stream has seen, raised by ``rows``; kept in a one-row table."""
        batch_max = rows.agg(F.max(time_col).alias("t")).first()["t"]
        kept = self.store.read_small(f"_latest_seen/{name}")
        stored = kept.first()["t"] if kept is not None else None
        candidates = [t for t in (stored, batch_max) if t is not None]
        if not candidates:
            return None
        latest = max(candidates)
        if latest != stored:
            self.store.overwrite_small(self.spark.createDataFrame([(latest,)], "t timestamp_ntz"), f"_latest_seen/{name}")
        return latest.strftime("%Y-%m-%d %H:%M:%S")

    # ---------------------------------------------------------------- rollups
    def run_hourly_rollup(self, source: str, lateness: str | None = None, **kw) -> DataFrame:
        """Upsert the hours streamed requests touch, recounted from all accepted requests.

        With ``lateness`` (``"1 day"``) requests that arrive later than that behind the latest one are dropped and
        hours are counted in the stream's own state: no stored rows are read, and rejected rows are left to the
        ingest stream.
        """
        if lateness:
            table = LOG_TABLES["app_logs"]

            def hours(raw: DataFrame) -> DataFrame:
                return (self._timely(table, lateness)(raw).groupBy("server_id", F.window("event_time", "1 hour"))
                        .agg(F.count(F.lit(1)).alias("request_count"),
                             F.count_if(F.col("status_code") >= 400).alias("error_count")))

            def upsert(batch: DataFrame, epoch: int) -> None:
                hour = timeops.from_seconds(F.unix_seconds("window.start")).alias("hour_bucket")
                self.store.upsert_rollup(batch.select("server_id", hour, "request_count", "error_count"), as_of=_now())

            self._run("hourly_rollup_timely", source, table, upsert, prepare=hours, mode="update", **kw)
            return self.store.read("hourly_rollup")
        log = VersionLog(self.store, LOG_TABLES["app_logs"], "hourly_rollup")

        def handle(batch: DataFrame, epoch: int) -> None:
            keys = _validate_batch(batch, log, epoch)
            touched = (log.versions_for(keys)
                       .select("server_id", timeops.hour_start("app_timestamp").alias("hour_bucket"))
                       .distinct())
            rows = log.accepted_in(touched, {"hour_bucket": timeops.hour_start("app_timestamp")})
            self.store.upsert_rollup(traffic.hourly_rollup(rows, _now()), replace=touched)
            keys.unpersist()

        self._run("hourly_rollup", source, log.table, handle, **kw)
        return self.store.read("hourly_rollup")

    def run_endpoint_hits(self, source: str, **kw) -> DataFrame:
        """Keep per-server endpoint hit counts current; touched endpoint groups are recounted."""
        log = VersionLog(self.store, LOG_TABLES["app_logs"], "endpoint_hits")
        counts_name = "endpoint_hits"

        def handle(batch: DataFrame, epoch: int) -> None:
            keys = _validate_batch(batch, log, epoch)
            group = text.endpoint_group(F.col("end_point"))
            touched = log.versions_for(keys).select("server_id", group.alias("_group")).distinct()
            rows = log.accepted_in(touched, {"_group": group})
            fresh = traffic.endpoint_counts(rows).select(
                "server_id", "_group", "end_point", F.col("hits").alias("hit_count"))
            self._replace_groups(counts_name, fresh, touched, ["server_id", "_group"])
            keys.unpersist()

        self._run("endpoint_hits", source, log.table, handle, **kw)
        counts = self.store.read_small(counts_name)
        if counts is None:
            return self.spark.createDataFrame([], "server_id bigint, end_point string, hit_count bigint")
        return counts.select("server_id", "end_point", "hit_count")

    def _replace_groups(self, name: str, fresh: DataFrame, touched: DataFrame, key: list[str]) -> None:
        """Replace the rows of ``touched`` groups of a small keyed table with ``fresh``."""
        stored = self.store.read_small(name)
        merged = fresh if stored is None else stored.join(touched, key, "left_anti").unionByName(fresh)
        self.store.overwrite_small(merged, name)

    # ---------------------------------------------------------------- detectors
    def run_crash_messages(self, source: str, **kw) -> DataFrame:
        """Emit accepted crash-type messages as they arrive, one live row per key.

        ``crash_feed/batch=E/`` holds, for each key whose state micro-batch
        ``E`` changed, its accepted row and whether it is a crash message.  A
        key is written when it first becomes a crash message and again only
        if a later-arriving, preferred version of it changes the row or its
        crash status, so readers see each crash once and a superseded one is
        withdrawn.  The live rows are each key's latest entry that is a crash.
        A replayed micro-batch overwrites its own folder only.
        """
        log = VersionLog(self.store, LOG_TABLES["production_logs"], "crash_messages")
        out = self.store.path("crash_feed")
        key = ["server_id", "prod_log_id"]
        cols = ["server_id", "prod_log_id", "prod_timestamp", "message"]
        state = F.struct(F.col("prod_timestamp"), F.col("message"), F.col("crash"))

        def handle(batch: DataFrame, epoch: int) -> None:
            keys = _validate_batch(batch, log, epoch)
            current = (log.accepted_for(keys)
                       .select(*cols, text.is_crash_message(F.col("message")).alias("crash")))
            if self.store.exists("crash_feed"):
                earlier = self.spark.read.parquet(out).where(F.col(BATCH_COL) != F.lit(int(epoch)))
                live = _latest_per_key(earlier.join(keys, key, "left_semi"), key) \
                    .select(*key, state.alias("_live"))
                changed = current.join(live, key, "left").where(
                    F.col("_live").isNull() & F.col("crash")
                    | F.col("_live").isNotNull() & ~state.eqNullSafe(F.col("_live")))
            else:
                changed = current.where("crash")
            (changed.select(*cols, "crash").withColumn(BATCH_COL, F.lit(int(epoch))).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(out))
            keys.unpersist()

        self._run("crash_messages", source, log.table, handle, **kw)
        if not self.store.exists("crash_feed"):
            return self.spark.createDataFrame([], "server_id bigint, prod_log_id bigint, "
                                                  "prod_timestamp timestamp_ntz, message string")
        return _latest_per_key(self.spark.read.parquet(out), key).where("crash").select(*cols)

    def run_resource_spikes(self, source: str, within_seconds: int = 300, **kw) -> DataFrame:
        """Emit spike pairs as readings arrive, including pairs split across micro-batches.

        The feed is an append-only changelog: ``spike_feed/batch=E/`` holds the
        pairs micro-batch ``E`` emits (``change`` > 0) or retracts (< 0).  Each
        micro-batch recounts the pairs of the sessions it touches over all
        accepted readings seen so far (so either reading of a pair may be the
        new one) and appends the difference from the pairs live in the feed.
        A retraction happens only when a later-arriving, preferred version of a
        reading replaces one that was already paired.  A replayed micro-batch
        recomputes and overwrites its own folder, so nothing is emitted twice.
        The live pairs are the feed summed per pair.
        """
        log = VersionLog(self.store, LOG_TABLES["metrics"], "resource_spikes")
        out = self.store.path("spike_feed")
        cols = ["server_id", "log_id", "reading_time", "previous_reading_time", "cpu_spike", "mem_jump"]
        session = ["server_id", "log_id"]

        def handle(batch: DataFrame, epoch: int) -> None:
            keys = _validate_batch(batch, log, epoch)
            touched = log.versions_for(keys).select(*session).distinct()
            fresh = (health.resource_spikes(log.accepted_in(touched), within_seconds=within_seconds)
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("change")))
            delta = fresh
            if self.store.exists("spike_feed"):
                live = (self.spark.read.parquet(out).where(F.col(BATCH_COL) != F.lit(int(epoch)))
                        .join(touched, session, "left_semi")
                        .groupBy(*cols).agg((-F.sum("change")).alias("change")))
                delta = fresh.unionByName(live).groupBy(*cols).agg(F.sum("change").alias("change"))
            (delta.where(F.col("change") != 0).withColumn(BATCH_COL, F.lit(int(epoch)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH_COL).parquet(out))
            keys.unpersist()

        self._run("resource_spikes", source, log.table, handle, **kw)
        if not self.store.exists("spike_feed"):
            return health.resource_spikes(self.spark.createDataFrame([], LOG_TABLES["metrics"].schema))
        return live_pairs(self.spark.read.parquet(out), cols)


def _latest_per_key(feed: DataFrame, key: list[str]) -> DataFrame:
    """Each key's entry from its highest micro-batch (one aggregate, no window over a key)."""
    rest = [c for c in feed.columns if c not in key]
    latest = feed.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(BATCH_COL)).alias("_e"))
    return latest.select(*key, *[F.col(f"_e.{c}").alias(c) for c in rest])


def live_pairs(feed: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of a signed changelog that are live: each as many times as its changes sum to."""
    summed = feed.groupBy(*cols).agg(F.sum("change").alias("_n")).where(F.col("_n") > 0)
    return summed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select(*cols)


# ---------------------------------------------------------------------------- jobs of (spark, dir)


def _streams_for(spark: SparkSession, source_dir: str, purpose: str) -> FleetStreams:
    """A fresh store holding the delivery's registry, and the streams that maintain it."""
    store = FleetStore(spark, run_root(spark, purpose))
    FleetIngest(store).load_registry(read_raw(spark, source_dir, "servers"),
                                     read_raw(spark, source_dir, "event_types"))
    return FleetStreams(store)


def stream_ingest_app_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _streams_for(spark, source_dir, "stream_ingest_app_logs")
    return s.run_ingest(**stream_source(spark, source_dir, "app_logs"), table_name="app_logs")


def stream_ingest_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the stored resource readings current as files land."""
    s = _streams_for(spark, source_dir, "stream_ingest_metrics")
    return s.run_ingest(**stream_source(spark, source_dir, "metrics"), table_name="metrics")


def stream_ingest_security_logs(spark: SparkSession, source_dir: str, as_of: str = "2026-04-02 00:00:00") -> DataFrame:
    """Keep the stored security events current as files land, and raise both kinds of alert from them."""
    s = _streams_for(spark, source_dir, "stream_ingest_security_logs")
    stored = s.run_ingest(**stream_source(spark, source_dir, "security_logs"), table_name="security_logs")
    job = FleetIngest(s.store)
    job.correct_security_alerts(stored, as_of)
    job.detect_brute_force(as_of, stored)
    return stored


def stream_fleet_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all five logs into one store, keep its derived tables current and report one line per server."""
    s = _streams_for(spark, source_dir, "stream_fleet_store")
    return s.run_fleet({name: stream_source(spark, source_dir, name) for name in LOG_TABLES})


def stream_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _streams_for(spark, source_dir, "stream_last_seen")
    return s.run_last_seen(**stream_source(spark, source_dir, "sessions"))


def stream_security_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _streams_for(spark, source_dir, "stream_security_alerts")
    return s.run_security_alerts(**stream_source(spark, source_dir, "security_logs"))


def stream_brute_force(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _streams_for(spark, source_dir, "stream_brute_force")
    return s.run_brute_force(**stream_source(spark, source_dir, "security_logs"), closed=True)


def stream_hourly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _streams_for(spark, source_dir, "stream_hourly_rollup")
    return s.run_hourly_rollup(**stream_source(spark, source_dir, "app_logs"))


def stream_endpoint_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _streams_for(spark, source_dir, "stream_endpoint_hits")
    return s.run_endpoint_hits(**stream_source(spark, source_dir, "app_logs"))


def stream_crash_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _streams_for(spark, source_dir, "stream_crash_messages")
    return s.run_crash_messages(**stream_source(spark, source_dir, "production_logs"))


def stream_resource_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _streams_for(spark, source_dir, "stream_resource_spikes")
    return s.run_resource_spikes(**stream_source(spark, source_dir, "metrics"))
