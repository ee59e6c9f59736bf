"""Stores of many servers: work must not multiply with the number of server folders, nor passes with a delivery's size."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from fleet_rows import registry, table, ts
from fleetlens.functions import text
from fleetlens.operators import traffic, validate
from fleetlens.plans import reports
from fleetlens.plans.ingest import FleetIngest
from fleetlens.schemas import LOG_TABLES
from fleetlens.sources.store import FleetStore
from fleetlens.streaming.jobs import VersionLog

SERVERS = 60
T0 = ts("2026-03-02 14:00:00")


def _requests(spark):
    rows = [dict(server_id=s, app_log_id=i, log_id=1, app_timestamp=T0 + dt.timedelta(minutes=i), client_ip="192.0.2.1",
                 http_method="GET", event_type_id=1, end_point="/", status_code=200) for s in range(1, SERVERS + 1) for i in (1, 1, 2)]
    return table(spark, "app_logs", rows)


def _tasks_of(spark, group, action):
    """The result of ``action`` and the most tasks that one of its stages had."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    seen = spark.sparkContext.statusTracker()
    stages = [s for j in seen.getJobIdsForGroup(group) for s in seen.getJobInfo(j).stageIds]
    return result, max((seen.getStageInfo(s).numTasks for s in stages), default=0)


def test_a_folder_of_server_tables_merges_in_one_scan(spark, tmp_path):
    rows = _requests(spark)
    rows.repartition(1).write.partitionBy("server_id").parquet(str(tmp_path / "legacy"))
    merged = FleetIngest(FleetStore(spark, str(tmp_path / "store"))).consolidate(str(tmp_path / "legacy"))
    assert merged.columns == rows.columns
    assert merged.count() == 3 * SERVERS and merged.exceptAll(rows).isEmpty()
    assert merged._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_server_folders_are_listed_by_few_tasks(spark, tmp_path):
    store = FleetStore(spark, str(tmp_path / "store"))
    store.write_batch(_requests(spark), LOG_TABLES["app_logs"], "batch", "d1")
    stored, tasks = _tasks_of(spark, "listing", lambda: store.read("app_logs"))
    assert 0 < tasks <= 4 * spark.sparkContext.defaultParallelism < SERVERS
    assert stored.select(F.count_distinct("server_id")).first()[0] == SERVERS


def test_the_servers_of_a_delivery_share_one_folder(spark, tmp_path):
    store = FleetStore(spark, str(tmp_path / "store"))
    for batch in ("d1", "d2"):
        store.write_batch(_requests(spark), LOG_TABLES["app_logs"], "batch", batch)
    assert sorted(p.name for p in Path(store.path("app_logs")).iterdir() if p.is_dir()) == ["batch=d1", "batch=d2"]
    assert store.scan_server("app_logs", 7).count() == 6
    assert len(store.scan_server("app_logs", 7).inputFiles()) == 2


def test_the_rollup_of_many_servers_lies_in_few_files(spark, tmp_path):
    store = FleetStore(spark, str(tmp_path))
    hours = traffic.hourly_rollup(_requests(spark), "2026-04-02 00:00:00")
    store.upsert_rollup(hours.where("server_id <= 50"))
    store.upsert_rollup(hours.where("server_id > 40").withColumn("error_count", F.lit(9).cast("bigint")), replace=hours.where("server_id < 3"))
    assert len(list(Path(store.newest("hourly_rollup")).glob("*.parquet"))) < SERVERS / 4
    found = {r.server_id: r.error_count for r in store.read("hourly_rollup").collect()}
    assert found == {s: 9 if s > 40 else 0 for s in range(3, SERVERS + 1)}


def test_a_delivery_is_not_cached_whole(spark):
    split = validate.split_log(_requests(spark), LOG_TABLES["app_logs"], registry(spark, range(1, SERVERS + 1)), persist=True)
    try:
        assert max(kept.count() for kept in split.cached) < 3 * SERVERS
    finally:
        split.release()


def test_reports_list_a_stored_table_once(spark, tmp_path, monkeypatch):
    store = FleetStore(spark, str(tmp_path))
    store.overwrite_small(registry(spark), "servers")
    store.write_batch(_requests(spark), LOG_TABLES["app_logs"], "batch", "d1")
    read, listed = FleetStore.read, []
    monkeypatch.setattr(FleetStore, "read", lambda self, name: listed.append(name) or read(self, name))
    reports.publish_reports(store)
    assert listed.count("app_logs") == 1


def test_a_micro_batch_is_logged_in_few_files(spark, tmp_path):
    log = VersionLog(FleetStore(spark, str(tmp_path)), LOG_TABLES["app_logs"], "requests")
    rows = _requests(spark).coalesce(2)
    for _ in range(2):  # a replay replaces what it wrote
        log.write(rows, 0)
    assert len(list(Path(log.path).rglob("*.parquet"))) <= 2
    assert log.all_versions().count() == 3 * SERVERS and log.all_versions().exceptAll(rows).isEmpty()


def test_rows_of_repeated_keys_are_looked_for_once(spark):
    split = validate.split_log(_requests(spark), LOG_TABLES["app_logs"], registry(spark, range(1, SERVERS + 1)), persist=True)
    try:
        leaves = split.rejected._jdf.queryExecution().withCachedData().collectLeaves()
        # The list of repeated keys is no longer joined with the delivery when its rejects are written.
        assert min(leaves.apply(i).output().size() for i in range(leaves.size())) > len(LOG_TABLES["app_logs"].key)
        assert (split.accepted.count(), split.rejected.count()) == (2 * SERVERS, SERVERS)
    finally:
        split.release()


def test_only_values_with_space_at_an_end_are_stripped(spark):
    values = ["a", " a", "a\t", "\r\n a b \x0b\f", "a\x85", "a \u2028", "\u2029a", " ", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    found = [r.v for r in df.select(text.strip_space(df.v).alias("v")).collect()]
    assert found == ["a", "a", "a", "a b", "a\x85", "a\u2028", "\u2029a", "", "", None]


def test_a_purge_takes_no_job_for_each_server_without_rows_left(spark, tmp_path):
    store = FleetStore(spark, str(tmp_path))
    late = F.when(F.col("server_id") > 5, F.col("app_timestamp")).otherwise(F.lit(str(T0 + dt.timedelta(days=9))).cast("timestamp_ntz"))
    store.write_batch(_requests(spark).withColumn("app_timestamp", late), LOG_TABLES["app_logs"], "batch", "d1")
    spark.sparkContext.setJobGroup("purge", "purge")
    try:
        found = store.purge(LOG_TABLES["app_logs"], "batch", str(T0 + dt.timedelta(days=1)))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("purge")) < SERVERS / 2
    assert {r.server_id: (r.removed_rows, r.kept_rows) for r in found.collect()} == {s: (3, 0) if s > 5 else (0, 3) for s in range(1, SERVERS + 1)}
    assert sorted(r.server_id for r in store.read("app_logs").collect()) == sorted(3 * [1, 2, 3, 4, 5])


def test_repeated_keys_are_counted_without_reading_other_columns(spark, tmp_path):
    _requests(spark).write.parquet(str(tmp_path / "requests"))
    raw = spark.read.parquet(str(tmp_path / "requests"))
    split = validate.split_log(raw, LOG_TABLES["app_logs"], registry(spark, range(1, SERVERS + 1)), persist=True)
    try:
        assert "ReadSchema: struct<server_id:bigint,app_log_id:bigint>" in split.cached[1]._jdf.queryExecution().executedPlan().toString()
        assert (split.accepted.count(), split.rejected.count()) == (2 * SERVERS, SERVERS)
    finally:
        split.release()
