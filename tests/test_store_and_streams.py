"""The store and the streams: reruns add nothing, scans touch one server, bursts span micro-batches.

All rows are invented for the tests (documentation address ranges, made-up servers).
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleet_rows import registry, table, ts
from fleetlens.operators import security
from fleetlens.plans.ingest import FleetIngest, RejectedRowsError
from fleetlens.schemas import LOG_TABLES
from fleetlens.sources.store import FleetStore
from fleetlens.streaming.jobs import FleetStreams

T0 = dt.datetime(2026, 3, 2, 14, 0, 0)

SECURITY_ARROW = pa.schema([
    ("server_id", pa.int64()), ("sec_log_id", pa.int64()), ("log_id", pa.int64()),
    ("sec_timestamp", pa.timestamp("us")), ("client_ip", pa.string()), ("security_level", pa.string()),
    ("event_type_id", pa.int64()), ("end_point", pa.string()),
])


def _store(spark, tmp_path, name="store") -> FleetStore:
    store = FleetStore(spark, str(tmp_path / name))
    FleetIngest(store).load_registry(registry(spark), spark.createDataFrame([(1, "login")], "event_type_id bigint, event_name string"))
    return store


def _requests(n, server_ids=(1, 2, 3), start_id=0):
    return [dict(server_id=server_ids[i % len(server_ids)], app_log_id=start_id + i, log_id=1,
                 app_timestamp=T0 + dt.timedelta(minutes=7 * i), client_ip="192.0.2.1", http_method="GET",
                 event_type_id=1, end_point="/status", status_code=500 if i % 4 == 0 else 200)
            for i in range(n)]


def test_rerun_of_a_delivery_leaves_the_store_unchanged(spark, tmp_path):
    store = _store(spark, tmp_path)
    job = FleetIngest(store)
    raw = table(spark, "app_logs", _requests(30) + _requests(5))  # five keys delivered twice
    first = job.ingest_log(raw, LOG_TABLES["app_logs"], "d1")
    assert first.accepted.count() == 30
    assert first.rejected.where(F.array_contains("reasons", "duplicate_key")).count() == 5
    again = job.ingest_log(raw, LOG_TABLES["app_logs"], "d1")
    assert again.accepted.count() == 30
    # a later delivery repeating stored keys only adds its new keys
    later = table(spark, "app_logs", _requests(40))
    third = job.ingest_log(later, LOG_TABLES["app_logs"], "d2")
    stored = third.accepted
    assert stored.count() == 40
    assert stored.groupBy("server_id", "app_log_id").count().where("count > 1").count() == 0


def test_scan_server_reads_only_that_servers_folder(spark, tmp_path):
    store = _store(spark, tmp_path)
    FleetIngest(store).ingest_log(table(spark, "app_logs", _requests(30)), LOG_TABLES["app_logs"], "d1")
    one = store.scan_server("app_logs", 2)
    files = one.inputFiles()
    assert files and all("/server_id=2/" in f for f in files)
    assert {r.server_id for r in one.collect()} == {2}
    assert one.count() == 10
    assert store.scan_server("app_logs", 77).count() == 0


def test_alerts_are_not_repeated_on_rerun(spark, tmp_path):
    store = _store(spark, tmp_path)
    job = FleetIngest(store)
    rows = [dict(server_id=1, sec_log_id=i, log_id=1, sec_timestamp=T0 + dt.timedelta(seconds=5 * i),
                 client_ip="198.18.0.1", security_level=lvl, event_type_id=1, end_point="/login")
            for i, lvl in enumerate(["Blocked", "Suspicious", "Blocked", "High", "Low"])]
    job.ingest_log(table(spark, "security_logs", rows), LOG_TABLES["security_logs"], "d1")
    for _ in range(2):
        job.raise_security_alerts("2026-03-03 00:00:00")
        alerts = job.detect_brute_force("2026-03-03 00:00:00")
    kinds = sorted(r.alert_type for r in alerts.collect())
    assert kinds == ["BRUTE_FORCE", "SECURITY_BLOCK", "SECURITY_BLOCK", "SECURITY_BLOCK"]


def test_rollup_upsert_corrects_an_old_hour(spark, tmp_path):
    store = _store(spark, tmp_path)
    job = FleetIngest(store)
    job.ingest_log(table(spark, "app_logs", _requests(12)), LOG_TABLES["app_logs"], "d1")
    job.refresh_hourly_rollup("2026-03-03 00:00:00")
    late = [dict(server_id=1, app_log_id=500, log_id=1, app_timestamp=T0 + dt.timedelta(minutes=1),
                 client_ip="192.0.2.1", http_method="GET", event_type_id=1, end_point="/", status_code=503)]
    job.ingest_log(table(spark, "app_logs", late), LOG_TABLES["app_logs"], "d2")
    rollup = job.refresh_hourly_rollup("2026-03-04 00:00:00")
    first_hour = [r for r in rollup.collect() if r.server_id == 1 and r.hour_bucket == T0]
    # three requests of that hour were stored, one an error; the late error makes four and two
    assert [(r.request_count, r.error_count) for r in first_hour] == [(4, 2)]
    assert rollup.groupBy("server_id", "hour_bucket").count().where("count > 1").count() == 0
    stored_requests = store.read("app_logs").count()
    assert rollup.agg(F.sum("request_count")).first()[0] == stored_requests


def _land(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=SECURITY_ARROW), os.path.join(folder, name))


def test_stream_burst_split_across_micro_batches_alerts_once(spark, tmp_path):
    store = _store(spark, tmp_path)
    src = str(tmp_path / "landing")
    burst = [dict(server_id=1, sec_log_id=i, log_id=1, sec_timestamp=ts(f"2026-03-02 14:30:{10 + 5 * i:02d}"),
                  client_ip="198.18.3.3", security_level="Suspicious", event_type_id=1, end_point="/admin")
             for i in range(5)]
    # two hits per file, one file per micro-batch: no single batch holds three
    _land(src, "a.parquet", burst[:2])
    _land(src, "b.parquet", burst[2:4])
    streams = FleetStreams(store)
    # the minute is not settled yet, so its count may still grow
    assert streams.run_brute_force(src, max_files_per_trigger=1).count() == 0
    # restart on the same checkpoint with the fifth hit and a replayed copy of an old file
    _land(src, "c.parquet", burst[4:] + burst[:1])
    assert streams.run_brute_force(src, max_files_per_trigger=1).count() == 0
    # a much later event settles it, with the hits of all runs counted
    _land(src, "d.parquet", [burst[0] | {"sec_log_id": 99, "sec_timestamp": burst[0]["sec_timestamp"] + dt.timedelta(hours=1)}])
    alerts = streams.run_brute_force(src, max_files_per_trigger=1)
    assert ["Detected 5 suspicious attempts" in r.details for r in alerts.collect()] == [True]
    # the stream's view of the events equals batch detection over all rows
    batch = security.brute_force_bursts(table(spark, "security_logs", burst)).collect()
    assert [(b.attempt_count, b.first_attempt) for b in batch] == [(5, ts("2026-03-02 14:30:10"))]


def test_stream_security_alerts_exactly_once_across_restarts(spark, tmp_path):
    store = _store(spark, tmp_path)
    src = str(tmp_path / "landing")
    rows = [dict(server_id=1 + i % 3, sec_log_id=i, log_id=1, sec_timestamp=T0 + dt.timedelta(seconds=i),
                 client_ip="198.18.0.9", security_level=["Blocked", "Suspicious", "High", " blocked "][i % 4],
                 event_type_id=1, end_point="/x") for i in range(20)]
    _land(src, "a.parquet", rows[:10])
    streams = FleetStreams(store)
    streams.run_security_alerts(src, max_files_per_trigger=1)
    _land(src, "b.parquet", rows[5:])  # half of it a redelivery of the first file
    alerts = streams.run_security_alerts(src, max_files_per_trigger=1)
    want = {(r["server_id"], r["sec_log_id"]) for r in rows if r["security_level"].strip().lower()
            in ("blocked", "suspicious")}
    got = [(r.server_id, int(r.alert_id.rsplit("/", 1)[1])) for r in alerts.collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_strict_ingest_refuses_a_delivery_with_bad_rows(spark, tmp_path):
    store = _store(spark, tmp_path)
    rows = _requests(4)
    rows[1]["status_code"] = 999
    with pytest.raises(RejectedRowsError) as err:
        FleetIngest(store).ingest_log(table(spark, "app_logs", rows), LOG_TABLES["app_logs"], "d1", strict=True)
    assert err.value.counts == {"out_of_range": 1}
    assert not store.exists("app_logs")
    clean = FleetIngest(store).ingest_log(table(spark, "app_logs", _requests(4)), LOG_TABLES["app_logs"], "d1",
                                          strict=True)
    assert clean.accepted.count() == 4


@pytest.fixture(scope="module")
def split_delivery(spark, data_dir, tmp_path_factory):
    """The odd-rows tables cut into four landing files each, in stored (arrival) order."""
    src = os.path.join(data_dir, "odd")
    landing = tmp_path_factory.mktemp("landing")
    for name in ("sessions", "metrics", "app_logs", "security_logs", "production_logs"):
        whole = pq.read_table(os.path.join(src, f"{name}.parquet"))
        step = -(-whole.num_rows // 4)
        folder = landing / name
        folder.mkdir()
        for i in range(4):
            pq.write_table(whole.slice(i * step, step), str(folder / f"part-{i}.parquet"))
    return src, landing


def _fresh_streams(spark, src, tmp_path):
    from fleetlens.sources.tables import read_raw

    store = FleetStore(spark, str(tmp_path / "store"))
    FleetIngest(store).load_registry(read_raw(spark, src, "servers"), read_raw(spark, src, "event_types"))
    return FleetStreams(store)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_streams_of_a_delivery_of_part_files_equal_batch_jobs(spark, split_delivery, tmp_path):
    from fleetlens.plans import reports
    from fleetlens.streaming import jobs

    src, landing = split_delivery
    parts = tmp_path / "parts"
    parts.mkdir()
    for name in ("servers", "event_types"):
        os.symlink(os.path.join(src, f"{name}.parquet"), parts / f"{name}.parquet")
    for folder in landing.iterdir():
        os.symlink(folder, parts / f"{folder.name}.parquet")
    cols = ["server_id", "prod_timestamp", "message"]
    assert _rows(jobs.stream_crash_messages(spark, str(parts)), cols) == _rows(reports.crash_messages(spark, src), cols)


def test_ingest_stream_stores_what_batch_ingest_stores(spark, split_delivery, tmp_path):
    from fleetlens.plans import ingest

    src, landing = split_delivery
    streams = _fresh_streams(spark, src, tmp_path)
    # another stream over the same table, with other micro-batches, shares the store
    streams.run_hourly_rollup(str(landing / "security_logs").replace("security_logs", "app_logs"))
    stored = streams.run_ingest(str(landing / "security_logs"), "security_logs", max_files_per_trigger=1)
    batch = ingest.ingest_table(spark, src, "security_logs")
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, batch.accepted.collect()))
    ours = streams.store.read_quarantine("security_logs")
    assert sorted(map(repr, ours.collect())) == sorted(map(repr, batch.rejected.collect()))
    assert streams.store.scan_server("security_logs", 1).count() == batch.accepted.where("server_id = 1").count()


def test_new_files_under_a_used_path_are_a_new_delivery(spark, tmp_path):
    from fleetlens.plans import ingest

    store = FleetStore(spark, str(tmp_path / "store"))
    folder = tmp_path / "delivery"
    registry(spark).write.parquet(str(folder / "servers.parquet"))
    spark.createDataFrame([(1, "x")], "event_type_id bigint, event_name string").write.parquet(str(folder / "event_types.parquet"))
    for start, total in ((0, 6), (6, 12), (6, 12)):
        if start + 6 == total and store.read("app_logs").count() < total:
            table(spark, "app_logs", _requests(6, start_id=start)).write.mode("overwrite").parquet(str(folder / "app_logs.parquet"))
        assert ingest.ingest_table(spark, str(folder), "app_logs", store).accepted.count() == total


def test_legacy_tables_merge_into_a_filled_store_once(spark, tmp_path):
    store = _store(spark, tmp_path)
    job = FleetIngest(store)
    job.ingest_log(table(spark, "app_logs", _requests(6)), LOG_TABLES["app_logs"], "d1")
    for _ in range(2):
        legacy = {1: table(spark, "app_logs", _requests(4, (1,), start_id=100)).drop("server_id")}
        assert job.consolidate(legacy).count() == 10


def test_last_seen_survives_a_reload_and_an_interrupted_write(spark, tmp_path):
    store = _store(spark, tmp_path)
    rows = [dict(server_id=1, log_id=1, startup=T0)]
    FleetIngest(store).ingest_log(table(spark, "sessions", rows), LOG_TABLES["sessions"], "d1")
    FleetIngest(store).refresh_last_seen()
    FleetIngest(store).load_registry(registry(spark), spark.createDataFrame([(1, "x")], "event_type_id bigint, event_name string"))
    os.makedirs(tmp_path / "store" / "servers" / "v999999999999")  # a write that never completed
    assert {r.server_id: r.last_seen for r in store.registry().collect()} == {1: T0, 2: None, 3: None}


def test_log_rows_need_a_registry(spark, tmp_path):
    from fleetlens.sources.store import MissingTableError

    with pytest.raises(MissingTableError):
        FleetIngest(FleetStore(spark, str(tmp_path))).ingest_log(table(spark, "app_logs", _requests(2)), LOG_TABLES["app_logs"], "d1")


def test_rejects_keep_the_level_and_repeated_servers_are_rejected(spark, tmp_path):
    from fleetlens.operators import validate

    event = dict(server_id=1, sec_log_id=1, log_id=1, sec_timestamp=T0, client_ip="192.0.2.1", security_level="Critical", event_type_id=1, end_point="/")
    split = validate.split_log(table(spark, "security_logs", [event]), LOG_TABLES["security_logs"], registry(spark))
    assert [(r.security_level, r.reasons) for r in split.rejected.collect()] == [("Critical", ["bad_level"])]
    new = [dict(server_id=i, ip_address=ip, log_format="JSON", location="x") for i, ip in ((7, "10.1.1.2"), (7, "10.1.1.1"), (8, "10.1.1.2"))]
    split = validate.split_servers(table(spark, "servers", new))
    assert _rows(split.accepted, ["server_id", "ip_address"]) == [(7, "10.1.1.1"), (8, "10.1.1.2")]
    assert _rows(split.rejected, ["server_id", "ip_address"]) == [(7, "10.1.1.2")]
