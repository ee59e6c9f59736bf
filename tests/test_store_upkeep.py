"""Upkeep of a filled store: reruns after a registry change, readmission, retention, published reports and live streams.

All rows are invented for the tests (documentation address ranges, made-up servers).
"""

from __future__ import annotations

import datetime as dt
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleet_rows import registry, table, ts
from fleetlens.plans import reports
from fleetlens.plans.ingest import FleetIngest
from fleetlens.schemas import LOG_TABLES
from fleetlens.sources.store import FleetStore
from fleetlens.streaming.jobs import FleetStreams

T0 = dt.datetime(2026, 3, 2, 14, 0, 0)
NAMES = "event_type_id bigint, event_name string"
REQUESTS, EVENTS = LOG_TABLES["app_logs"], LOG_TABLES["security_logs"]


def _store(spark, path, ids=(1, 2, 3)) -> FleetStore:
    store = FleetStore(spark, str(path))
    FleetIngest(store).load_registry(registry(spark, ids), spark.createDataFrame([(1, "login")], NAMES))
    return store


def _request(server, number, minutes=0, **more):
    return dict(server_id=server, app_log_id=number, log_id=1, app_timestamp=T0 + dt.timedelta(minutes=minutes), client_ip=" 192.0.2.1 ",
                http_method="get", event_type_id=1, end_point="/status", status_code=200) | more


def _event(server, number, seconds=0, **more):
    return dict(server_id=server, sec_log_id=number, log_id=1, sec_timestamp=T0 + dt.timedelta(seconds=seconds), client_ip="198.18.0.1",
                security_level="Suspicious", event_type_id=1, end_point="/login") | more


def _rows(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


def test_a_rerun_after_a_registry_change_accounts_for_every_row(spark, tmp_path):
    store = _store(spark, tmp_path / "store")
    raw = table(spark, "app_logs", [_request(1 + i % 3, i) for i in range(30)])
    other = table(spark, "app_logs", [_request(2, 100)])
    FleetIngest(store).ingest_log(raw, REQUESTS, "d1")
    FleetIngest(store).ingest_log(other, REQUESTS, "d2")
    store.overwrite_small(store.registry().where("server_id != 2"), "servers")
    found = FleetIngest(store).ingest_log(raw, REQUESTS, "d1")
    # Ten rows are rejected now and no longer stored; the other delivery stays as it was.
    assert Counter(r.server_id for r in found.accepted.collect()) == {1: 10, 2: 1, 3: 10}
    assert [r.reasons for r in found.rejected.collect()] == [["unknown_server"]] * 10


def test_rejected_rows_keep_their_values_as_delivered(spark, tmp_path):
    odd = [_event(9, 1, client_ip=" FE80::1 ", security_level=" high ", sec_timestamp=ts("2026-03-02 14:00:00.7")),
           _event(1, 2, security_level=" Critical"), _event(1, 3, client_ip=" FE80::1 "), _event(1, 3, client_ip="fe80::1"),
           _event(1, 3, client_ip="fe80::1")]
    raw = table(spark, "security_logs", odd)
    found = FleetIngest(_store(spark, tmp_path / "store")).ingest_log(raw, EVENTS, "d1")
    rejected = _rows(found.rejected.drop("reasons"))
    assert len(found.accepted.collect()) == 1 and rejected.total() == 4 and not rejected - _rows(raw)


def test_rows_of_new_servers_are_readmitted_once(spark, tmp_path):
    store = _store(spark, tmp_path / "store", (1, 2))
    job = FleetIngest(store)
    raw = [_request(s, i) for s in (1, 2, 3, 4) for i in range(5)] + [_request(3, 0), _request(3, 7, status_code=999)]
    job.ingest_log(table(spark, "app_logs", raw), REQUESTS, "d1")
    job.ingest_log(table(spark, "app_logs", [_request(3, 1), _request(3, 50)]), REQUESTS, "d2")
    job.onboard(registry(spark, (3,)), "new")
    found = {r.server_id: tuple(r)[1:] for r in job.readmit(REQUESTS).collect()}
    assert found == {3: (9, 6, 3), 4: (5, 0, 5)}
    whole = _store(spark, tmp_path / "whole")
    expected = FleetIngest(whole).ingest_log(table(spark, "app_logs", [*raw, _request(3, 1), _request(3, 50)]), REQUESTS, "d1")
    stored, left = _rows(store.read("app_logs")), _rows(store.read_quarantine("app_logs"))
    assert stored == _rows(expected.accepted) and left == _rows(expected.rejected)
    assert {r.server_id: tuple(r)[1:] for r in job.readmit(REQUESTS).collect()} == {4: (5, 0, 5)}
    assert (_rows(store.read("app_logs")), _rows(store.read_quarantine("app_logs"))) == (stored, left)


def test_expired_rows_go_and_an_interrupted_purge_is_finished(spark, tmp_path, monkeypatch):
    store = _store(spark, tmp_path / "store")
    job = FleetIngest(store)
    days = [(1, 0), (1, 40), (2, 40), (3, 0), (3, 10)]
    job.ingest_log(table(spark, "app_logs", [_request(s, i, minutes=1440 * d) for i, (s, d) in enumerate(days)]), REQUESTS, "d1")
    job.refresh_hourly_rollup("2026-04-30 00:00:00")
    hours = _rows(store.read("hourly_rollup"))
    with monkeypatch.context() as patch:
        patch.setattr(FleetStore, "_overwrite_parts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job.purge_expired("2026-04-11 14:00:00", 30)
    found = {r.server_id: tuple(r)[2:] for r in job.purge_expired("2026-04-11 14:00:00", 30).collect()}
    later = T0 + dt.timedelta(days=40)
    assert found[2] == (0, 1, later) and found[3] == (1, 1, T0 + dt.timedelta(days=10)) and found[1][1:] == (1, later)
    assert sorted(r.app_log_id for r in store.read("app_logs").collect()) == [1, 2, 4]
    assert {r.removed_rows for r in job.purge_expired("2026-04-11 14:00:00", 30).collect()} == {0}
    job.refresh_hourly_rollup("2026-04-30 00:00:00")
    assert _rows(store.read("hourly_rollup")) == hours


def test_a_delivery_that_a_purge_had_moved_away_is_put_back(spark, tmp_path, monkeypatch):
    store = _store(spark, tmp_path / "store")
    FleetIngest(store).ingest_log(table(spark, "app_logs", [_request(1, 1), _request(1, 2, minutes=1440 * 40)]), REQUESTS, "d1")
    move = FleetStore._move
    with monkeypatch.context() as patch:
        patch.setattr(FleetStore, "_move", lambda self, source, target: move(self, source, target) if target.endswith("/old/batch=d1") else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.purge(REQUESTS, "batch", "2026-04-01 00:00:00")
    assert store.read("app_logs").isEmpty()
    assert [tuple(r)[1:3] for r in store.purge(REQUESTS, "batch", "2026-04-01 00:00:00").collect()] == [(1, 1)]
    assert [r.app_log_id for r in store.read("app_logs").collect()] == [2]


def test_first_alerts_look_for_none_to_withdraw(spark, tmp_path, monkeypatch):
    job = FleetIngest(_store(spark, tmp_path / "store"))
    events = table(spark, "security_logs", [_event(1, 1), _event(1, 2, security_level="Low")])
    read, looked = FleetStore.read, []
    monkeypatch.setattr(FleetStore, "read", lambda self, name: looked.append(name) or read(self, name))
    job.correct_security_alerts(events, "2026-04-02 00:00:00")
    assert looked == ["alerts"]  # only for ids that are stored already
    assert [r.alert_id for r in read(job.store, "alerts").collect()] == ["SECURITY_BLOCK/1/1"]


def test_published_reports_equal_the_queries(spark, tmp_path):
    store = _store(spark, tmp_path / "store")
    job = FleetIngest(store)
    for name in LOG_TABLES:
        job.ingest_log(table(spark, name, []), LOG_TABLES[name], "d0")
    job.ingest_log(table(spark, "app_logs", [_request(2, i, minutes=7 * i) for i in range(20)]), REQUESTS, "d1")
    job.ingest_log(table(spark, "security_logs", [_event(1, i, 5 * i) for i in range(5)]), EVENTS, "d1")
    for _ in range(2):
        found = {r.report_name: r.report_rows for r in reports.publish_reports(store).collect()}
        assert len(found) == 13 and found["brute_force_bursts"] == 1 and found["crash_messages"] == 0
        for report in reports.PUBLISHED:
            assert _rows(store.read_small(f"reports/{report.__name__}")) == _rows(report(spark, store))


def _land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_lateness_alerts_each_burst_once_and_drops_later_hits(spark, tmp_path, monkeypatch):
    streams, place = FleetStreams(_store(spark, tmp_path / "store")), str(tmp_path / "landing")
    monkeypatch.setattr("fleetlens.streaming.jobs.VersionLog", None)  # no row is stored to be read again
    source = f"{place}/*"
    run = lambda: streams.run_brute_force(source, lateness="10 minutes")
    _land(table(spark, "security_logs", [_event(1, 1, 5), _event(1, 2, 9), _event(1, 1, 5), _event(7, 1, 5)]), place, "a")
    assert run().count() == 0
    # Nine minutes later one more hit of that minute is in time.
    _land(table(spark, "security_logs", [_event(1, 3, 1), _event(2, 1, 540)]), place, "b")
    assert run().count() == 0
    _land(table(spark, "security_logs", [_event(2, 2, 3600)]), place, "c")
    alerts = run()
    assert [r.details[:30] for r in alerts.collect()] == ["Detected 3 suspicious attempts"]
    _land(table(spark, "security_logs", [_event(1, i, 20 + i) for i in range(4, 9)] + [_event(2, 3, 7200)]), place, "d")
    assert run().count() == 1


def test_lateness_keeps_hours_current_in_bounded_state(spark, tmp_path):
    streams, place = FleetStreams(_store(spark, tmp_path / "store")), str(tmp_path / "landing")
    timely = [[_request(1, 1), _request(1, 2, 5, status_code=500), _request(1, 1)], [_request(1, 3, 90), _request(2, 1, 100)],
              [_request(1, 4, 50), _request(1, 5, 400)]]
    for i, rows in enumerate(timely):
        _land(table(spark, "app_logs", rows), place, f"f{i}")
        found = streams.run_hourly_rollup(f"{place}/*", lateness="1 hour")
    whole = _store(spark, tmp_path / "whole")
    FleetIngest(whole).ingest_log(table(spark, "app_logs", [r for rows in timely for r in rows]), REQUESTS, "d")
    expected = _rows(FleetIngest(whole).refresh_hourly_rollup("2026-04-02 00:00:00").drop("last_refreshed"))
    assert _rows(found.drop("last_refreshed")) == expected
    _land(table(spark, "app_logs", [_request(1, 9, 3)]), place, "late")
    assert _rows(streams.run_hourly_rollup(f"{place}/*", lateness="1 hour").drop("last_refreshed")) == expected


def test_five_streams_fill_one_store_in_any_grouping(spark, tmp_path):
    logs = {
        "sessions": [dict(server_id=1, log_id=1, startup=T0 + dt.timedelta(hours=1)), dict(server_id=1, log_id=1, startup=T0), dict(server_id=2, log_id=1, startup=T0)],
        "metrics": [dict(server_id=1, metric_id=i, log_id=1, metric_timestamp=T0, temperature_c=Decimal(20), cpu_utilization_pct=Decimal(5), disk_space_usage_mb=1, memory_space_usage_mb=1) for i in (1, 1, 2)],
        "app_logs": [_request(1, 1, status_code=500), _request(2, 1), _request(9, 1)],
        "security_logs": [_event(1, 1, 4), _event(1, 2, 8), _event(1, 3, 9), _event(1, 3, 2, security_level="Low"), _event(2, 1)],
        "production_logs": [dict(server_id=3, prod_log_id=1, log_id=1, prod_timestamp=T0, developer_id=1, process_id=1, status_code=200, message="ok")],
    }
    results = []
    for parts in (1, 3):
        streams, place = FleetStreams(_store(spark, tmp_path / f"store{parts}")), tmp_path / f"landing{parts}"
        for part in range(parts):
            for name, rows in logs.items():
                _land(table(spark, name, rows[part::parts]), f"{place}/{name}", f"f{part}")
            found = streams.run_fleet({name: {"source": f"{place}/{name}/*"} for name in logs}, max_files_per_trigger=1)
        results.append({r.server_id: tuple(r)[1:] for r in found.collect()})
    # The third event's preferred version is harmless, so two suspicious events make no burst.
    assert results[0] == {1: (T0, 1, 2, 1, 1, 3, 0, 2, 0), 2: (T0, 1, 0, 1, 0, 1, 0, 1, 0), 3: (None, 0, 0, 0, 0, 0, 1, 0, 0)}
    assert results[1] == results[0]
    again = streams.run_fleet({name: {"source": f"{place}/{name}/*"} for name in logs})
    assert {r.server_id: tuple(r)[1:] for r in again.collect()} == results[1]


def test_concurrent_writers_of_the_registry_lose_nothing(spark, tmp_path):
    store = _store(spark, tmp_path / "store")
    both_read = threading.Barrier(2)

    def seen(server: int) -> int:
        """Set one server's time on the registry as read, which both writers do before either writes; returns the tries."""
        tries = []

        def change(servers):
            tries.append(server)
            if len(tries) == 1:
                both_read.wait(60)
            now = F.lit(str(T0)).cast("timestamp_ntz")
            return servers.withColumn("last_seen", F.when(F.col("server_id") == server, now).otherwise(F.col("last_seen")))

        FleetStore(spark, store.root).update_small("servers", change)
        return len(tries)

    with ThreadPoolExecutor(2) as pool:
        assert sorted(pool.map(seen, (1, 2))) == [1, 2]
    assert {r.server_id: r.last_seen for r in store.registry().collect()} == {1: T0, 2: T0, 3: None}


def test_a_taken_version_is_never_replaced(spark, tmp_path, monkeypatch):
    store = _store(spark, tmp_path / "store")
    number = store._next_version("servers")
    late = store._write_aside(registry(spark, (9,)), "servers")
    store.overwrite_small(registry(spark, (4, 5)), "servers")
    with monkeypatch.context() as patch:
        patch.setattr(FleetStore, "_next_version", lambda *_: number)  # as if the other writer had come right after the look
        assert not store._publish(late, "servers", number)
    assert sorted(r.server_id for r in store.registry().collect()) == [4, 5]
    assert spark.read.parquet(late).count() == 1


def test_servers_onboarded_between_stream_runs_stay(spark, tmp_path):
    store, place = _store(spark, tmp_path / "store", (1,)), tmp_path / "landing"
    sources = {"sessions": {"source": f"{place}/*"}}
    _land(table(spark, "sessions", [dict(server_id=1, log_id=1, startup=T0)]), place, "a")
    FleetStreams(store).run_fleet(sources)
    FleetIngest(store).onboard(registry(spark, (2, 3)), "new")
    _land(table(spark, "sessions", [dict(server_id=2, log_id=1, startup=T0)]), place, "b")
    FleetStreams(store).run_fleet(sources)
    assert {r.server_id: r.last_seen for r in store.registry().collect()} == {1: T0, 2: T0, 3: None}


def test_only_stored_keys_in_the_range_of_new_ids_are_read(spark, tmp_path):
    job = FleetIngest(_store(spark, tmp_path / "store"))
    job.ingest_log(table(spark, "app_logs", [_request(1, i) for i in range(50)]), REQUESTS, "d1")
    again = table(spark, "app_logs", [_request(1, i) for i in (48, 49, 50, 51)])
    keys = job._other_batches_keys(REQUESTS, "d2", again)
    assert sorted(r.app_log_id for r in keys.collect()) == [48, 49]
    assert "GreaterThanOrEqual(app_log_id,48)" in keys._jdf.queryExecution().executedPlan().toString()
    found = job.ingest_log(again, REQUESTS, "d2")
    assert found.accepted.count() == 52 and [r.reasons for r in found.rejected.where("app_log_id >= 48").collect()] == [["duplicate_key"]] * 2
    job.ingest_log(table(spark, "app_logs", []), REQUESTS, "d3")
    assert job.store.read("app_logs").count() == 52
