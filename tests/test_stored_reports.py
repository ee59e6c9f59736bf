"""Reports over a filled store give the rows of the raw delivery, without validating again."""

from __future__ import annotations

import os

import pytest

from fleetlens.plans import reports

REPORTS = ["server_health", "fleet_health_daily", "peak_hours", "endpoint_hits", "top_client_ips", "event_type_traffic",
           "cost_per_server", "average_uptime", "crash_messages", "brute_force_bursts", "correlate_security",
           "requests_by_method", "status_summary", "high_cpu_readings", "server_last_activity"]


@pytest.fixture(scope="module")
def delivery(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def store(spark, delivery):
    return reports.ingest_fleet_batch_store(spark, delivery)


@pytest.mark.parametrize("name", REPORTS)
def test_stored_report_equals_report_on_the_delivery(spark, delivery, store, name):
    report = getattr(reports, name)
    stored, raw = report(spark, store), report(spark, delivery)
    assert stored.columns == raw.columns
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, raw.collect()))


def test_stored_report_neither_removes_duplicates_nor_checks_the_registry(spark, store):
    plan = reports.requests_per_server(spark, store)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1
    assert "Join" not in plan


def test_distinct_clients_are_estimated_within_five_percent(spark, delivery):
    exact = {(r.server_id, r.hour_bucket): r for r in reports.distinct_clients_hourly(spark, delivery).collect()}
    found = reports.approx_distinct_clients_hourly(spark, delivery).collect()
    assert {(r.server_id, r.hour_bucket) for r in found} == set(exact)
    for r in found:
        count = exact[r.server_id, r.hour_bucket].clients
        assert abs(r.approx_clients - count) <= max(1, 0.05 * count)
