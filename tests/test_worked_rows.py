"""Reports against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleet_rows import table, ts
from fleetlens.operators import health, security, sessions
from fleetlens.operators.percentiles import nearest_rank_percentiles


def test_uptime_of_a_server_with_closed_and_open_sessions(spark):
    rows = [dict(server_id=1, log_id=1, startup=ts("2026-03-01 00:00:00"), shutdown=ts("2026-03-01 03:00:00")),
            dict(server_id=1, log_id=2, startup=ts("2026-03-02 00:00:00"), shutdown=ts("2026-03-02 01:00:00")),
            dict(server_id=1, log_id=3, startup=ts("2026-03-03 00:00:00"))]
    assert [r[1] for r in sessions.average_uptime(table(spark, "sessions", rows)).collect()] == [2.0]


def test_high_cpu_excludes_the_threshold_itself(spark):
    rows = [dict(server_id=1, metric_id=i, log_id=1, metric_timestamp=ts("2026-03-01 00:00:00"), disk_space_usage_mb=1,
                 memory_space_usage_mb=1, cpu_utilization_pct=cpu) for i, cpu in enumerate((Decimal("85.00"), Decimal("85.01")))]
    found = health.high_cpu_readings(table(spark, "metrics", rows), server_id=1, above=85)
    assert [r.metric_id for r in found.collect()] == [1]


def test_requests_follow_an_alert_for_ten_minutes_and_count_once(spark):
    def event(at, level="Blocked", ip="192.0.2.1"):
        return dict(server_id=1, client_ip=ip, sec_timestamp=ts(f"2026-03-01 {at}"), security_level=level)

    def request(at, status=200, path="/a", ip="192.0.2.1"):
        return dict(server_id=1, client_ip=ip, app_timestamp=ts(f"2026-03-01 {at}"), status_code=status, end_point=path)

    events = [event("00:09:59"), event("00:10:00", "Suspicious"), event("00:30:00", "High"), event("05:00:00", ip="192.0.2.2")]
    requests = [request("00:09:58"), request("00:09:59", 404), request("00:12:00"), request("00:15:00", path="/A"),
                request("00:20:00", 399, "/b"), request("00:20:01"), request("00:30:05"), request("00:10:00", ip="192.0.2.3")]
    found = security.served_after_alert(table(spark, "app_logs", requests), table(spark, "security_logs", events))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "192.0.2.1", 2, 4, 3, 2, ts("2026-03-01 00:12:00")), (1, "192.0.2.2", 1, 0, 0, 0, None)]


def test_percentiles_are_the_smallest_values_that_reach_their_rank(spark):
    values = [("a", v) for v in (-25, -5, 3, 3, 14, 15, 16, 99, 1000, 1001)] + [("b", 7), ("b", None)]
    found = nearest_rank_percentiles(spark.createDataFrame(values, "kind string, v long"), "kind", "v", (50, 90, 95), width=10)
    assert sorted(tuple(r) for r in found.collect()) == [("a", 14, 1000, 1001), ("b", 7, 7, 7)]
