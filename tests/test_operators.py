"""Operators on small built tables, each checked against a brute-force computation in Python.

The rows are invented for the tests: addresses from documentation ranges,
made-up servers and times around one afternoon.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from fleet_rows import registry, table, ts
from fleetlens.operators import health, security, traffic, validate
from fleetlens.schemas import LOG_TABLES

T0 = dt.datetime(2026, 3, 2, 14, 0, 0)


def _sec(t: dt.datetime, s: float) -> dt.datetime:
    return t + dt.timedelta(seconds=s)


# --------------------------------------------------------------------------- validation


def test_split_log_accounts_for_every_row(spark):
    rows = [
        # a clean row, repeated exactly three times (redelivery)
        dict(server_id=1, app_log_id=1, log_id=1, app_timestamp=ts("2026-03-02 14:00:00.4"),
             client_ip=" 192.0.2.1\t", http_method=" get ", event_type_id=1, end_point="/a", status_code=200),
        dict(server_id=1, app_log_id=1, log_id=1, app_timestamp=ts("2026-03-02 14:00:00.4"),
             client_ip=" 192.0.2.1\t", http_method=" get ", event_type_id=1, end_point="/a", status_code=200),
        dict(server_id=1, app_log_id=1, log_id=1, app_timestamp=ts("2026-03-02 14:00:00.4"),
             client_ip=" 192.0.2.1\t", http_method=" get ", event_type_id=1, end_point="/a", status_code=200),
        # same key, a later time: loses to the earlier version
        dict(server_id=1, app_log_id=1, log_id=1, app_timestamp=ts("2026-03-02 14:05:00"),
             client_ip="192.0.2.1", http_method="GET", event_type_id=1, end_point="/a", status_code=500),
        # unknown server
        dict(server_id=99, app_log_id=1, log_id=1, app_timestamp=ts("2026-03-02 14:00:00"),
             client_ip="192.0.2.9", http_method="GET", event_type_id=1, end_point="/a", status_code=200),
        # status out of range and a method longer than ten characters
        dict(server_id=2, app_log_id=7, log_id=1, app_timestamp=ts("2026-03-02 14:00:00"),
             client_ip="192.0.2.2", http_method="PROPFINDXYZW", event_type_id=1, end_point="/b", status_code=999),
        # null time
        dict(server_id=2, app_log_id=8, log_id=1, app_timestamp=None,
             client_ip="192.0.2.2", http_method="GET", event_type_id=1, end_point="/b", status_code=200),
        # upper-case IPv6 with an unknown event type (kept) and half-up rounding
        dict(server_id=3, app_log_id=1, log_id=2, app_timestamp=ts("2026-03-02 14:00:00.5"),
             client_ip="2001:DB8::1", http_method="post", event_type_id=14, end_point="/c", status_code=404),
        # a null event type is a null column
        dict(server_id=3, app_log_id=2, log_id=2, app_timestamp=ts("2026-03-02 14:00:00"),
             client_ip="192.0.2.3", http_method="GET", event_type_id=None, end_point="/c", status_code=200),
    ]
    raw = table(spark, "app_logs", rows)
    split = validate.split_log(raw, LOG_TABLES["app_logs"], registry(spark))
    accepted = {(r.server_id, r.app_log_id): r for r in split.accepted.collect()}
    rejected = split.rejected.collect()
    assert len(accepted) + len(rejected) == len(rows)
    assert set(accepted) == {(1, 1), (3, 1)}
    kept = accepted[(1, 1)]
    assert kept.app_timestamp == ts("2026-03-02 14:00:00")
    assert (kept.client_ip, kept.http_method, kept.status_code) == ("192.0.2.1", "GET", 200)
    v6 = accepted[(3, 1)]
    assert (v6.client_ip, v6.http_method, v6.app_timestamp) == ("2001:db8::1", "POST", ts("2026-03-02 14:00:01"))
    reasons = Counter(tuple(r.reasons) for r in rejected)
    assert reasons[("duplicate_key",)] == 3
    assert reasons[("unknown_server",)] == 1
    assert reasons[("too_long", "out_of_range")] == 1
    assert reasons[("null_value",)] == 2


def test_split_log_against_stored_keys_adds_nothing_on_rerun(spark):
    rows = [dict(server_id=1, sec_log_id=i, log_id=1, sec_timestamp=_sec(T0, i), client_ip="198.18.0.1",
                 security_level=lvl, event_type_id=1, end_point="/login")
            for i, lvl in enumerate([" suspicious", "BLOCKED ", "Critical", "", None, "High"])]
    raw = table(spark, "security_logs", rows)
    table_meta = LOG_TABLES["security_logs"]
    first = validate.split_log(raw, table_meta, registry(spark))
    levels = {r.sec_log_id: r.security_level for r in first.accepted.collect()}
    assert levels == {0: "Suspicious", 1: "Blocked", 5: "High"}
    bad = {r.sec_log_id: tuple(r.reasons) for r in first.rejected.collect()}
    assert bad == {2: ("bad_level",), 3: ("bad_level",), 4: ("null_value",)}
    again = validate.split_log(raw, table_meta, registry(spark), stored_keys=first.accepted)
    assert again.accepted.count() == 0
    assert again.rejected.where(F.array_contains("reasons", "duplicate_key")).count() == 3


def test_split_servers_keeps_smaller_id_per_address(spark):
    servers = table(spark, "servers", [
        dict(server_id=1, ip_address=" 10.0.0.1 ", log_format="JSON", location="a"),
        dict(server_id=2, ip_address="10.0.0.1", log_format="XML", location="b"),
        dict(server_id=3, ip_address="2001:DB8::5", log_format="json ", location="c" * 101),
        dict(server_id=4, ip_address=None, log_format="JSON", location="d"),
        dict(server_id=5, ip_address="2001:DB8::5", log_format="PlainText", location="e"),
    ])
    split = validate.split_servers(servers)
    assert sorted((r.server_id, r.ip_address) for r in split.accepted.collect()) == [
        (1, "10.0.0.1"), (5, "2001:db8::5")]
    assert sorted((r.server_id, tuple(r.reasons)) for r in split.rejected.collect()) == [
        (2, ("duplicate_key",)), (3, ("too_long",)), (4, ("null_value",))]


# --------------------------------------------------------------------------- security


def test_bursts_use_calendar_minutes_and_ignore_endpoint_case(spark):
    times = ["14:00:57", "14:00:58", "14:00:59", "14:01:00", "14:01:01", "14:02:10", "14:02:20", "14:02:30"]
    rows = [dict(server_id=1, sec_log_id=i, log_id=1, sec_timestamp=ts(f"2026-03-02 {t}"),
                 client_ip="198.18.0.7", security_level=("Blocked" if i % 2 else "Suspicious"),
                 event_type_id=1, end_point=("/Login" if i < 6 else "/admin"))
            for i, t in enumerate(times)]
    # the same address on /login at High level, and on another path: neither counts
    rows += [dict(server_id=1, sec_log_id=100 + i, log_id=1, sec_timestamp=ts("2026-03-02 14:02:40"),
                  client_ip="198.18.0.7", security_level=lvl, event_type_id=1, end_point=ep)
             for i, (lvl, ep) in enumerate([("High", "/login"), ("Blocked", "/login/x")])]
    out = security.brute_force_bursts(table(spark, "security_logs", rows)).collect()
    got = sorted((r.attempt_count, r.first_attempt, r.last_attempt) for r in out)
    assert got == [(3, ts("2026-03-02 14:00:57"), ts("2026-03-02 14:00:59")),
                   (3, ts("2026-03-02 14:02:10"), ts("2026-03-02 14:02:30"))]


def test_correlate_security_equals_all_pairs_in_window(spark):
    rnd = random.Random(7)
    ips = ["192.0.2.1", "192.0.2.2"]
    reqs = [dict(server_id=rnd.choice([1, 2]), app_log_id=i, log_id=1, client_ip=rnd.choice(ips),
                 app_timestamp=_sec(T0, rnd.randrange(0, 3600, 30)), http_method="GET", event_type_id=1,
                 end_point=f"/p{i % 3}", status_code=200) for i in range(120)]
    secs = [dict(server_id=rnd.choice([1, 2]), sec_log_id=i, log_id=1, client_ip=rnd.choice(ips),
                 sec_timestamp=_sec(T0, rnd.randrange(-600, 4200, 30)),
                 security_level=rnd.choice(["High", "Low"]), event_type_id=2, end_point="/x")
            for i in range(80)]
    # exact boundaries: same second and exactly ten minutes later both count
    reqs.append(dict(server_id=1, app_log_id=999, log_id=1, client_ip="192.0.2.9", app_timestamp=T0,
                     http_method="GET", event_type_id=1, end_point="/edge", status_code=200))
    secs += [dict(server_id=1, sec_log_id=900 + k, log_id=1, client_ip="192.0.2.9",
                  sec_timestamp=_sec(T0, d), security_level="High", event_type_id=2, end_point="/x")
             for k, d in enumerate([0, 600, 601, -1])]
    got = security.correlate_security(table(spark, "app_logs", reqs), table(spark, "security_logs", secs))
    got = Counter((r.server_id, r.client_ip, r.app_timestamp, r.sec_timestamp, r.end_point) for r in got.collect())
    want = Counter(
        (a["server_id"], a["client_ip"], a["app_timestamp"], s["sec_timestamp"], a["end_point"])
        for a in reqs for s in secs
        if s["security_level"] == "High" and a["server_id"] == s["server_id"]
        and a["client_ip"] == s["client_ip"]
        and 0 <= (s["sec_timestamp"] - a["app_timestamp"]).total_seconds() <= 600)
    assert got == want
    assert want[(1, "192.0.2.9", T0, _sec(T0, 600), "/edge")] == 1


def _components(edges: list[tuple[str, object]]) -> dict[str, str]:
    """Union-find over addresses joined through shared groups; label = smallest address."""
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_group: dict[object, str] = {}
    for ip, group in edges:
        find(ip)
        if group in first_of_group:
            a, b = find(ip), find(first_of_group[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_of_group[group] = ip
    members: dict[str, list[str]] = {}
    for ip in parent:
        members.setdefault(find(ip), []).append(ip)
    return {ip: min(ms) for ms in members.values() for ip in ms}


def test_attacker_clusters_match_union_find(spark):
    rnd = random.Random(11)
    ips = [f"198.18.{i // 250}.{i % 250}" for i in range(40)]
    rows = []
    for _ in range(70):
        ip = rnd.choice(ips)
        start = _sec(T0, rnd.randrange(0, 6 * 3600, 60))
        rows.append((rnd.choice([1, 2, 3]), ip, 3, start, _sec(start, 20)))
    # a chain whose ends share no group: a -> b (server 9, hour 1), b -> c (server 9, hour 3)
    rows += [(9, "198.19.0.1", 3, ts("2026-03-05 01:10:00"), ts("2026-03-05 01:10:30")),
             (9, "198.19.0.2", 4, ts("2026-03-05 01:50:00"), ts("2026-03-05 01:50:30")),
             (9, "198.19.0.2", 3, ts("2026-03-05 03:05:00"), ts("2026-03-05 03:05:30")),
             (9, "198.19.0.3", 5, ts("2026-03-05 03:59:59"), ts("2026-03-05 04:00:10"))]
    bursts = spark.createDataFrame(rows, "server_id bigint, client_ip string, attempt_count long, "
                                         "first_attempt timestamp_ntz, last_attempt timestamp_ntz")
    out = {r.client_ip: r for r in security.attacker_clusters(bursts).collect()}
    want = _components([(ip, (sid, start.replace(minute=0, second=0))) for sid, ip, _, start, _ in rows])
    assert {ip: r.cluster_id for ip, r in out.items()} == want
    assert out["198.19.0.3"].cluster_id == "198.19.0.1"
    assert out["198.19.0.1"].cluster_size == 3 and out["198.19.0.1"].bursts == 4
    sizes = Counter(want.values())
    assert all(r.cluster_size == sizes[r.cluster_id] for r in out.values())


# --------------------------------------------------------------------------- resources


def test_resource_spikes_equal_all_qualifying_pairs(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(160):
        rows.append(dict(server_id=1, metric_id=i, log_id=rnd.choice([1, 2]),
                         metric_timestamp=_sec(T0, rnd.randrange(0, 1800, 15)),
                         temperature_c=None, disk_space_usage_mb=10,
                         memory_space_usage_mb=rnd.randrange(0, 2000, 50),
                         cpu_utilization_pct=None if i % 37 == 0 else rnd.randrange(0, 10000) / 100))
    # exactly five minutes apart counts; equal times never pair
    rows += [dict(server_id=2, metric_id=k, log_id=1, metric_timestamp=_sec(T0, d), temperature_c=None,
                  disk_space_usage_mb=1, memory_space_usage_mb=m, cpu_utilization_pct=c)
             for k, (d, m, c) in enumerate([(0, 100, 10), (300, 100, 40), (300, 900, 10), (301, 100, 90)])]
    from decimal import Decimal
    for r in rows:
        if r["cpu_utilization_pct"] is not None:
            r["cpu_utilization_pct"] = Decimal(str(r["cpu_utilization_pct"]))
    got = health.resource_spikes(table(spark, "metrics", rows)).collect()
    got = Counter((r.server_id, r.log_id, r.reading_time, r.previous_reading_time) for r in got)
    want = Counter()
    for p in rows:
        for c in rows:
            if (p["server_id"], p["log_id"]) != (c["server_id"], c["log_id"]):
                continue
            gap = (c["metric_timestamp"] - p["metric_timestamp"]).total_seconds()
            if not 0 < gap <= 300:
                continue
            cpu = (None if p["cpu_utilization_pct"] is None or c["cpu_utilization_pct"] is None
                   else c["cpu_utilization_pct"] - p["cpu_utilization_pct"])
            if (cpu is not None and cpu > 15) or c["memory_space_usage_mb"] - p["memory_space_usage_mb"] > 500:
                want[(c["server_id"], c["log_id"], c["metric_timestamp"], p["metric_timestamp"])] += 1
    assert got == want
    assert want[(2, 1, _sec(T0, 300), T0)] == 2


def test_exact_and_approximate_cpu_percentiles(spark):
    from decimal import Decimal
    rnd = random.Random(5)
    values = {1: [Decimal(rnd.randrange(0, 10001)) / 100 for _ in range(3000)],
              2: [Decimal("50.00")] * 5 + [Decimal("99.99")],
              3: [Decimal("1.00")]}
    rows = [dict(server_id=s, metric_id=i, log_id=1, metric_timestamp=T0, disk_space_usage_mb=1,
                 memory_space_usage_mb=1, cpu_utilization_pct=v)
            for s, vs in values.items() for i, v in enumerate(vs)]
    rows.append(dict(server_id=3, metric_id=99, log_id=1, metric_timestamp=T0, disk_space_usage_mb=1,
                     memory_space_usage_mb=1, cpu_utilization_pct=None))
    metrics = table(spark, "metrics", rows)
    exact = {r.server_id: r for r in health.cpu_percentiles(metrics).collect()}
    for s, vs in values.items():
        srt = sorted(vs)
        n = len(srt)
        for q in (50, 95, 99):
            # nearest rank: the smallest value with at least q% of the readings at or below it
            want = next(v for i, v in enumerate(srt) if (i + 1) * 100 >= q * n)
            assert exact[s][f"p{q}"] == want
        assert exact[s].readings == n
    approx = {r.server_id: r for r in health.approx_cpu_percentiles(metrics).collect()}
    srt = sorted(values[1])
    for q in (50, 95, 99):
        rank = sum(1 for v in srt if v <= approx[1][f"p{q}"]) / len(srt)
        assert abs(rank - q / 100) <= 0.01


# --------------------------------------------------------------------------- traffic


def test_top_client_ips_keeps_ties_at_the_cut(spark):
    counts = {f"192.0.2.{i}": c for i, c in enumerate([9, 8, 8, 7, 6, 5, 5, 4, 3, 2, 2, 2, 1])}
    rows = [dict(server_id=1, app_log_id=k, log_id=1, app_timestamp=T0, client_ip=ip, http_method="GET",
                 event_type_id=1, end_point="/", status_code=200)
            for k, (ip, n) in enumerate((ip, n) for ip, c in counts.items() for n in range(c))]
    out = traffic.top_client_ips(table(spark, "app_logs", rows)).collect()
    ranks = {r.client_ip: (r.requests, r.rank) for r in out}
    assert len(ranks) == 12
    assert ranks["192.0.2.0"] == (9, 1) and ranks["192.0.2.2"] == (8, 2) and ranks["192.0.2.3"] == (7, 4)
    assert {ip for ip, (n, rk) in ranks.items() if rk == 10} == {"192.0.2.9", "192.0.2.10", "192.0.2.11"}


def test_endpoint_hits_fold_case_only(spark):
    eps = ["/login", "/Login", "/LOGIN", "/login/", "/admin", "/Admin", "/x?id=1"]
    rows = [dict(server_id=1, app_log_id=i, log_id=1, app_timestamp=T0, client_ip="192.0.2.1",
                 http_method="GET", event_type_id=1, end_point=ep, status_code=500 if i == 0 else 200)
            for i, ep in enumerate(eps)]
    out = {r.end_point: r.hit_count for r in traffic.endpoint_hits(table(spark, "app_logs", rows)).collect()}
    assert out == {"/LOGIN": 3, "/login/": 1, "/Admin": 2, "/x?id=1": 1}
    rates = {r.end_point: (r.hits, r.errors) for r in
             traffic.endpoint_error_rates(table(spark, "app_logs", rows)).collect()}
    assert rates["/LOGIN"] == (3, 1)


def test_approx_distinct_clients_within_error(spark):
    rows = [dict(server_id=1, app_log_id=i, log_id=1, app_timestamp=_sec(T0, i % 3000),
                 client_ip=f"10.{i % 7}.{(i // 7) % 200}.{i % 5}", http_method="GET", event_type_id=1,
                 end_point="/", status_code=200) for i in range(20000)]
    df = table(spark, "app_logs", rows)
    exact = {r.hour_bucket: r.clients for r in traffic.distinct_clients_hourly(df).collect()}
    approx = {r.hour_bucket: (r.approx_clients, r.requests) for r in
              traffic.approx_distinct_clients_hourly(df).collect()}
    assert set(exact) == set(approx)
    for h, n in exact.items():
        assert abs(approx[h][0] - n) <= 0.05 * n
    assert sum(r for _, r in approx.values()) == 20000


def test_multi_server_ips_count_distinct_servers_per_clock_hour(spark):
    rows = [dict(server_id=s, app_log_id=i, log_id=1, app_timestamp=ts(t), client_ip=ip, http_method="GET",
                 event_type_id=1, end_point="/", status_code=200)
            for i, (s, t, ip) in enumerate([
                (1, "2026-03-02 14:59:59", "192.0.2.1"), (2, "2026-03-02 15:00:00", "192.0.2.1"),
                (1, "2026-03-02 16:10:00", "192.0.2.2"), (1, "2026-03-02 16:20:00", "192.0.2.2"),
                (1, "2026-03-02 17:10:00", "192.0.2.3"), (2, "2026-03-02 17:20:00", "192.0.2.3"),
                (3, "2026-03-02 17:59:59", "192.0.2.3")])]
    out = [(r.client_ip, r.hour_window, r.servers_accessed)
           for r in security.multi_server_ips(table(spark, "app_logs", rows)).collect()]
    assert out == [("192.0.2.3", ts("2026-03-02 17:00:00"), 3)]
