"""Estimating reports stay within their error bounds on a real delivery."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from fleetlens.operators import health, traffic
from fleetlens.plans.delivery import Delivery


def test_top_endpoints_are_the_twenty_busiest_per_server(spark, data_dir):
    app = Delivery(spark, os.path.join(data_dir, "sf0.01")).accepted("app_logs")
    counts = Counter((r.server_id, r.end_point.lower()) for r in app.select("server_id", "end_point").collect())
    per_server = defaultdict(list)
    for (sid, ep), n in counts.items():
        per_server[sid].append((n, ep))
    got = defaultdict(dict)
    for r in traffic.approx_top_endpoints(app).collect():
        got[r.server_id][r.end_point] = r.approx_hits
    assert set(got) == set(per_server)
    for sid, items in per_server.items():
        assert len(got[sid]) == min(20, len(items))
        cut = sorted((n for n, _ in items), reverse=True)[len(got[sid]) - 1]
        for ep, n in got[sid].items():
            assert abs(n - counts[(sid, ep)]) <= 0.01 * counts[(sid, ep)]
            assert counts[(sid, ep)] >= cut
        # nothing left out is busier than the smallest one kept
        assert all(n <= cut for n, ep in items if ep not in got[sid])


def test_cpu_percentile_sketch_is_within_rank_error_on_a_delivery(spark, data_dir):
    metrics = Delivery(spark, os.path.join(data_dir, "sf0.01")).accepted("metrics")
    values = defaultdict(list)
    for r in metrics.select("server_id", "cpu_utilization_pct").collect():
        values[r.server_id].append(r.cpu_utilization_pct)
    for r in health.approx_cpu_percentiles(metrics).collect():
        vs = sorted(values[r.server_id])
        assert r.readings == len(vs)
        for q in (50, 95, 99):
            rank = sum(1 for v in vs if v <= r[f"p{q}"]) / len(vs)
            assert abs(rank - q / 100) <= 0.01 + 1 / len(vs)
