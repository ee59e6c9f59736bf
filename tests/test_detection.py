"""Campaign clustering on a real delivery equals union-find over the same bursts."""

from __future__ import annotations

import os

from fleetlens.operators import security
from fleetlens.plans.delivery import Delivery
from test_operators import _components


def test_attacker_clusters_match_union_find_on_a_delivery(spark, data_dir):
    d = Delivery(spark, os.path.join(data_dir, "sf0.01"))
    bursts = security.brute_force_bursts(d.accepted("security_logs"))
    rows = bursts.collect()
    assert rows
    want = _components([(r.client_ip, (r.server_id, r.first_attempt.replace(minute=0, second=0)))
                        for r in rows])
    got = {r.client_ip: r for r in security.attacker_clusters(bursts).collect()}
    assert {ip: r.cluster_id for ip, r in got.items()} == want
    for ip, r in got.items():
        members = [b for b in rows if want[b.client_ip] == r.cluster_id]
        assert r.bursts == len(members)
        assert r.servers == len({b.server_id for b in members})
        assert r.cluster_size == len({b.client_ip for b in members})
