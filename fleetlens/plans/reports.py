"""Report jobs: each returns one report over a filled store or a delivery folder.

Every function here takes ``(spark, source)`` and returns a lazy DataFrame; the
caller decides whether to show, collect or write it.  Given a ``FleetStore``, a
report scans its checked tables; given a folder's path, it validates the raw
delivery first.  Jobs that judge the delivery itself, or need tables that
stores don't hold, take only a ``source_dir``.  The
parameters are the reports' standard settings; the operator functions in
``fleetlens.operators`` take any other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import (
    errors,
    evaluate,
    fleet,
    health,
    quality,
    security,
    sessions,
    traffic,
    validate,
)
from fleetlens.plans.delivery import Delivery, StoredTables, accepted_tables
from fleetlens.plans.ingest import FleetIngest, ingest_table, new_store, run_fleet_batch
from fleetlens.schemas import LOG_TABLES
from fleetlens.sources.store import FleetStore
from fleetlens.sources.tables import read_raw

#: A delivery folder, a filled store, or the tables of one.
Source = str | FleetStore | StoredTables

# Run time used by jobs that stamp rows or measure ages.
AS_OF = "2026-04-02 00:00:00"


# ------------------------------------------------------------------ store-backed reads


def scan_server(spark: SparkSession, source: Source, server_id: int | None = 2) -> DataFrame:
    """Ingest the delivery's requests, then read one server's folder of the store."""
    return _stored(spark, source, "app_logs").scan_server("app_logs", server_id)


def _stored(spark: SparkSession, source: Source, table: str) -> FleetStore:
    """The given store, or a new one that holds this table of the delivery."""
    if isinstance(source, FleetStore):
        return source
    s = new_store(spark, table)
    ingest_table(spark, source, table, s)
    return s


def requests_by_method(spark: SparkSession, source: Source, server_id: int = 2,
                       method: str = "GET") -> DataFrame:
    """One server's requests of one method, read from that server's store folder only."""
    store = _stored(spark, source, "app_logs")
    return traffic.requests_by_method(store.scan_server("app_logs", server_id), server_id, method)


def status_summary(spark: SparkSession, source: Source, server_id: int = 3) -> DataFrame:
    """Request count and mean status of one server, read from its store folder only."""
    store = _stored(spark, source, "app_logs")
    return traffic.status_summary(store.scan_server("app_logs", server_id), server_id)


def high_cpu_readings(spark: SparkSession, source: Source, server_id: int = 1,
                      above: float = 90) -> DataFrame:
    """One server's readings above a CPU threshold, read from its store folder only."""
    s = _stored(spark, source, "metrics")
    return health.high_cpu_readings(s.scan_server("metrics", server_id), server_id, above)


def total_requests(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.total_requests(accepted_tables(spark, source).accepted("app_logs"))


def requests_per_server(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.requests_per_server(accepted_tables(spark, source).accepted("app_logs"))


# ------------------------------------------------------------------ health


def server_health(spark: SparkSession, source: Source, server_id: int = 1) -> DataFrame:
    return health.server_health(accepted_tables(spark, source).accepted("metrics"), server_id)


def fleet_health_daily(spark: SparkSession, source: Source) -> DataFrame:
    return health.fleet_health_daily(accepted_tables(spark, source).accepted("metrics"))


def session_resource_usage(spark: SparkSession, source: Source) -> DataFrame:
    return health.session_resource_usage(accepted_tables(spark, source).accepted("metrics"))


def resource_spikes(spark: SparkSession, source: Source) -> DataFrame:
    return health.ordered_resource_spikes(accepted_tables(spark, source).accepted("metrics"))


def cpu_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    return health.cpu_percentiles(accepted_tables(spark, source).accepted("metrics"))


def approx_cpu_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    return health.approx_cpu_percentiles(accepted_tables(spark, source).accepted("metrics"))


# ------------------------------------------------------------------ traffic


def peak_hours(spark: SparkSession, source: Source, server_id: int = 2) -> DataFrame:
    return traffic.peak_hours(accepted_tables(spark, source).accepted("app_logs"), server_id)


def fleet_peak_hours(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.fleet_peak_hours(accepted_tables(spark, source).accepted("app_logs"))


def endpoint_hits(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.endpoint_hits(accepted_tables(spark, source).accepted("app_logs"))


def endpoint_error_rates(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.endpoint_error_rates(accepted_tables(spark, source).accepted("app_logs"))


def approx_top_endpoints(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.approx_top_endpoints(accepted_tables(spark, source).accepted("app_logs"))


def distinct_clients_hourly(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.distinct_clients_hourly(accepted_tables(spark, source).accepted("app_logs"))


def approx_distinct_clients_hourly(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.approx_distinct_clients_hourly(accepted_tables(spark, source).accepted("app_logs"))


def endpoint_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Response times and bytes sent per server and endpoint."""
    d = Delivery(spark, source_dir)
    return traffic.endpoint_performance(d.accepted("app_logs"), d.raw("request_timings"))


def top_client_ips(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.top_client_ips(accepted_tables(spark, source).accepted("app_logs"))


def method_status_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    return traffic.method_status_breakdown(accepted_tables(spark, source).accepted("app_logs"))


def event_type_traffic(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return traffic.event_type_traffic(d.accepted("app_logs"), d.event_types)


def hourly_error_outliers(spark: SparkSession, source: Source) -> DataFrame:
    rollup = traffic.hourly_rollup(accepted_tables(spark, source).accepted("app_logs"), AS_OF)
    return traffic.hourly_error_outliers(rollup)


def refresh_hourly_rollup(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Ingest the delivery's requests, then upsert the hourly rollup from the store."""
    s = new_store(spark, "refresh_hourly_rollup")
    ingest_table(spark, source_dir, "app_logs", s)
    return FleetIngest(s).refresh_hourly_rollup(as_of)


# ------------------------------------------------------------------ sessions


def cost_per_server(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return sessions.cost_per_server(d.accepted("sessions"), d.registry)


def average_uptime(spark: SparkSession, source: Source) -> DataFrame:
    return sessions.average_uptime(accepted_tables(spark, source).accepted("sessions"))


def frequent_restarts(spark: SparkSession, source: Source) -> DataFrame:
    return sessions.frequent_restarts(accepted_tables(spark, source).accepted("sessions"))


def open_sessions(spark: SparkSession, source: Source, as_of: str = AS_OF) -> DataFrame:
    return sessions.open_sessions(accepted_tables(spark, source).accepted("sessions"), as_of)


def session_cost_rate(spark: SparkSession, source: Source) -> DataFrame:
    return sessions.session_cost_rate(accepted_tables(spark, source).accepted("sessions"))


def session_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Idle seconds from each closed session to the server's next startup."""
    return sessions.session_gaps(accepted_tables(spark, source).accepted("sessions"))


def session_traffic_cost(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return sessions.session_traffic_cost(d.accepted("sessions"), d.accepted("app_logs"))


def refresh_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store registry and sessions, raise ``last_seen`` in the stored registry, return it."""
    s = new_store(spark, "refresh_last_seen")
    ingest_table(spark, source_dir, "sessions", s)
    return FleetIngest(s).refresh_last_seen().select("server_id", "last_seen")


# ------------------------------------------------------------------ errors


def crash_messages(spark: SparkSession, source: Source) -> DataFrame:
    return errors.crash_messages(accepted_tables(spark, source).accepted("production_logs"))


def production_errors(spark: SparkSession, source: Source) -> DataFrame:
    return errors.production_errors(accepted_tables(spark, source).accepted("production_logs"))


def developer_error_report(spark: SparkSession, source: Source) -> DataFrame:
    return errors.developer_error_report(accepted_tables(spark, source).accepted("production_logs"))


def developer_crash_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Weekly crash-type messages per thousand messages of each developer, with the change."""
    return errors.developer_crash_trend(accepted_tables(spark, source).accepted("production_logs"))


def crash_resource_context(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return errors.crash_resource_context(d.accepted("production_logs"), d.accepted("metrics"))


# ------------------------------------------------------------------ security


def brute_force_bursts(spark: SparkSession, source: Source) -> DataFrame:
    return security.ordered_brute_force_bursts(accepted_tables(spark, source).accepted("security_logs"))


def multi_server_ips(spark: SparkSession, source: Source) -> DataFrame:
    return security.multi_server_ips(accepted_tables(spark, source).accepted("app_logs"))


def correlate_security(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return security.correlate_security(d.accepted("app_logs"), d.accepted("security_logs"))


def security_level_daily(spark: SparkSession, source: Source) -> DataFrame:
    return security.security_level_daily(accepted_tables(spark, source).accepted("security_logs"))


def served_after_alert(spark: SparkSession, source: Source) -> DataFrame:
    """What servers still served to an address within ten minutes of an alert about it."""
    d = accepted_tables(spark, source)
    return security.served_after_alert(d.accepted("app_logs"), d.accepted("security_logs"))


def alert_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far alerts trail the events they report, over the stored alerts of earlier periods."""
    return security.alert_latency(read_raw(spark, source_dir, "alert_history"))


def ip_activity_profile(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return security.ip_activity_profile(d.accepted("app_logs"), d.accepted("security_logs"))


def attacker_clusters(spark: SparkSession, source: Source) -> DataFrame:
    bursts = security.brute_force_bursts(accepted_tables(spark, source).accepted("security_logs"))
    return security.attacker_clusters(bursts)


def alert_summary(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Raise both kinds of alert over the delivery into an empty alert table, then summarise it."""
    s = new_store(spark, "alert_summary")
    ingest_table(spark, source_dir, "security_logs", s)
    job = FleetIngest(s)
    job.raise_security_alerts(as_of)
    alerts = job.detect_brute_force(as_of)
    return security.alert_summary(alerts)


# ------------------------------------------------------------------ fleet and quality


def server_daily_summary(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return fleet.server_daily_summary(*[d.accepted(n) for n in LOG_TABLES])


def server_last_activity(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return fleet.server_last_activity(d.registry, *[d.accepted(n) for n in LOG_TABLES])


def server_lifecycle(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Which registered servers are active, silent, retired, or running after their retirement."""
    d = Delivery(spark, source_dir)
    return fleet.server_lifecycle(d.registry, d.raw("server_retirements"), as_of, *[d.accepted(n) for n in LOG_TABLES])


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_report(Delivery(spark, source_dir).raw_logs())


def unregistered_server_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    d = Delivery(spark, source_dir)
    return quality.unregistered_server_rows(d.raw_logs(), d.raw("servers"))


def orphan_log_rows(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return quality.orphan_log_rows(d.accepted("sessions"),
                                   {n: d.accepted(n) for n in LOG_TABLES if n != "sessions"})


def out_of_session_rows(spark: SparkSession, source: Source) -> DataFrame:
    d = accepted_tables(spark, source)
    return quality.out_of_session_rows(d.accepted("sessions"),
                                       {n: d.accepted(n) for n in LOG_TABLES if n != "sessions"})


def rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per log table and reason for this delivery against an empty store."""
    d = Delivery(spark, source_dir)
    parts = [validate.rejection_counts(d.raw(n), LOG_TABLES[n], d.registry) for n in LOG_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_detections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recall of the burst, spike and crash detectors on the delivery's incident record."""
    d = Delivery(spark, source_dir)
    labels = read_raw(spark, source_dir, "incident_labels")
    return evaluate.score_detections(
        labels,
        security.brute_force_bursts(d.accepted("security_logs")),
        health.resource_spikes(d.accepted("metrics")),
        errors.crash_rows(d.accepted("production_logs")),
    )


def ingest_fleet_batch_store(spark: SparkSession, source_dir: str):
    """Run a delivery end to end into a fresh store and return the store."""
    s = new_store(spark, "fleet")
    run_fleet_batch(spark, source_dir, s, AS_OF)
    return s


#: The standard reports, which are published after every delivery.
PUBLISHED = (server_health, peak_hours, crash_messages, cost_per_server, brute_force_bursts, multi_server_ips, average_uptime,
             correlate_security, session_resource_usage, resource_spikes, production_errors, frequent_restarts, endpoint_hits)


def publish_reports(store: FleetStore) -> DataFrame:
    """Store the standard reports as tables, computed from the checked rows of the store.

    Each report replaces its published table as a whole, so readers (``store.read_small("reports/<name>")``) see the old or the
    new one.  Returns ``report_name`` and ``report_rows``.
    """
    rows, tables = [], StoredTables(store)
    for report in PUBLISHED:
        name = f"reports/{report.__name__}"
        store.overwrite_small(report(store.spark, tables), name)
        rows.append((report.__name__, store.read_small(name).count()))
    return store.spark.createDataFrame(rows, "report_name string, report_rows long")
