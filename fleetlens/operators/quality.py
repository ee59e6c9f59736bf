"""Data-quality audits of deliveries and of the accepted store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import EVENT_TABLES, LOG_TABLES
from fleetlens.operators.validate import with_accepted


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(raw: DataFrame, table_name: str) -> DataFrame:
    """Keys of one raw table seen in two or more rows, with copies and distinct versions.

    Versions are counted by first grouping on every column (partial
    aggregation collapses redeliveries on the mappers; nulls compare equal in
    grouping), then on the key.
    """
    table = LOG_TABLES[table_name]
    versions = raw.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(*table.key).agg(F.sum("_copies").alias("copies"),
                                               F.count(F.lit(1)).alias("variants"))
    return per_key.where(F.col("copies") >= 2).select(
        F.lit(table_name).alias("table_name"), "server_id",
        F.col(table.id_col).alias("row_id"), "copies", "variants")


def duplicate_key_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """``duplicate_keys`` over every raw log table given."""
    return _union_all([duplicate_keys(df, name) for name, df in raw_tables.items()])


def orphan_log_rows(sessions: DataFrame, events: dict[str, DataFrame]) -> DataFrame:
    """Accepted event rows per table and server whose ``(server_id, log_id)`` has no session."""
    keys = (sessions.select("server_id", "log_id").distinct())
    parts = []
    for name in EVENT_TABLES:
        if name not in events:
            continue
        parts.append(events[name].join(keys, ["server_id", "log_id"], "left_anti")
                     .groupBy("server_id").agg(F.count(F.lit(1)).alias("orphan_rows"))
                     .select(F.lit(name).alias("table_name"), "server_id", "orphan_rows"))
    return _union_all(parts)


def out_of_session_rows(sessions: DataFrame, events: dict[str, DataFrame]) -> DataFrame:
    """Accepted event rows whose time is before their session's startup or after its shutdown.

    Open sessions have no end; rows without a session are not listed.
    """
    spans = (sessions.select("server_id", "log_id", "startup", "shutdown"))
    parts = []
    for name in EVENT_TABLES:
        if name not in events:
            continue
        table = LOG_TABLES[name]
        rows = events[name].select("server_id", F.col(table.id_col).alias("row_id"), "log_id",
                                   F.col(table.time_col).alias("event_time"))
        outside = (F.col("event_time") < F.col("startup")) | (
            F.col("shutdown").isNotNull() & (F.col("event_time") > F.col("shutdown")))
        parts.append(rows.join(spans, ["server_id", "log_id"], "inner").where(outside)
                     .select(F.lit(name).alias("table_name"), "server_id", "row_id", "log_id",
                             "event_time", "startup", "shutdown"))
    return _union_all(parts)


def unregistered_server_rows(raw_tables: dict[str, DataFrame], servers: DataFrame) -> DataFrame:
    """Raw rows naming a server missing from the registry, per table and server, with time span."""
    known = (servers.select("server_id").distinct())
    parts = []
    for name, df in raw_tables.items():
        table = LOG_TABLES[name]
        parts.append(df.join(known, "server_id", "left_anti")
                     .groupBy("server_id").agg(F.count(F.lit(1)).alias("row_count"),
                                               F.min(table.time_col).alias("first_time"),
                                               F.max(table.time_col).alias("last_time"))
                     .select(F.lit(name).alias("table_name"), "server_id", "row_count",
                             "first_time", "last_time"))
    return _union_all(parts)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the audits above return, over the raw tables
# registered as views under their own names.

DUPLICATE_KEY_REPORT_SQL = """
WITH v AS (
  SELECT 'sessions' AS table_name, server_id, log_id AS row_id, count(*) AS c FROM sessions
    GROUP BY server_id, log_id, startup, shutdown, cost
  UNION ALL SELECT 'metrics', server_id, metric_id, count(*) FROM metrics
    GROUP BY server_id, metric_id, log_id, metric_timestamp, temperature_c, disk_space_usage_mb,
             memory_space_usage_mb, cpu_utilization_pct
  UNION ALL SELECT 'app_logs', server_id, app_log_id, count(*) FROM app_logs
    GROUP BY server_id, app_log_id, log_id, app_timestamp, client_ip, http_method, event_type_id, end_point,
             status_code
  UNION ALL SELECT 'security_logs', server_id, sec_log_id, count(*) FROM security_logs
    GROUP BY server_id, sec_log_id, log_id, sec_timestamp, client_ip, security_level, event_type_id, end_point
  UNION ALL SELECT 'production_logs', server_id, prod_log_id, count(*) FROM production_logs
    GROUP BY server_id, prod_log_id, log_id, prod_timestamp, developer_id, process_id, status_code, message)
SELECT table_name, server_id, row_id, sum(c)::BIGINT AS copies, count(*) AS variants
FROM v GROUP BY 1, 2, 3 HAVING sum(c) >= 2
"""

UNREGISTERED_SERVER_ROWS_SQL = """
WITH t AS (
  SELECT 'sessions' AS table_name, server_id, startup AS ts FROM sessions
  UNION ALL SELECT 'metrics', server_id, metric_timestamp FROM metrics
  UNION ALL SELECT 'app_logs', server_id, app_timestamp FROM app_logs
  UNION ALL SELECT 'security_logs', server_id, sec_timestamp FROM security_logs
  UNION ALL SELECT 'production_logs', server_id, prod_timestamp FROM production_logs)
SELECT table_name, server_id, count(*) AS row_count, min(ts) AS first_time, max(ts) AS last_time
FROM t WHERE server_id NOT IN (SELECT server_id FROM servers WHERE server_id IS NOT NULL)
GROUP BY 1, 2
"""

_EVENTS = """
, ev AS (
  SELECT 'metrics' AS table_name, server_id, metric_id AS row_id, log_id, metric_timestamp AS event_time
    FROM accepted_metrics
  UNION ALL SELECT 'app_logs', server_id, app_log_id, log_id, app_timestamp FROM accepted_app_logs
  UNION ALL SELECT 'security_logs', server_id, sec_log_id, log_id, sec_timestamp FROM accepted_security_logs
  UNION ALL SELECT 'production_logs', server_id, prod_log_id, log_id, prod_timestamp FROM accepted_production_logs)
"""

_ALL = with_accepted("sessions", "metrics", "app_logs", "security_logs", "production_logs")

ORPHAN_LOG_ROWS_SQL = _ALL + _EVENTS + """
SELECT table_name, server_id, count(*) AS orphan_rows FROM ev
WHERE NOT EXISTS (SELECT 1 FROM accepted_sessions s WHERE s.server_id = ev.server_id AND s.log_id = ev.log_id)
GROUP BY 1, 2
"""

OUT_OF_SESSION_ROWS_SQL = _ALL + _EVENTS + """
SELECT ev.table_name, ev.server_id, ev.row_id, ev.log_id, ev.event_time, s.startup, s.shutdown
FROM ev JOIN accepted_sessions s ON s.server_id = ev.server_id AND s.log_id = ev.log_id
WHERE ev.event_time < s.startup OR (s.shutdown IS NOT NULL AND ev.event_time > s.shutdown)
"""
