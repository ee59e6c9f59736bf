"""Declared schemas and key metadata of the fleet's tables.

Nothing is inferred from files: every read passes one of these schemas, so a
delivery with a drifted column type fails at the scan instead of deep inside a
report.  Times are ``timestamp_ntz``: wall-clock values with no zone attached.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SERVERS = _schema(
    ("server_id", LongType()),
    ("ip_address", StringType()),
    ("log_format", StringType()),
    ("location", StringType()),
    ("last_seen", TimestampNTZType()),
)

EVENT_TYPES = _schema(
    ("event_type_id", LongType()),
    ("event_name", StringType()),
)

SESSIONS = _schema(
    ("server_id", LongType()),
    ("log_id", LongType()),
    ("startup", TimestampNTZType()),
    ("shutdown", TimestampNTZType()),
    ("cost", DecimalType(15, 2)),
)

METRICS = _schema(
    ("server_id", LongType()),
    ("metric_id", LongType()),
    ("log_id", LongType()),
    ("metric_timestamp", TimestampNTZType()),
    ("temperature_c", DecimalType(5, 2)),
    ("disk_space_usage_mb", LongType()),
    ("memory_space_usage_mb", LongType()),
    ("cpu_utilization_pct", DecimalType(5, 2)),
)

APP_LOGS = _schema(
    ("server_id", LongType()),
    ("app_log_id", LongType()),
    ("log_id", LongType()),
    ("app_timestamp", TimestampNTZType()),
    ("client_ip", StringType()),
    ("http_method", StringType()),
    ("event_type_id", LongType()),
    ("end_point", StringType()),
    ("status_code", ShortType()),
)

SECURITY_LOGS = _schema(
    ("server_id", LongType()),
    ("sec_log_id", LongType()),
    ("log_id", LongType()),
    ("sec_timestamp", TimestampNTZType()),
    ("client_ip", StringType()),
    ("security_level", StringType()),
    ("event_type_id", LongType()),
    ("end_point", StringType()),
)

PRODUCTION_LOGS = _schema(
    ("server_id", LongType()),
    ("prod_log_id", LongType()),
    ("log_id", LongType()),
    ("prod_timestamp", TimestampNTZType()),
    ("developer_id", IntegerType()),
    ("process_id", IntegerType()),
    ("status_code", ShortType()),
    ("message", StringType()),
)

INCIDENT_LABELS = _schema(
    ("kind", StringType()),
    ("server_id", LongType()),
    ("client_ip", StringType()),
    ("log_id", LongType()),
    ("occurred_at", TimestampNTZType()),
)

ALERT_HISTORY = _schema(
    ("alert_id", LongType()),
    ("server_id", LongType()),
    ("alert_type", StringType()),
    ("client_ip", StringType()),
    ("detected_at", TimestampNTZType()),
    ("details", StringType()),
)

REQUEST_TIMINGS = _schema(
    ("server_id", LongType()),
    ("app_log_id", LongType()),
    ("response_ms", LongType()),
    ("response_bytes", LongType()),
)

SERVER_RETIREMENTS = _schema(
    ("server_id", LongType()),
    ("retired_at", TimestampNTZType()),
    ("reason", StringType()),
)

ALERTS = _schema(
    ("alert_id", StringType()),
    ("server_id", LongType()),
    ("alert_type", StringType()),
    ("client_ip", StringType()),
    ("detected_at", TimestampNTZType()),
    ("details", StringType()),
)

HOURLY_ROLLUP = _schema(
    ("server_id", LongType()),
    ("hour_bucket", TimestampNTZType()),
    ("request_count", LongType()),
    ("error_count", LongType()),
    ("last_refreshed", TimestampNTZType()),
)


@dataclass(frozen=True)
class LogTable:
    """One of the five per-server log tables.

    ``id_col`` is unique only within a server, so the key is always
    ``(server_id, id_col)``.  ``time_col`` is the event time used for rounding,
    deduplication order and daily reports.
    """

    name: str
    schema: StructType
    id_col: str
    time_col: str
    nullable: tuple[str, ...] = ()
    extra_time_cols: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        return ["server_id", self.id_col]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SESSIONS_TABLE = LogTable("sessions", SESSIONS, "log_id", "startup",
                          nullable=("shutdown", "cost"), extra_time_cols=("shutdown",))
METRICS_TABLE = LogTable("metrics", METRICS, "metric_id", "metric_timestamp")
APP_LOGS_TABLE = LogTable("app_logs", APP_LOGS, "app_log_id", "app_timestamp")
SECURITY_LOGS_TABLE = LogTable("security_logs", SECURITY_LOGS, "sec_log_id", "sec_timestamp")
PRODUCTION_LOGS_TABLE = LogTable("production_logs", PRODUCTION_LOGS, "prod_log_id", "prod_timestamp")

LOG_TABLES: dict[str, LogTable] = {
    t.name: t
    for t in (SESSIONS_TABLE, METRICS_TABLE, APP_LOGS_TABLE, SECURITY_LOGS_TABLE, PRODUCTION_LOGS_TABLE)
}

# The four event tables that name a session through (server_id, log_id).
EVENT_TABLES = ("metrics", "app_logs", "security_logs", "production_logs")

RAW_SCHEMAS: dict[str, StructType] = {
    "servers": SERVERS,
    "event_types": EVENT_TYPES,
    "sessions": SESSIONS,
    "metrics": METRICS,
    "app_logs": APP_LOGS,
    "security_logs": SECURITY_LOGS,
    "production_logs": PRODUCTION_LOGS,
    "incident_labels": INCIDENT_LABELS,
    "alert_history": ALERT_HISTORY,
    "request_timings": REQUEST_TIMINGS,
    "server_retirements": SERVER_RETIREMENTS,
}
