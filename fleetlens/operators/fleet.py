"""Fleet-wide dashboards that combine several log tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import text, timeops
from fleetlens.operators.security import alert_event_time
from fleetlens.operators.validate import with_accepted

_DAILY_COUNTS = ("startups", "readings", "requests", "request_errors", "security_events",
                 "high_risk_events", "production_errors")


def fleet_status(servers: DataFrame, sessions: DataFrame, metrics: DataFrame, app_logs: DataFrame,
                 security_logs: DataFrame, production_logs: DataFrame, hourly_rollup: DataFrame,
                 alerts: DataFrame) -> DataFrame:
    """One line per registered server: when it was last seen and how much is stored about it.

    ``bursts`` counts different addresses and minutes of the first attempt among its brute-force alerts, so
    two alerts of one burst count once.  Every table is counted by server before the counts meet.
    """
    minute = timeops.minute_start(alert_event_time(F.col("alert_type"), F.col("alert_id"), F.col("details")))
    parts = {"sessions": (sessions, F.count("*")), "readings": (metrics, F.count("*")), "requests": (app_logs, F.count("*")),
             "request_errors": (hourly_rollup, F.sum("error_count")), "security_events": (security_logs, F.count("*")),
             "messages": (production_logs, F.count("*")),
             "security_alerts": (alerts.where("alert_type = 'SECURITY_BLOCK'"), F.count("*")),
             "bursts": (alerts.where("alert_type = 'BRUTE_FORCE'").select("server_id", "client_ip", minute.alias("minute")),
                        F.count_distinct(F.struct("client_ip", "minute")))}
    status = servers.select("server_id", "last_seen")
    for name, (rows, measure) in parts.items():
        status = status.join(rows.groupBy("server_id").agg(measure.alias(name)), "server_id", "left")
    return status.fillna(0, list(parts))


def server_daily_summary(sessions: DataFrame, metrics: DataFrame, app_logs: DataFrame,
                         security_logs: DataFrame, production_logs: DataFrame) -> DataFrame:
    """One line per server and day with activity counts from every table.

    Each table is aggregated per (server, day) on its own; the small results
    are stacked with zeros in the other columns and summed, which replaces a
    chain of full outer joins with one extra aggregate.
    """
    day = timeops.calendar_date

    def part(df: DataFrame, time_col: str, **counts) -> DataFrame:
        aggs = [expr.alias(name) for name, expr in counts.items()]
        out = df.groupBy("server_id", day(time_col).alias("activity_date")).agg(*aggs)
        for name in _DAILY_COUNTS:
            if name not in counts:
                out = out.withColumn(name, F.lit(0).cast("long"))
        return out.select("server_id", "activity_date", *_DAILY_COUNTS)

    one = F.count(F.lit(1))
    parts = [
        part(sessions, "startup", startups=one),
        part(metrics, "metric_timestamp", readings=one),
        part(app_logs, "app_timestamp", requests=one,
             request_errors=F.count_if(F.col("status_code") >= 400)),
        part(security_logs, "sec_timestamp", security_events=one,
             high_risk_events=F.count_if(F.col("security_level").isin(*text.HIGH_RISK_LEVELS))),
        part(production_logs, "prod_timestamp",
             production_errors=F.count_if(F.col("status_code").between(400, 599))),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy("server_id", "activity_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in _DAILY_COUNTS])


# Tables in the order that breaks ties of the latest activity time.
ACTIVITY_SOURCES = ("sessions", "metrics", "app_logs", "security_logs", "production_logs")


def server_last_activity(servers: DataFrame, sessions: DataFrame, metrics: DataFrame,
                         app_logs: DataFrame, security_logs: DataFrame,
                         production_logs: DataFrame) -> DataFrame:
    """Latest sign of life per registered server and the table that showed it."""
    latest = [
        sessions.groupBy("server_id").agg(F.greatest(F.max("startup"), F.max("shutdown")).alias("_t")),
        metrics.groupBy("server_id").agg(F.max("metric_timestamp").alias("_t")),
        app_logs.groupBy("server_id").agg(F.max("app_timestamp").alias("_t")),
        security_logs.groupBy("server_id").agg(F.max("sec_timestamp").alias("_t")),
        production_logs.groupBy("server_id").agg(F.max("prod_timestamp").alias("_t")),
    ]
    tagged = reduce(DataFrame.unionByName, [
        df.select("server_id", "_t", F.lit(i).alias("_rank"), F.lit(name).alias("_source"))
        for i, (name, df) in enumerate(zip(ACTIVITY_SOURCES, latest))])
    # Latest time wins; among equal times the earliest table in ACTIVITY_SOURCES.
    best = (tagged.where(F.col("_t").isNotNull()).groupBy("server_id")
            .agg(F.max(F.struct(F.col("_t"), (-F.col("_rank")).alias("_neg"), F.col("_source"))).alias("_b")))
    return (servers.select("server_id").join(best, "server_id", "left")
            .select("server_id", F.col("_b._t").alias("last_activity"),
                    F.col("_b._source").alias("last_source")))


def server_lifecycle(servers: DataFrame, retirements: DataFrame, as_of: str, sessions: DataFrame,
                     metrics: DataFrame, app_logs: DataFrame, security_logs: DataFrame,
                     production_logs: DataFrame, silent_hours: float = 1) -> DataFrame:
    """State, retirement, last activity and open sessions of each registered server at ``as_of``.

    A server past its retirement is ``retired``, or ``running_after_retirement``
    when any table shows it later than that.  All others are ``silent`` after
    more than ``silent_hours`` without a sign of life, else ``active``.
    """
    now = timeops.ntz(as_of)
    last = server_last_activity(servers, sessions, metrics, app_logs, security_logs, production_logs)
    still_open = sessions.where(F.col("shutdown").isNull()).groupBy("server_id").agg(F.count(F.lit(1)).alias("open_sessions"))
    known = (last.join(retirements.select("server_id", "retired_at"), "server_id", "left")
             .join(still_open, "server_id", "left")
             .withColumn("hours_silent", timeops.seconds_between("last_activity", now) / timeops.SECONDS_PER_HOUR))
    state = (F.when((F.col("retired_at") <= now) & (F.col("last_activity") > F.col("retired_at")), "running_after_retirement")
             .when(F.col("retired_at") <= now, "retired")
             .when(F.col("hours_silent") <= silent_hours, "active").otherwise("silent"))
    return known.select("server_id", state.alias("state"), "retired_at", "last_activity", "hours_silent",
                        F.coalesce("open_sessions", F.lit(0)).alias("open_sessions"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the dashboards above return, over the raw tables
# registered as views under their own names.

_ALL = with_accepted("sessions", "metrics", "app_logs", "security_logs", "production_logs")

SERVER_DAILY_SUMMARY_SQL = _ALL + """
, t AS (
  SELECT server_id, startup::DATE AS d, 1 AS su, 0 AS rd, 0 AS rq, 0 AS re, 0 AS se, 0 AS hr, 0 AS pe
    FROM accepted_sessions
  UNION ALL SELECT server_id, metric_timestamp::DATE, 0, 1, 0, 0, 0, 0, 0 FROM accepted_metrics
  UNION ALL SELECT server_id, app_timestamp::DATE, 0, 0, 1, (status_code >= 400)::INTEGER, 0, 0, 0
    FROM accepted_app_logs
  UNION ALL SELECT server_id, sec_timestamp::DATE, 0, 0, 0, 0, 1,
                   (security_level IN ('Suspicious', 'Blocked'))::INTEGER, 0 FROM accepted_security_logs
  UNION ALL SELECT server_id, prod_timestamp::DATE, 0, 0, 0, 0, 0, 0,
                   (status_code BETWEEN 400 AND 599)::INTEGER FROM accepted_production_logs)
SELECT server_id, d AS activity_date, sum(su)::BIGINT AS startups, sum(rd)::BIGINT AS readings,
       sum(rq)::BIGINT AS requests, sum(re)::BIGINT AS request_errors, sum(se)::BIGINT AS security_events,
       sum(hr)::BIGINT AS high_risk_events, sum(pe)::BIGINT AS production_errors
FROM t GROUP BY 1, 2
"""

SERVER_LAST_ACTIVITY_SQL = _ALL + """
, t AS (
  SELECT server_id, startup AS ts, 0 AS pri, 'sessions' AS src FROM accepted_sessions
  UNION ALL SELECT server_id, shutdown, 0, 'sessions' FROM accepted_sessions WHERE shutdown IS NOT NULL
  UNION ALL SELECT server_id, metric_timestamp, 1, 'metrics' FROM accepted_metrics
  UNION ALL SELECT server_id, app_timestamp, 2, 'app_logs' FROM accepted_app_logs
  UNION ALL SELECT server_id, sec_timestamp, 3, 'security_logs' FROM accepted_security_logs
  UNION ALL SELECT server_id, prod_timestamp, 4, 'production_logs' FROM accepted_production_logs)
, best AS (SELECT server_id, ts, src, row_number() OVER (PARTITION BY server_id ORDER BY ts DESC, pri) AS rn FROM t)
SELECT r.server_id, b.ts AS last_activity, b.src AS last_source
FROM accepted_servers r LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON r.server_id = b.server_id
"""

SERVER_LIFECYCLE_SQL = SERVER_LAST_ACTIVITY_SQL.replace("SELECT r.server_id, b.ts", ", seen AS (SELECT r.server_id, b.ts") + """)
, o AS (SELECT server_id, count(*) AS n FROM accepted_sessions WHERE shutdown IS NULL GROUP BY 1)
, h AS (SELECT s.server_id, x.retired_at, s.last_activity, coalesce(o.n, 0) AS open_sessions,
               (epoch_us(TIMESTAMP '2026-04-02 00:00:00') - epoch_us(s.last_activity)) / 3.6e9 AS hours_silent
        FROM seen s LEFT JOIN server_retirements x ON x.server_id = s.server_id LEFT JOIN o ON o.server_id = s.server_id)
SELECT server_id, CASE WHEN retired_at <= TIMESTAMP '2026-04-02 00:00:00'
                       THEN CASE WHEN last_activity > retired_at THEN 'running_after_retirement' ELSE 'retired' END
                       WHEN last_activity IS NULL OR hours_silent > 1 THEN 'silent' ELSE 'active' END AS state,
       retired_at, last_activity, hours_silent, open_sessions
FROM h
"""

FLEET_STATUS_SQL = with_accepted("sessions", "metrics", "app_logs", "security_logs", "production_logs") + """
, bursts AS (
  SELECT server_id, client_ip, date_trunc('minute', sec_timestamp) AS m FROM accepted_security_logs
  WHERE security_level IN ('Suspicious', 'Blocked') AND lower(end_point) IN ('/login', '/admin')
  GROUP BY ALL HAVING count(*) >= 3)
SELECT r.server_id, greatest(r.last_seen, (SELECT max(startup) FROM accepted_sessions x WHERE x.server_id = r.server_id)) AS last_seen,
       (SELECT count(*) FROM accepted_sessions x WHERE x.server_id = r.server_id) AS sessions,
       (SELECT count(*) FROM accepted_metrics x WHERE x.server_id = r.server_id) AS readings,
       (SELECT count(*) FROM accepted_app_logs x WHERE x.server_id = r.server_id) AS requests,
       (SELECT count(*) FROM accepted_app_logs x WHERE x.server_id = r.server_id AND status_code >= 400) AS request_errors,
       (SELECT count(*) FROM accepted_security_logs x WHERE x.server_id = r.server_id) AS security_events,
       (SELECT count(*) FROM accepted_production_logs x WHERE x.server_id = r.server_id) AS messages,
       (SELECT count(*) FROM accepted_security_logs x
        WHERE x.server_id = r.server_id AND security_level IN ('Suspicious', 'Blocked')) AS security_alerts,
       (SELECT count(*) FROM bursts x WHERE x.server_id = r.server_id) AS bursts
FROM accepted_servers r
"""
