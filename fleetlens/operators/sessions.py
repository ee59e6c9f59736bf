"""Session reports: cost, uptime, restarts, open sessions, last-seen times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import timeops
from fleetlens.operators.validate import with_accepted


def cost_per_server(sessions: DataFrame, servers: DataFrame,
                    start: str = "2026-03-01 00:00:00", end: str = "2026-03-31 23:59:59") -> DataFrame:
    """Cost, count, first startup and last shutdown of sessions starting in ``[start, end]``.

    Aggregated per server before the (size-checked broadcast) join to the
    registry; servers without a session in range are absent.  Costliest first.
    """
    in_range = sessions.where(F.col("startup").between(timeops.ntz(start), timeops.ntz(end)))
    agg = in_range.groupBy("server_id").agg(
        F.sum("cost").alias("total_cost"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.min("startup").alias("first_session"),
        F.max("shutdown").alias("last_session"))
    reg = (servers.select("server_id", "ip_address", "location"))
    return (agg.join(reg, "server_id", "inner")
            .select("server_id", "ip_address", "location", "total_cost", "total_sessions",
                    "first_session", "last_session")
            .orderBy(F.col("total_cost").desc_nulls_last(), "server_id"))


def average_uptime(sessions: DataFrame) -> DataFrame:
    """Mean closed-session length in hours per server (negative lengths count as they are)."""
    closed = sessions.where(F.col("shutdown").isNotNull())
    secs = timeops.seconds_between("startup", "shutdown")
    return closed.groupBy("server_id").agg(
        (F.sum(secs) / F.count(F.lit(1)) / F.lit(3600.0)).cast("double").alias("avg_uptime_hours"))


def frequent_restarts(sessions: DataFrame, more_than: int = 2) -> DataFrame:
    """Server-days with more than ``more_than`` startups (the day's first startup counts)."""
    return (sessions.groupBy("server_id", timeops.calendar_date("startup").alias("restart_date"))
            .agg(F.count(F.lit(1)).alias("restart_count"))
            .where(F.col("restart_count") > F.lit(more_than))
            .orderBy(F.col("restart_count").desc(), "server_id", "restart_date"))


def latest_startups(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("server_id").agg(F.max("startup").alias("_latest"))


def merge_last_seen(servers: DataFrame, latest: DataFrame) -> DataFrame:
    """Registry rows with ``last_seen`` raised to ``latest._latest``, never lowered.

    Servers without a newer startup keep their value; ids absent from the
    registry are ignored.  ``greatest`` skips nulls.
    """
    cols = servers.columns
    merged = servers.join(latest, "server_id", "left").withColumn(
        "last_seen", F.greatest(F.col("last_seen"), F.col("_latest")))
    return merged.select(*cols)


def refresh_last_seen(servers: DataFrame, sessions: DataFrame) -> DataFrame:
    """The registry after raising each server's ``last_seen`` to its latest startup."""
    return merge_last_seen(servers, latest_startups(sessions))


def open_sessions(sessions: DataFrame, as_of: str = "2026-04-02 00:00:00") -> DataFrame:
    """Sessions without a shutdown and the hours they have been open at ``as_of``."""
    hours = (timeops.seconds(timeops.ntz(as_of)) - timeops.seconds("startup")) / F.lit(3600.0)
    return (sessions.where(F.col("shutdown").isNull())
            .select("server_id", "log_id", "startup", hours.cast("double").alias("hours_open")))


def session_cost_rate(sessions: DataFrame) -> DataFrame:
    """Cost per hour of uptime over closed, costed sessions with positive length."""
    ok = sessions.where(F.col("shutdown").isNotNull() & F.col("cost").isNotNull()
                        & (F.col("shutdown") > F.col("startup")))
    agg = ok.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("cost").alias("total_cost"),
        (F.sum(timeops.seconds_between("startup", "shutdown")) / F.lit(3600.0)).alias("total_hours"))
    return agg.select("server_id", "sessions", "total_cost", F.col("total_hours").cast("double"),
                      (F.col("total_cost").cast("double") / F.col("total_hours")).alias("cost_per_hour"))


def session_traffic_cost(sessions: DataFrame, app_logs: DataFrame) -> DataFrame:
    """Requests, errors, distinct clients and cost per thousand requests for every session.

    Requests are aggregated per ``(server_id, log_id)`` first, so the join to
    sessions moves one row per session, not one per request.
    """
    traffic = app_logs.groupBy("server_id", "log_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.count_distinct("client_ip").alias("clients"))
    joined = sessions.select("server_id", "log_id", "cost").join(traffic, ["server_id", "log_id"], "left")
    req = F.coalesce(F.col("requests"), F.lit(0))
    per_1000 = F.when((req > 0) & F.col("cost").isNotNull(),
                      F.col("cost").cast("double") * F.lit(1000.0) / req)
    return joined.select("server_id", "log_id", req.alias("requests"),
                         F.coalesce(F.col("errors"), F.lit(0)).alias("errors"),
                         F.coalesce(F.col("clients"), F.lit(0)).alias("clients"),
                         "cost", per_1000.alias("cost_per_1000_requests"))


def session_gaps(sessions: DataFrame) -> DataFrame:
    """Idle time between each closed session and the next startup of the same server.

    Sessions are ordered per server by startup, then ``log_id``; a session
    with a shutdown and a successor gives one row with ``gap_seconds`` =
    next startup minus shutdown (negative when the two overlap, which points
    at a lost shutdown record).  Long gaps are outages, runs of short ones a
    crash loop.  The ``lead`` window holds one server's sessions per task;
    sessions grow with the fleet and its history, not with log volume.
    """
    w = Window.partitionBy("server_id").orderBy("startup", "log_id")
    nxt = sessions.select("server_id", "log_id", "startup", "shutdown",
                          F.lead("log_id").over(w).alias("next_log_id"),
                          F.lead("startup").over(w).alias("next_startup"))
    return (nxt.where(F.col("shutdown").isNotNull() & F.col("next_log_id").isNotNull())
            .select("server_id", "log_id", "shutdown", "next_log_id", "next_startup",
                    timeops.seconds_between("shutdown", "next_startup").alias("gap_seconds")))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the reports above return with their standard
# parameters, over the raw tables registered as views under their own names.

_W = with_accepted("sessions")

COST_PER_SERVER_SQL = _W + """
SELECT s.server_id, r.ip_address, r.location, sum(cost) AS total_cost, count(*) AS total_sessions,
       min(startup) AS first_session, max(shutdown) AS last_session
FROM accepted_sessions s JOIN accepted_servers r ON s.server_id = r.server_id
WHERE startup BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-31 23:59:59'
GROUP BY s.server_id, r.ip_address, r.location
"""

AVERAGE_UPTIME_SQL = _W + """
SELECT server_id, sum(date_diff('second', startup, shutdown)) / count(*) / 3600.0 AS avg_uptime_hours
FROM accepted_sessions WHERE shutdown IS NOT NULL GROUP BY server_id
"""

FREQUENT_RESTARTS_SQL = _W + """
SELECT server_id, startup::DATE AS restart_date, count(*) AS restart_count
FROM accepted_sessions GROUP BY 1, 2 HAVING count(*) > 2
"""

OPEN_SESSIONS_SQL = _W + """
SELECT server_id, log_id, startup,
       date_diff('second', startup, TIMESTAMP '2026-04-02 00:00:00') / 3600.0 AS hours_open
FROM accepted_sessions WHERE shutdown IS NULL
"""

SESSION_COST_RATE_SQL = _W + """
, ok AS (SELECT * FROM accepted_sessions WHERE shutdown IS NOT NULL AND cost IS NOT NULL AND shutdown > startup)
SELECT server_id, count(*) AS sessions, sum(cost) AS total_cost,
       sum(date_diff('second', startup, shutdown)) / 3600.0 AS total_hours,
       sum(cost)::DOUBLE / (sum(date_diff('second', startup, shutdown)) / 3600.0) AS cost_per_hour
FROM ok GROUP BY server_id
"""

SESSION_TRAFFIC_COST_SQL = with_accepted("sessions", "app_logs") + """
, t AS (SELECT server_id, log_id, count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS errors,
               count(DISTINCT client_ip) AS clients
        FROM accepted_app_logs GROUP BY 1, 2)
SELECT s.server_id, s.log_id, coalesce(t.requests, 0) AS requests, coalesce(t.errors, 0) AS errors,
       coalesce(t.clients, 0) AS clients, s.cost,
       CASE WHEN s.cost IS NOT NULL AND coalesce(t.requests, 0) > 0
            THEN s.cost::DOUBLE * 1000 / t.requests END AS cost_per_1000_requests
FROM accepted_sessions s LEFT JOIN t ON s.server_id = t.server_id AND s.log_id = t.log_id
"""

REFRESH_LAST_SEEN_SQL = _W + """
SELECT r.server_id, greatest(r.last_seen, m.latest) AS last_seen
FROM accepted_servers r
LEFT JOIN (SELECT server_id, max(startup) AS latest FROM accepted_sessions GROUP BY 1) m
  ON r.server_id = m.server_id
"""

SESSION_GAPS_SQL = _W + """
, ordered AS (
  SELECT server_id, log_id, startup, shutdown,
         lead(log_id) OVER (PARTITION BY server_id ORDER BY startup, log_id) AS next_log_id,
         lead(startup) OVER (PARTITION BY server_id ORDER BY startup, log_id) AS next_startup
  FROM accepted_sessions)
SELECT server_id, log_id, shutdown, next_log_id, next_startup,
       epoch(next_startup)::BIGINT - epoch(shutdown)::BIGINT AS gap_seconds
FROM ordered WHERE shutdown IS NOT NULL AND next_log_id IS NOT NULL
"""
