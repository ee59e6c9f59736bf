"""Security reports and alerting: bursts, correlation, multi-server addresses, alerts, campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import text, timeops
from fleetlens.operators.joins import interval_join
from fleetlens.operators.percentiles import nearest_rank_percentiles
from fleetlens.operators.validate import with_accepted
from fleetlens.session import checkpoint_dir

# Defaults of the burst detector: levels, endpoints (compared ignoring case) and minimum hits.
BURST_LEVELS = ("Suspicious", "Blocked")
BURST_ENDPOINTS = ("/login", "/admin")
BURST_MIN_ATTEMPTS = 3

# Levels that raise one SECURITY_BLOCK alert per event.
BLOCK_LEVELS = ("Blocked", "Suspicious")


def burst_candidates(security_logs: DataFrame, levels=BURST_LEVELS, endpoints=BURST_ENDPOINTS) -> DataFrame:
    """Events of a burst level on a burst endpoint (exact path, letter case ignored)."""
    return security_logs.where(
        F.col("security_level").isin(*levels)
        & F.lower(F.col("end_point")).isin(*[e.lower() for e in endpoints]))


def brute_force_bursts(security_logs: DataFrame, min_attempts: int = BURST_MIN_ATTEMPTS,
                       levels=BURST_LEVELS, endpoints=BURST_ENDPOINTS) -> DataFrame:
    """Addresses with ``min_attempts`` or more qualifying hits on one server in one calendar minute.

    Minutes are tumbling (hits at :59 and :00 fall apart); levels and endpoints
    are pooled.  Unordered; see ``ordered_brute_force_bursts``.
    """
    hits = burst_candidates(security_logs, levels, endpoints)
    return (hits.groupBy("server_id", "client_ip", timeops.minute_start("sec_timestamp").alias("_minute"))
            .agg(F.count(F.lit(1)).alias("attempt_count"),
                 F.min("sec_timestamp").alias("first_attempt"),
                 F.max("sec_timestamp").alias("last_attempt"))
            .where(F.col("attempt_count") >= F.lit(min_attempts))
            .select("server_id", "client_ip", "attempt_count", "first_attempt", "last_attempt"))


def ordered_brute_force_bursts(security_logs: DataFrame, **kw) -> DataFrame:
    """Bursts, largest first."""
    return brute_force_bursts(security_logs, **kw).orderBy(
        F.col("attempt_count").desc(), "server_id", "client_ip", "first_attempt")


def multi_server_ips(app_logs: DataFrame, min_servers: int = 2) -> DataFrame:
    """Addresses that reached at least ``min_servers`` distinct servers in one wall-clock hour.

    The distinct count is exact; Spark de-duplicates (address, hour, server) on
    each mapper first, so a prober that hits every server stays cheap.
    """
    return (app_logs.groupBy("client_ip", timeops.hour_start("app_timestamp").alias("hour_window"))
            .agg(F.count_distinct("server_id").alias("servers_accessed"))
            .where(F.col("servers_accessed") >= F.lit(min_servers))
            .orderBy("hour_window", "client_ip"))


def correlate_security(app_logs: DataFrame, security_logs: DataFrame, within_seconds: int = 600,
                       level: str = "High") -> DataFrame:
    """Each request paired with the ``level`` events of its server and address within the window.

    ``app_timestamp <= sec_timestamp <= app_timestamp + within``, both bounds
    included, many-to-many.  A binned interval join: equal
    ``(server_id, client_ip, bin)`` plus the exact range test.
    """
    req = app_logs.select("server_id", "client_ip", "end_point", "app_timestamp")
    sec = (security_logs.where(F.col("security_level") == F.lit(level))
           .select("server_id", "client_ip", "sec_timestamp", "security_level", "event_type_id"))
    pairs = interval_join(req, sec, ["server_id", "client_ip"], "app_timestamp", "sec_timestamp",
                          within_seconds, lower_inclusive=True)
    return (pairs.select("server_id", "client_ip", "end_point", "app_timestamp", "sec_timestamp",
                         "security_level", "event_type_id")
            .orderBy("server_id", "client_ip", "app_timestamp", "sec_timestamp", "end_point"))


def security_alerts(security_logs: DataFrame, as_of: str | Column | None = None,
                    levels=BLOCK_LEVELS) -> DataFrame:
    """One ``SECURITY_BLOCK`` alert per event of a blocking level, keyed by the event.

    ``alert_id`` is ``SECURITY_BLOCK/<server_id>/<sec_log_id>``, so raising the
    same event twice yields the same id.
    """
    stamp = _stamp(as_of)
    details = F.concat(F.lit("Security level "), F.col("security_level"), F.lit(" on endpoint "),
                       F.col("end_point"), F.lit(" at "), timeops.format_second("sec_timestamp"))
    return security_logs.where(F.col("security_level").isin(*levels)).select(
        F.concat(F.lit("SECURITY_BLOCK/"), F.col("server_id").cast("string"), F.lit("/"),
                 F.col("sec_log_id").cast("string")).alias("alert_id"),
        "server_id", F.lit("SECURITY_BLOCK").alias("alert_type"), "client_ip",
        stamp.alias("detected_at"), details.alias("details"))


def burst_alerts(bursts: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """``BRUTE_FORCE`` alerts of burst rows, keyed by server, address and first attempt."""
    first = timeops.format_second("first_attempt")
    last = timeops.format_second("last_attempt")
    return bursts.select(
        F.concat(F.lit("BRUTE_FORCE/"), F.col("server_id").cast("string"), F.lit("/"),
                 F.col("client_ip"), F.lit("/"), first).alias("alert_id"),
        "server_id", F.lit("BRUTE_FORCE").alias("alert_type"), "client_ip",
        _stamp(as_of).alias("detected_at"),
        F.concat(F.lit("Detected "), F.col("attempt_count").cast("string"),
                 F.lit(" suspicious attempts between "), first, F.lit(" and "), last).alias("details"))


def brute_force_alerts(security_logs: DataFrame, existing_alerts: DataFrame | None = None,
                       as_of: str | Column | None = None) -> DataFrame:
    """Burst alerts not yet stored: a rerun over the same log adds nothing."""
    alerts = burst_alerts(brute_force_bursts(security_logs), as_of)
    if existing_alerts is not None:
        alerts = alerts.join(existing_alerts.select("alert_id"), "alert_id", "left_anti")
    return alerts


def _stamp(as_of: str | Column | None) -> Column:
    if as_of is None:
        return F.localtimestamp().cast("timestamp_ntz")
    if isinstance(as_of, Column):
        return as_of
    return timeops.ntz(as_of)


def alert_event_time(alert_type: Column, alert_id: Column, details: Column) -> Column:
    """Event time carried in an alert: the event's time (in the text) or the burst's first attempt (in the id)."""
    text_time = F.when(alert_type == F.lit("SECURITY_BLOCK"), F.substring(details, -19, 19)) \
        .otherwise(F.substring(alert_id, -19, 19))
    return text_time.cast("timestamp_ntz")


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts, distinct addresses and event-time span per server and alert type."""
    t = alert_event_time(F.col("alert_type"), F.col("alert_id"), F.col("details"))
    return (alerts.withColumn("_t", t).groupBy("server_id", "alert_type")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("client_ip").alias("addresses"),
                 F.min("_t").alias("first_event"), F.max("_t").alias("last_event")))


def alert_latency(alerts: DataFrame) -> DataFrame:
    """Seconds from the event that an alert's text names to its detection, per alert type.

    A burst counts from its first attempt.  Alerts without a detection time or
    a readable event time count in ``alerts`` only; an event time may lie just
    after the detection, which gives a negative delay.
    """
    named = (F.when(F.col("alert_type") == "SECURITY_BLOCK", F.substring("details", -19, 19))
             .when(F.col("alert_type") == "BRUTE_FORCE", F.regexp_extract("details", r"(?s) between (.{19})", 1)))
    event = F.when(named.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), named.try_cast("timestamp_ntz"))
    delays = alerts.select("alert_type", (timeops.microseconds("detected_at") - timeops.microseconds(event)).alias("delay"))
    totals = delays.groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.count("delay").alias("timed_alerts"),
        F.avg("delay").alias("mean"), F.max("delay").alias("most"))
    ranks = nearest_rank_percentiles(delays, "alert_type", "delay", (50, 95), width=1_000_000)
    return totals.join(ranks, "alert_type", "left").select(
        "alert_type", "alerts", "timed_alerts",
        *[(F.col(c) / 1e6).alias(name) for c, name in (
            ("mean", "mean_delay_s"), ("p50", "p50_delay_s"), ("p95", "p95_delay_s"), ("most", "max_delay_s"))])


def served_after_alert(app_logs: DataFrame, security_logs: DataFrame, within_seconds: int = 600,
                       levels=BLOCK_LEVELS) -> DataFrame:
    """What a server still served to an address soon after an event that raises an alert about it.

    One row per server and address with such an event.  A request follows when
    it comes from the event's second to ``within_seconds`` later, and counts
    once however many events it follows.  Each request looks up the latest
    event before it among those of its own and the previous time bin, so no
    pairs are made and a busy address is spread over its bins.
    """
    who = ["server_id", "client_ip"]
    own = timeops.time_bin("sec_timestamp", within_seconds)
    events = security_logs.where(F.col("security_level").isin(*levels)).select(
        *who, timeops.seconds("sec_timestamp").alias("_at"), F.posexplode(F.array(own, own + 1)).alias("_copy", "_bin"))
    requests = app_logs.select(
        *who, timeops.seconds("app_timestamp").alias("_at"), timeops.time_bin("app_timestamp", within_seconds).alias("_bin"),
        "app_timestamp", "status_code", "end_point")
    both = events.withColumn("_event", F.col("_at")).unionByName(requests, allowMissingColumns=True)
    before = (Window.partitionBy(*who, "_bin").orderBy("_at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    follows = F.col("_event").isNull() & (F.col("_at") - F.col("_latest") <= within_seconds)
    kept = both.withColumn("_latest", F.max("_event").over(before)).where(F.col("_event").isNotNull() | follows)
    served = F.col("status_code") < 400
    return kept.groupBy(*who).agg(
        F.count_if(F.col("_copy") == 0).alias("alerts"),
        F.count_if(F.col("_event").isNull()).alias("requests_after"),
        F.count_if(served).alias("served_after"),
        F.count_distinct(F.when(served, text.endpoint_group(F.col("end_point")))).alias("endpoints_served"),
        F.min(F.when(served, F.col("app_timestamp"))).alias("first_served"))


def security_level_daily(security_logs: DataFrame) -> DataFrame:
    """Events, distinct servers and distinct addresses per calendar day and level."""
    return (security_logs.groupBy(timeops.calendar_date("sec_timestamp").alias("event_date"), "security_level")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("server_id").alias("servers"),
                 F.count_distinct("client_ip").alias("addresses")))


def ip_activity_profile(app_logs: DataFrame, security_logs: DataFrame) -> DataFrame:
    """Per address: requests, errors, security events, risky events, servers reached, first/last seen.

    Each side is aggregated per (address, server) first, then the two small
    results are combined by a union and a second aggregate (no outer join of
    raw rows).
    """
    a = app_logs.groupBy("client_ip", "server_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("error_requests"),
        F.lit(0).cast("long").alias("security_events"), F.lit(0).cast("long").alias("high_risk_events"),
        F.min("app_timestamp").alias("first_seen"), F.max("app_timestamp").alias("last_seen"))
    s = security_logs.groupBy("client_ip", "server_id").agg(
        F.lit(0).cast("long").alias("requests"), F.lit(0).cast("long").alias("error_requests"),
        F.count(F.lit(1)).alias("security_events"),
        F.count_if(F.col("security_level").isin(*text.HIGH_RISK_LEVELS)).alias("high_risk_events"),
        F.min("sec_timestamp").alias("first_seen"), F.max("sec_timestamp").alias("last_seen"))
    both = a.unionByName(s)
    return both.groupBy("client_ip").agg(
        F.sum("requests").alias("requests"), F.sum("error_requests").alias("error_requests"),
        F.sum("security_events").alias("security_events"),
        F.sum("high_risk_events").alias("high_risk_events"),
        F.count_distinct("server_id").alias("servers_reached"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def attacker_clusters(bursts: DataFrame) -> DataFrame:
    """Campaigns: addresses linked by bursts on the same server in the same wall-clock hour.

    Connected components by iterative minimum-label propagation over the
    bipartite graph of addresses and (server, hour) groups; no pair of
    addresses is ever materialised.  A label is itself an address, so each round
    also replaces a label by that address's own label, which doubles the
    distance that labels travel: a long chain takes few rounds.  A round ends
    with one scalar count on the driver; the loop runs until no
    label changes, so components of any diameter come out whole.  Lineage is
    cut with a reliable ``checkpoint()`` (in ``spark.checkpoint.dir``) every
    few rounds, so a lost executor recomputes at most those rounds.
    """
    checkpoint_dir(bursts.sparkSession)
    edges = (bursts.select("client_ip", "server_id",
                           timeops.hour_start("first_attempt").alias("hour"))
             .distinct()
             .withColumn("group", F.struct("server_id", "hour"))
             .select("client_ip", "group")
             .checkpoint())
    labels = edges.select("client_ip").distinct().withColumn("label", F.col("client_ip")).checkpoint()
    rounds = 0
    previous = None
    while True:
        rounds += 1
        group_min = edges.join(labels, "client_ip").groupBy("group").agg(F.min("label").alias("glabel"))
        proposed = edges.join(group_min, "group").groupBy("client_ip").agg(F.min("glabel").alias("new"))
        onward = labels.select(F.col("client_ip").alias("new"), F.col("label").alias("next"))
        updated = (labels.join(proposed.join(onward, "new"), "client_ip")
                   .select("client_ip", F.least("label", "next").alias("label"), (F.col("next") < F.col("label")).alias("_changed")))
        updated = updated.checkpoint() if rounds % 3 == 0 else updated.persist()
        changed = updated.where("_changed").count()
        if previous is not None:
            # The new labels are materialised; the round before is no longer read.
            previous.unpersist()
        previous = updated
        labels = updated.select("client_ip", "label")
        if changed == 0:
            break
    stats = (bursts.join(labels, "client_ip")
             .groupBy("label").agg(F.count(F.lit(1)).alias("bursts"),
                                   F.count_distinct("server_id").alias("servers"),
                                   F.count_distinct("client_ip").alias("cluster_size")))
    return (labels.join(stats, "label")
            .select("client_ip", F.col("label").alias("cluster_id"), "cluster_size", "bursts", "servers"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the reports above return with their standard
# parameters, over the raw tables registered as views under their own names.

_W = with_accepted("security_logs")

BRUTE_FORCE_BURSTS_SQL = _W + """
SELECT server_id, client_ip, count(*) AS attempt_count, min(sec_timestamp) AS first_attempt,
       max(sec_timestamp) AS last_attempt
FROM accepted_security_logs
WHERE security_level IN ('Suspicious', 'Blocked') AND lower(end_point) IN ('/login', '/admin')
GROUP BY server_id, client_ip, date_trunc('minute', sec_timestamp)
HAVING count(*) >= 3
"""

MULTI_SERVER_IPS_SQL = with_accepted("app_logs") + """
SELECT client_ip, date_trunc('hour', app_timestamp) AS hour_window, count(DISTINCT server_id) AS servers_accessed
FROM accepted_app_logs GROUP BY 1, 2 HAVING count(DISTINCT server_id) >= 2
"""

CORRELATE_SECURITY_SQL = with_accepted("app_logs", "security_logs") + """
SELECT a.server_id, a.client_ip, a.end_point, a.app_timestamp, s.sec_timestamp, s.security_level, s.event_type_id
FROM accepted_app_logs a JOIN accepted_security_logs s
  ON a.server_id = s.server_id AND a.client_ip = s.client_ip AND s.security_level = 'High'
 AND s.sec_timestamp BETWEEN a.app_timestamp AND a.app_timestamp + INTERVAL 600 SECOND
"""

ALERT_LATENCY_SQL = """
WITH named AS (
  SELECT alert_type, detected_at, try_cast(CASE alert_type
           WHEN 'SECURITY_BLOCK' THEN right(details, 19)
           WHEN 'BRUTE_FORCE' THEN substr(details, position(' between ' IN details) + 9, 19) END AS TIMESTAMP) AS event_at
  FROM alert_history)
, delays AS (SELECT alert_type, epoch_us(detected_at) - epoch_us(event_at) AS us FROM named)
SELECT alert_type, count(*) AS alerts, count(us) AS timed_alerts, avg(us) / 1e6 AS mean_delay_s,
       quantile_disc(us, 0.5) / 1e6 AS p50_delay_s, quantile_disc(us, 0.95) / 1e6 AS p95_delay_s,
       max(us) / 1e6 AS max_delay_s
FROM delays GROUP BY alert_type
"""

SERVED_AFTER_ALERT_SQL = with_accepted("app_logs", "security_logs") + """
, raised AS (SELECT server_id, client_ip, sec_timestamp FROM accepted_security_logs
             WHERE security_level IN ('Blocked', 'Suspicious'))
, after AS (SELECT * FROM accepted_app_logs a WHERE EXISTS (
              SELECT 1 FROM raised r WHERE r.server_id = a.server_id AND r.client_ip = a.client_ip
                AND a.app_timestamp BETWEEN r.sec_timestamp AND r.sec_timestamp + INTERVAL 600 SECOND))
, served AS (SELECT server_id, client_ip, count(*) AS n, count(*) FILTER (WHERE status_code < 400) AS ok,
                    count(DISTINCT lower(end_point)) FILTER (WHERE status_code < 400) AS endpoints,
                    min(app_timestamp) FILTER (WHERE status_code < 400) AS first_served
             FROM after GROUP BY 1, 2)
SELECT r.server_id, r.client_ip, r.alerts, coalesce(n, 0) AS requests_after, coalesce(ok, 0) AS served_after,
       coalesce(endpoints, 0) AS endpoints_served, first_served
FROM (SELECT server_id, client_ip, count(*) AS alerts FROM raised GROUP BY 1, 2) r
LEFT JOIN served s ON s.server_id = r.server_id AND s.client_ip = r.client_ip
"""

SECURITY_LEVEL_DAILY_SQL = _W + """
SELECT sec_timestamp::DATE AS event_date, security_level, count(*) AS events,
       count(DISTINCT server_id) AS servers, count(DISTINCT client_ip) AS addresses
FROM accepted_security_logs GROUP BY 1, 2
"""

IP_ACTIVITY_PROFILE_SQL = with_accepted("app_logs", "security_logs") + """
, a AS (SELECT client_ip, server_id, 1 AS req, (status_code >= 400)::INTEGER AS err, 0 AS sec, 0 AS risky,
               app_timestamp AS t FROM accepted_app_logs
        UNION ALL
        SELECT client_ip, server_id, 0, 0, 1, (security_level IN ('Suspicious', 'Blocked'))::INTEGER,
               sec_timestamp FROM accepted_security_logs)
SELECT client_ip, sum(req)::BIGINT AS requests, sum(err)::BIGINT AS error_requests,
       sum(sec)::BIGINT AS security_events, sum(risky)::BIGINT AS high_risk_events,
       count(DISTINCT server_id) AS servers_reached, min(t) AS first_seen, max(t) AS last_seen
FROM a GROUP BY client_ip
"""

ALERT_SUMMARY_SQL = _W + """
, blocks AS (SELECT server_id, 'SECURITY_BLOCK' AS alert_type, client_ip, sec_timestamp AS t
             FROM accepted_security_logs WHERE security_level IN ('Blocked', 'Suspicious'))
, bursts AS (SELECT server_id, 'BRUTE_FORCE' AS alert_type, client_ip, min(sec_timestamp) AS t
             FROM accepted_security_logs
             WHERE security_level IN ('Suspicious', 'Blocked') AND lower(end_point) IN ('/login', '/admin')
             GROUP BY server_id, client_ip, date_trunc('minute', sec_timestamp) HAVING count(*) >= 3)
SELECT server_id, alert_type, count(*) AS alerts, count(DISTINCT client_ip) AS addresses,
       min(t) AS first_event, max(t) AS last_event
FROM (SELECT * FROM blocks UNION ALL SELECT * FROM bursts) GROUP BY 1, 2
"""
