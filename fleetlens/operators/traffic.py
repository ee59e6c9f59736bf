"""Request reports: peak hours, endpoint hits, hourly rollup, client addresses, methods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import text, timeops
from fleetlens.operators.validate import with_accepted

# Status codes from this value up are errors.
ERROR_FROM = 400
# Endpoints per server that the frequent-items sketch follows.
TRACKED_ENDPOINTS = 10_000


def time_period(hour: Column) -> Column:
    """Morning 6-11, Afternoon 12-17, Evening 18-23, otherwise Night."""
    return (F.when(hour.between(6, 11), F.lit("Morning"))
            .when(hour.between(12, 17), F.lit("Afternoon"))
            .when(hour.between(18, 23), F.lit("Evening"))
            .otherwise(F.lit("Night")))


def _hourly_profile(app_logs: DataFrame, by: list[str], sigmas: float) -> DataFrame:
    counts = (app_logs.groupBy(*by, timeops.hour_of_day("app_timestamp").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("total_requests")))
    w = Window.partitionBy(*by)
    threshold = F.avg("total_requests").over(w) + F.lit(float(sigmas)) * F.stddev_pop("total_requests").over(w)
    return counts.select(
        *by, "hour_of_day", "total_requests",
        time_period(F.col("hour_of_day")).alias("time_period"),
        F.when(F.col("total_requests") >= threshold, F.lit("Peak")).otherwise(F.lit("Normal"))
        .alias("traffic_status"))


def peak_hours(app_logs: DataFrame, server_id: int = 2, sigmas: float = 2) -> DataFrame:
    """One server's requests per hour of day, all days pooled, with a peak flag.

    ``Peak`` when the count reaches the mean plus ``sigmas`` population standard
    deviations of the hours present; absent hours do not enter the mean.  The
    statistics run over at most 24 pre-aggregated rows.
    """
    one = app_logs.where(F.col("server_id") == F.lit(server_id))
    return _hourly_profile(one, [], sigmas).orderBy(F.col("total_requests").desc(), "hour_of_day")


def fleet_peak_hours(app_logs: DataFrame, sigmas: float = 2) -> DataFrame:
    """``peak_hours`` for every server at once, each judged against its own hours."""
    return _hourly_profile(app_logs, ["server_id"], sigmas)


def endpoint_counts(app_logs: DataFrame) -> DataFrame:
    """Hits and errors per server and endpoint group (letter case ignored).

    The first aggregate runs on the exact spelling with fixed-width buffers
    (hash aggregation, partial counts before the shuffle); only the much smaller
    set of distinct spellings is then folded by lower-cased spelling.
    """
    spelled = app_logs.groupBy("server_id", "end_point").agg(
        F.count(F.lit(1)).alias("_hits"),
        F.count_if(F.col("status_code") >= ERROR_FROM).alias("_errors"))
    return (spelled.groupBy("server_id", text.endpoint_group(F.col("end_point")).alias("_group"))
            .agg(F.min("end_point").alias("end_point"), F.sum("_hits").alias("hits"),
                 F.sum("_errors").alias("errors")))


def endpoint_hits(app_logs: DataFrame) -> DataFrame:
    """Hits per server and endpoint, case ignored, named by the smallest spelling; no limit."""
    return (endpoint_counts(app_logs)
            .select("server_id", "end_point", F.col("hits").alias("hit_count"))
            .orderBy("server_id", F.col("hit_count").desc(), "end_point"))


def endpoint_error_rates(app_logs: DataFrame) -> DataFrame:
    """Hits, errors (status >= 400) and error share per server and endpoint group."""
    return (endpoint_counts(app_logs)
            .select("server_id", "end_point", "hits", "errors",
                    (F.col("errors") / F.col("hits")).cast("double").alias("error_rate")))


def approx_top_endpoints(app_logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-hit endpoint groups per server, reported in lower case.

    A frequent-items sketch follows at most ``TRACKED_ENDPOINTS`` endpoints per
    server, so memory stays bounded however many differ; counts are off by far
    less than 1 % of the server's requests.
    """
    top = F.expr(f"approx_top_k(_group, {int(k)}, {TRACKED_ENDPOINTS})")
    return (app_logs.select("server_id", text.endpoint_group(F.col("end_point")).alias("_group"))
            .groupBy("server_id").agg(top.alias("_top"))
            .select("server_id", F.explode("_top").alias("_hit"))
            .select("server_id", F.col("_hit.item").alias("end_point"), F.col("_hit.count").alias("approx_hits")))


def endpoint_performance(app_logs: DataFrame, timings: DataFrame) -> DataFrame:
    """Response-time percentiles and bytes sent per server and endpoint group with timing records.

    Repeated records of a request count once, differing ones (attempts) each.
    Records are gathered per request before the join, so requests are read and
    counted in the same pass.
    """
    key = ["server_id", "app_log_id"]
    records = timings.groupBy(*key).agg(F.collect_set(F.struct("response_ms", "response_bytes")).alias("_records"))
    timed = (app_logs.select(*key, "end_point").join(records, key, "left")
             .select("server_id", "end_point", F.posexplode_outer("_records").alias("_attempt", "_record")))
    ranks = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY _record.response_ms)").cast("long").alias(name)
             for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms"))]
    return (timed.groupBy("server_id", text.endpoint_group(F.col("end_point")).alias("_group"))
            .agg(F.min("end_point").alias("end_point"),
                 F.count_if(F.coalesce("_attempt", F.lit(0)) == 0).alias("requests"),
                 F.count("_attempt").alias("_matched"), F.count("_record.response_ms").alias("timings"), *ranks,
                 F.sum(F.col("_record.response_bytes").cast("decimal(28,0)")).alias("total_bytes"))
            .where(F.col("_matched") > 0).drop("_group", "_matched"))


def requests_by_method(app_logs: DataFrame, server_id: int = 2, method: str = "GET") -> DataFrame:
    """One server's requests of one (normalised) HTTP method, all columns."""
    return app_logs.where((F.col("server_id") == F.lit(server_id)) & (F.col("http_method") == F.lit(method)))


def status_summary(app_logs: DataFrame, server_id: int = 3) -> DataFrame:
    """Exactly one row: the server's request count and mean status (``0, NULL`` when empty)."""
    return (app_logs.where(F.col("server_id") == F.lit(server_id))
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.avg("status_code").cast("double").alias("avg_status_code")))


def total_requests(app_logs: DataFrame) -> DataFrame:
    return app_logs.agg(F.count(F.lit(1)).alias("request_count"))


def requests_per_server(app_logs: DataFrame) -> DataFrame:
    return app_logs.groupBy("server_id").agg(F.count(F.lit(1)).alias("request_count"))


def hourly_rollup(app_logs: DataFrame, as_of: str | None = None, error_from: int = ERROR_FROM) -> DataFrame:
    """Requests and errors per server and wall-clock hour; empty hours are absent."""
    stamp = timeops.ntz(as_of) if as_of is not None else F.lit(None).cast("timestamp_ntz")
    return (app_logs.groupBy("server_id", timeops.hour_start("app_timestamp").alias("hour_bucket"))
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.count_if(F.col("status_code") >= error_from).alias("error_count"))
            .withColumn("last_refreshed", stamp))


def hourly_error_outliers(rollup: DataFrame, sigmas: float = 2) -> DataFrame:
    """Server-hours whose errors reach the server's mean plus ``sigmas`` population deviations."""
    w = Window.partitionBy("server_id")
    threshold = (F.avg("error_count").over(w)
                 + F.lit(float(sigmas)) * F.stddev_pop("error_count").over(w)).cast("double")
    return (rollup.select("server_id", "hour_bucket", "request_count", "error_count",
                          threshold.alias("threshold"))
            .where((F.col("error_count") >= F.col("threshold")) & (F.col("error_count") > 0)))


def distinct_clients_hourly(app_logs: DataFrame) -> DataFrame:
    """Exact distinct client addresses and requests per server and hour."""
    return (app_logs.groupBy("server_id", timeops.hour_start("app_timestamp").alias("hour_bucket"))
            .agg(F.count_distinct("client_ip").alias("clients"), F.count(F.lit(1)).alias("requests")))


def approx_distinct_clients_hourly(app_logs: DataFrame, lg_registers: int = 13) -> DataFrame:
    """Distinct client addresses per server and hour from a HyperLogLog sketch.

    A sketch lists its few addresses while they are few and never outgrows
    2 ** ``lg_registers`` registers, about 1 % standard error; requests stay exact.
    """
    return (app_logs.groupBy("server_id", timeops.hour_start("app_timestamp").alias("hour_bucket"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", lg_registers)).alias("approx_clients"),
                 F.count(F.lit(1)).alias("requests")))


def top_client_ips(app_logs: DataFrame, k: int = 10) -> DataFrame:
    """Each server's ``k`` busiest addresses; rank = 1 + addresses with strictly more requests.

    Ties at the cut are all kept.  The rank filter becomes a window group limit
    that trims each task's candidates before the shuffle.
    """
    counts = app_logs.groupBy("server_id", "client_ip").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("server_id").orderBy(F.col("requests").desc())
    return (counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
            .select("server_id", "client_ip", "requests", "rank"))


def method_status_breakdown(app_logs: DataFrame) -> DataFrame:
    """Requests per server, method and status class (``4xx`` for 404)."""
    status_class = F.concat((F.col("status_code") / 100).cast("int").cast("string"), F.lit("xx"))
    return (app_logs.groupBy("server_id", "http_method", status_class.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests")))


def event_type_traffic(app_logs: DataFrame, event_types: DataFrame) -> DataFrame:
    """Requests, distinct clients and servers per event type, named when the type is known."""
    agg = app_logs.groupBy("event_type_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client_ip").alias("distinct_clients"),
        F.count_distinct("server_id").alias("servers"))
    names = event_types.select("event_type_id", "event_name")
    return agg.join(names, "event_type_id", "left").select(
        "event_type_id", "event_name", "requests", "distinct_clients", "servers")


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the reports above return with their standard
# parameters, over the raw tables registered as views under their own names.

_W = with_accepted("app_logs")

_PERIOD = """CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 17 THEN 'Afternoon'
       WHEN h BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END"""

PEAK_HOURS_SQL = _W + f"""
, counts AS (SELECT hour(app_timestamp)::INTEGER AS h, count(*) AS total_requests
             FROM accepted_app_logs WHERE server_id = 2 GROUP BY 1)
SELECT h AS hour_of_day, total_requests, {_PERIOD} AS time_period,
       CASE WHEN total_requests >= avg(total_requests) OVER () + 2 * stddev_pop(total_requests) OVER ()
            THEN 'Peak' ELSE 'Normal' END AS traffic_status
FROM counts
"""

FLEET_PEAK_HOURS_SQL = _W + f"""
, counts AS (SELECT server_id, hour(app_timestamp)::INTEGER AS h, count(*) AS total_requests
             FROM accepted_app_logs GROUP BY 1, 2)
SELECT server_id, h AS hour_of_day, total_requests, {_PERIOD} AS time_period,
       CASE WHEN total_requests >= avg(total_requests) OVER (PARTITION BY server_id)
                                   + 2 * stddev_pop(total_requests) OVER (PARTITION BY server_id)
            THEN 'Peak' ELSE 'Normal' END AS traffic_status
FROM counts
"""

ENDPOINT_HITS_SQL = _W + """
SELECT server_id, min(end_point) AS end_point, count(*) AS hit_count
FROM accepted_app_logs GROUP BY server_id, lower(end_point)
"""

ENDPOINT_ERROR_RATES_SQL = _W + """
SELECT server_id, min(end_point) AS end_point, count(*) AS hits,
       count(*) FILTER (WHERE status_code >= 400) AS errors,
       (count(*) FILTER (WHERE status_code >= 400))::DOUBLE / count(*) AS error_rate
FROM accepted_app_logs GROUP BY server_id, lower(end_point)
"""

ENDPOINT_PERFORMANCE_SQL = _W + """
, t AS (SELECT DISTINCT server_id, app_log_id, response_ms, response_bytes FROM request_timings)
, g AS (SELECT server_id, lower(end_point) AS k, min(end_point) AS end_point, count(*) AS requests
        FROM accepted_app_logs GROUP BY 1, 2)
, m AS (SELECT a.server_id, lower(a.end_point) AS k, count(response_ms) AS timings,
               quantile_disc(response_ms, 0.5) AS p50_ms, quantile_disc(response_ms, 0.95) AS p95_ms,
               quantile_disc(response_ms, 0.99) AS p99_ms, sum(response_bytes)::DECIMAL(38, 0) AS total_bytes
        FROM accepted_app_logs a JOIN t ON t.server_id = a.server_id AND t.app_log_id = a.app_log_id GROUP BY 1, 2)
SELECT g.server_id, end_point, requests, timings, p50_ms, p95_ms, p99_ms, total_bytes
FROM g JOIN m ON g.server_id = m.server_id AND g.k = m.k
"""

REQUESTS_BY_METHOD_SQL = _W + """
SELECT * FROM accepted_app_logs WHERE server_id = 2 AND http_method = 'GET'
"""

SCAN_SERVER_SQL = _W + """
SELECT * FROM accepted_app_logs WHERE server_id = 2
"""

STATUS_SUMMARY_SQL = _W + """
SELECT count(*) AS request_count, avg(status_code)::DOUBLE AS avg_status_code
FROM accepted_app_logs WHERE server_id = 3
"""

TOTAL_REQUESTS_SQL = _W + """
SELECT count(*) AS request_count FROM accepted_app_logs
"""

REQUESTS_PER_SERVER_SQL = _W + """
SELECT server_id, count(*) AS request_count FROM accepted_app_logs GROUP BY server_id
"""

HOURLY_ROLLUP_SQL = _W + """
SELECT server_id, date_trunc('hour', app_timestamp) AS hour_bucket, count(*) AS request_count,
       count(*) FILTER (WHERE status_code >= 400) AS error_count,
       TIMESTAMP '2026-04-02 00:00:00' AS last_refreshed
FROM accepted_app_logs GROUP BY 1, 2
"""

HOURLY_ERROR_OUTLIERS_SQL = _W + """
, r AS (SELECT server_id, date_trunc('hour', app_timestamp) AS hour_bucket, count(*) AS request_count,
               count(*) FILTER (WHERE status_code >= 400) AS error_count
        FROM accepted_app_logs GROUP BY 1, 2)
, t AS (SELECT *, avg(error_count) OVER (PARTITION BY server_id)
                  + 2 * stddev_pop(error_count) OVER (PARTITION BY server_id) AS threshold FROM r)
SELECT server_id, hour_bucket, request_count, error_count, threshold::DOUBLE AS threshold
FROM t WHERE error_count >= threshold AND error_count > 0
"""

DISTINCT_CLIENTS_HOURLY_SQL = _W + """
SELECT server_id, date_trunc('hour', app_timestamp) AS hour_bucket, count(DISTINCT client_ip) AS clients,
       count(*) AS requests
FROM accepted_app_logs GROUP BY 1, 2
"""

TOP_CLIENT_IPS_SQL = _W + """
, c AS (SELECT server_id, client_ip, count(*) AS requests FROM accepted_app_logs GROUP BY 1, 2)
SELECT * FROM (SELECT server_id, client_ip, requests,
                      (rank() OVER (PARTITION BY server_id ORDER BY requests DESC))::INTEGER AS rank FROM c)
WHERE rank <= 10
"""

METHOD_STATUS_BREAKDOWN_SQL = _W + """
SELECT server_id, http_method, (status_code // 100)::VARCHAR || 'xx' AS status_class, count(*) AS requests
FROM accepted_app_logs GROUP BY 1, 2, 3
"""

EVENT_TYPE_TRAFFIC_SQL = _W + """
SELECT a.event_type_id, e.event_name, count(*) AS requests, count(DISTINCT a.client_ip) AS distinct_clients,
       count(DISTINCT a.server_id) AS servers
FROM accepted_app_logs a LEFT JOIN event_types e ON a.event_type_id = e.event_type_id
GROUP BY a.event_type_id, e.event_name
"""
