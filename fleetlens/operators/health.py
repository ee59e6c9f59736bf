"""Resource-reading reports: health labels, per-session usage, spikes, percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import timeops
from fleetlens.operators.joins import interval_join
from fleetlens.operators.validate import with_accepted

# Health bounds, all strict: (disk MB, memory MB, CPU %, temperature C).
GOOD_BELOW = (700_000, 1_200_000, 60, 80)
MODERATE_BELOW = (900_000, 1_700_000, 85, 85)

PERCENTILES = (0.50, 0.95, 0.99)


def health_status(good: tuple = GOOD_BELOW, moderate: tuple = MODERATE_BELOW) -> Column:
    """``Good`` / ``Moderate`` / ``Bad`` label of a reading from its four gauges."""

    def below(bounds: tuple) -> Column:
        disk, mem, cpu, temp = bounds
        return ((F.col("disk_space_usage_mb") < disk) & (F.col("memory_space_usage_mb") < mem)
                & (F.col("cpu_utilization_pct") < cpu) & (F.col("temperature_c") < temp))

    return (F.when(below(good), F.lit("Good"))
            .when(below(moderate), F.lit("Moderate"))
            .otherwise(F.lit("Bad")))


def server_health(metrics: DataFrame, server_id: int = 1) -> DataFrame:
    """Label each reading of one server; the server filter prunes a partitioned store."""
    return (metrics.where(F.col("server_id") == F.lit(server_id))
            .select("metric_timestamp", "disk_space_usage_mb", "memory_space_usage_mb",
                    "cpu_utilization_pct", "temperature_c",
                    health_status().alias("server_health_status")))


def fleet_health_daily(metrics: DataFrame) -> DataFrame:
    """Good, Moderate and Bad readings per server and calendar day, for the whole fleet."""
    status = health_status()
    return (metrics.groupBy("server_id", timeops.calendar_date("metric_timestamp").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(status == "Good").alias("good"),
                 F.count_if(status == "Moderate").alias("moderate"),
                 F.count_if(status == "Bad").alias("bad")))


def _rounded_mean(total: Column, n: Column, scale: int) -> Column:
    """Exact mean of values stored as integers of 10**-scale, rounded half up to 2 places.

    ``total`` is the sum of the unscaled integers; the rounding is done in
    integer arithmetic so no intermediate decimal or double rounding can move
    a value such as 10.005 the wrong way.
    """
    factor = 10 ** (2 - scale) if scale <= 2 else None
    if factor is None:
        raise ValueError("scale above 2 is not supported")
    num = F.lit(2 * factor) * total + n
    den = F.lit(2) * n
    cents = (num - F.pmod(num, den)) / den
    return (cents / F.lit(100.0)).cast("double")


def session_resource_usage(metrics: DataFrame) -> DataFrame:
    """Reading count and mean CPU, memory and disk per server session, highest CPU first."""
    agg = metrics.groupBy("server_id", "log_id").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sum((F.col("cpu_utilization_pct") * 100).cast("long")).alias("_cpu"),
        F.sum("memory_space_usage_mb").alias("_mem"),
        F.sum("disk_space_usage_mb").alias("_disk"),
    )
    n = F.col("entry_count")
    return (agg.select("server_id", "log_id", "entry_count",
                       _rounded_mean(F.col("_cpu"), n, 2).alias("avg_cpu"),
                       _rounded_mean(F.col("_mem"), n, 0).alias("avg_memory"),
                       _rounded_mean(F.col("_disk"), n, 0).alias("avg_disk"))
            .orderBy(F.col("avg_cpu").desc(), "server_id", "log_id"))


def resource_spikes(metrics: DataFrame, within_seconds: int = 300, cpu_jump: float = 15,
                    mem_jump: int = 500) -> DataFrame:
    """Every ordered pair of readings of one session at most ``within_seconds`` apart with a jump.

    A pair (previous p, current c) qualifies when ``p.time < c.time <= p.time +
    within`` and CPU rose by more than ``cpu_jump`` points or memory by more
    than ``mem_jump`` MB.  All pairs count, not only neighbours, and the
    differences are signed.  Planned as a binned equi-join on
    ``(server_id, log_id, bin)``: no nested loop, and a long session is split by
    time.
    """
    cols = ["server_id", "log_id", "metric_timestamp", "cpu_utilization_pct", "memory_space_usage_mb"]
    prev = metrics.select(*cols).withColumnRenamed("metric_timestamp", "p_time") \
        .withColumnRenamed("cpu_utilization_pct", "p_cpu").withColumnRenamed("memory_space_usage_mb", "p_mem")
    curr = metrics.select(*cols).withColumnRenamed("metric_timestamp", "c_time") \
        .withColumnRenamed("cpu_utilization_pct", "c_cpu").withColumnRenamed("memory_space_usage_mb", "c_mem")
    pairs = interval_join(prev, curr, ["server_id", "log_id"], "p_time", "c_time",
                          within_seconds, lower_inclusive=False)
    cpu_spike = (F.col("c_cpu") - F.col("p_cpu")).cast("decimal(6,2)")
    mem = F.col("c_mem") - F.col("p_mem")
    return (pairs.select("server_id", "log_id", F.col("c_time").alias("reading_time"),
                         F.col("p_time").alias("previous_reading_time"),
                         cpu_spike.alias("cpu_spike"), mem.alias("mem_jump"))
            .where((F.col("cpu_spike") > F.lit(cpu_jump)) | (F.col("mem_jump") > F.lit(mem_jump))))


def ordered_resource_spikes(metrics: DataFrame, **kw) -> DataFrame:
    return resource_spikes(metrics, **kw).orderBy("server_id", "log_id", "reading_time",
                                                  "previous_reading_time")


def high_cpu_readings(metrics: DataFrame, server_id: int = 1, above: float = 90) -> DataFrame:
    """One server's readings with CPU strictly above ``above``, all columns."""
    return metrics.where((F.col("server_id") == F.lit(server_id))
                         & (F.col("cpu_utilization_pct") > F.lit(above)))


def cpu_percentiles(metrics: DataFrame, percentiles: tuple = PERCENTILES) -> DataFrame:
    """Exact nearest-rank CPU percentiles per server.

    The percentile is the smallest value ``v`` with at least ``q * n`` readings
    at or below it.  CPU has at most 10,001 distinct values (two decimals in
    0..100), so the job builds a per-server histogram with a partially
    aggregated ``groupBy`` (skew-proof: a busy server is pre-counted on every
    mapper) and walks its cumulative counts; no task ever sorts raw readings.
    """
    hist = (metrics.where(F.col("cpu_utilization_pct").isNotNull())
            .groupBy("server_id", "cpu_utilization_pct").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("server_id").orderBy("cpu_utilization_pct")
    cum = (hist.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("readings", F.sum("_n").over(Window.partitionBy("server_id"))))
    aggs = [F.count(F.lit(1)).alias("_bins"), F.max("readings").alias("readings")]
    for q in percentiles:
        pct = int(round(q * 100))
        hit = F.col("_cum") * F.lit(100) >= F.lit(pct) * F.col("readings")
        aggs.append(F.min(F.when(hit, F.col("cpu_utilization_pct"))).alias(f"p{pct}"))
    out = cum.groupBy("server_id").agg(*aggs)
    return out.select("server_id", "readings", *[f"p{int(round(q * 100))}" for q in percentiles])


def approx_cpu_percentiles(metrics: DataFrame, percentiles: tuple = PERCENTILES,
                           accuracy: int = 1000) -> DataFrame:
    """CPU percentiles per server from a mergeable quantile sketch (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded summary per server in each task and
    merges them after the shuffle, so memory does not grow with the readings.
    """
    pa = F.percentile_approx("cpu_utilization_pct", list(percentiles), accuracy)
    out = metrics.where(F.col("cpu_utilization_pct").isNotNull()).groupBy("server_id").agg(
        F.count(F.lit(1)).alias("readings"), pa.alias("_p"))
    return out.select("server_id", "readings", *[
        F.col("_p")[i].cast("decimal(5,2)").alias(f"p{int(round(q * 100))}")
        for i, q in enumerate(percentiles)])


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what the reports above return with their standard
# parameters, over the raw tables registered as views under their own names.

_W = with_accepted("metrics")

SERVER_HEALTH_SQL = _W + """
SELECT metric_timestamp, disk_space_usage_mb, memory_space_usage_mb, cpu_utilization_pct, temperature_c,
  CASE WHEN disk_space_usage_mb < 700000 AND memory_space_usage_mb < 1200000
            AND cpu_utilization_pct < 60 AND temperature_c < 80 THEN 'Good'
       WHEN disk_space_usage_mb < 900000 AND memory_space_usage_mb < 1700000
            AND cpu_utilization_pct < 85 AND temperature_c < 85 THEN 'Moderate'
       ELSE 'Bad' END AS server_health_status
FROM accepted_metrics WHERE server_id = 1
"""

FLEET_HEALTH_DAILY_SQL = _W + """
, labelled AS (
  SELECT server_id, metric_timestamp::DATE AS reading_date,
    CASE WHEN disk_space_usage_mb < 700000 AND memory_space_usage_mb < 1200000
              AND cpu_utilization_pct < 60 AND temperature_c < 80 THEN 'Good'
         WHEN disk_space_usage_mb < 900000 AND memory_space_usage_mb < 1700000
              AND cpu_utilization_pct < 85 AND temperature_c < 85 THEN 'Moderate'
         ELSE 'Bad' END AS s
  FROM accepted_metrics)
SELECT server_id, reading_date, count(*) AS readings, count(*) FILTER (WHERE s = 'Good') AS good,
       count(*) FILTER (WHERE s = 'Moderate') AS moderate, count(*) FILTER (WHERE s = 'Bad') AS bad
FROM labelled GROUP BY server_id, reading_date
"""

SESSION_RESOURCE_USAGE_SQL = _W + """
, sums AS (
  SELECT server_id, log_id, count(*) AS n, sum((cpu_utilization_pct * 100)::BIGINT) AS cpu_c,
         sum(memory_space_usage_mb) AS mem, sum(disk_space_usage_mb) AS disk
  FROM accepted_metrics GROUP BY server_id, log_id)
SELECT server_id, log_id, n AS entry_count,
       ((2 * cpu_c + n) // (2 * n)) / 100.0 AS avg_cpu,
       ((200 * mem + n) // (2 * n)) / 100.0 AS avg_memory,
       ((200 * disk + n) // (2 * n)) / 100.0 AS avg_disk
FROM sums
"""

RESOURCE_SPIKES_SQL = _W + """
SELECT c.server_id, c.log_id, c.metric_timestamp AS reading_time, p.metric_timestamp AS previous_reading_time,
       c.cpu_utilization_pct - p.cpu_utilization_pct AS cpu_spike,
       c.memory_space_usage_mb - p.memory_space_usage_mb AS mem_jump
FROM accepted_metrics p JOIN accepted_metrics c
  ON p.server_id = c.server_id AND p.log_id = c.log_id
 AND c.metric_timestamp > p.metric_timestamp
 AND c.metric_timestamp <= p.metric_timestamp + INTERVAL 300 SECOND
WHERE c.cpu_utilization_pct - p.cpu_utilization_pct > 15
   OR c.memory_space_usage_mb - p.memory_space_usage_mb > 500
"""

HIGH_CPU_READINGS_SQL = _W + """
SELECT server_id, metric_id, log_id, metric_timestamp, temperature_c, disk_space_usage_mb,
       memory_space_usage_mb, cpu_utilization_pct
FROM accepted_metrics WHERE server_id = 1 AND cpu_utilization_pct > 90
"""

CPU_PERCENTILES_SQL = _W + """
, ranked AS (
  SELECT server_id, cpu_utilization_pct AS v,
         row_number() OVER (PARTITION BY server_id ORDER BY cpu_utilization_pct) AS rn,
         count(*) OVER (PARTITION BY server_id) AS n
  FROM accepted_metrics)
SELECT server_id, max(n) AS readings,
       max(v) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
       max(v) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95,
       max(v) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99
FROM ranked GROUP BY server_id
"""
