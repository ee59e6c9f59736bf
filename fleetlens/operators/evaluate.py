"""Scoring detectors against the record of injected incidents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import text, timeops
from fleetlens.operators.validate import with_accepted

TOLERANCE_SECONDS = 60


def _found(labels: DataFrame, detections: DataFrame, keys: list[str], lo: str, hi: str,
           tolerance: int, max_span: int) -> DataFrame:
    """Label rows with a detection on the same ``keys`` whose ``[lo, hi]`` span is within ``tolerance``.

    Detections get a bucket of width ``tolerance`` from ``lo``; each label is
    repeated into every bucket a matching ``lo`` can fall in (``hi - lo`` is at
    most ``max_span`` seconds), so the equi-join meets only neighbours and the
    exact test follows.  Labels are first collapsed to distinct rows with
    their number of copies (``_copies``); a label that matches in several
    buckets is one distinct row again after the semi join, so it counts once
    per copy however many detections match.
    """
    width = max(tolerance, 1)
    det = detections.select(*keys, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
                            timeops.time_bin(lo, width).alias("_bin"))
    first_bin = timeops.time_bin(timeops.plus_seconds("occurred_at", -(tolerance + max_span)), width)
    last_bin = timeops.time_bin(timeops.plus_seconds("occurred_at", tolerance), width)
    distinct_labels = labels.groupBy(*labels.columns).agg(F.count(F.lit(1)).alias("_copies"))
    lab = distinct_labels.withColumn("_bin", F.explode(F.sequence(first_bin, last_bin)))
    cond = [lab[k] == det[k] for k in keys] + [
        lab["_bin"] == det["_bin"],
        lab["occurred_at"] >= timeops.plus_seconds(det["_lo"], -tolerance),
        lab["occurred_at"] <= timeops.plus_seconds(det["_hi"], tolerance),
    ]
    return lab.join(det, reduce(lambda a, b: a & b, cond), "left_semi").drop("_bin").distinct()


def score_detections(labels: DataFrame, bursts: DataFrame, spikes: DataFrame, crashes: DataFrame,
                     tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """Recall per incident kind: the share of labelled incidents some detection matches.

    ``brute_force`` labels match a burst of the same server and (normalised)
    address whose ``[first_attempt, last_attempt]`` lies within the tolerance;
    ``spike`` labels a resource-spike pair of the same server and session with
    ``reading_time`` within it; ``crash`` labels a crash message of the same
    server with ``prod_timestamp`` within it.  Several matches count once.
    """
    tol = tolerance_seconds
    bf = labels.where(F.col("kind") == "brute_force").withColumn(
        "client_ip", text.normalize_ip(F.col("client_ip")))
    found = [
        # A burst lies inside one calendar minute, so its span is under 60 s.
        _found(bf, bursts, ["server_id", "client_ip"], "first_attempt", "last_attempt", tol, 60),
        _found(labels.where(F.col("kind") == "spike"), spikes, ["server_id", "log_id"],
               "reading_time", "reading_time", tol, 0),
        _found(labels.where(F.col("kind") == "crash"), crashes, ["server_id"],
               "prod_timestamp", "prod_timestamp", tol, 0),
    ]
    hits = reduce(DataFrame.unionByName, [f.select("kind", "_copies") for f in found]) \
        .groupBy("kind").agg(F.sum("_copies").alias("found"))
    labelled = labels.groupBy("kind").agg(F.count(F.lit(1)).alias("labelled"))
    found_n = F.coalesce(F.col("found"), F.lit(0))
    return (labelled.join(hits, "kind", "left")
            .select("kind", "labelled", found_n.alias("found"),
                    (found_n / F.col("labelled")).cast("double").alias("recall")))


# --------------------------------------------------------------------------- reference SQL
# The recall of the three standard detectors, in DuckDB SQL over the raw
# tables registered as views under their own names.

SCORE_DETECTIONS_SQL = with_accepted("security_logs", "metrics", "production_logs") + """
, bursts AS (
  SELECT server_id, client_ip, min(sec_timestamp) AS first_attempt, max(sec_timestamp) AS last_attempt
  FROM accepted_security_logs
  WHERE security_level IN ('Suspicious', 'Blocked') AND lower(end_point) IN ('/login', '/admin')
  GROUP BY server_id, client_ip, date_trunc('minute', sec_timestamp)
  HAVING count(*) >= 3)
, spikes AS (
  SELECT c.server_id, c.log_id, c.metric_timestamp AS reading_time
  FROM accepted_metrics p JOIN accepted_metrics c
    ON p.server_id = c.server_id AND p.log_id = c.log_id
   AND c.metric_timestamp > p.metric_timestamp
   AND c.metric_timestamp <= p.metric_timestamp + INTERVAL 300 SECOND
  WHERE c.cpu_utilization_pct - p.cpu_utilization_pct > 15
     OR c.memory_space_usage_mb - p.memory_space_usage_mb > 500)
, crashes AS (
  SELECT server_id, prod_timestamp FROM accepted_production_logs
  WHERE contains(lower(message), 'failure') OR contains(lower(message), 'crash')
     OR contains(lower(message), 'error') OR contains(lower(message), 'exception'))
, scored AS (
  SELECT l.kind,
         CASE l.kind
           WHEN 'brute_force' THEN EXISTS (
             SELECT 1 FROM bursts b
             WHERE b.server_id = l.server_id
               AND b.client_ip = lower(regexp_replace(l.client_ip, '^\\s+|\\s+$', '', 'g'))
               AND l.occurred_at BETWEEN b.first_attempt - INTERVAL 60 SECOND
                                     AND b.last_attempt + INTERVAL 60 SECOND)
           WHEN 'spike' THEN EXISTS (
             SELECT 1 FROM spikes s
             WHERE s.server_id = l.server_id AND s.log_id = l.log_id
               AND abs(epoch(s.reading_time) - epoch(l.occurred_at)) <= 60)
           WHEN 'crash' THEN EXISTS (
             SELECT 1 FROM crashes c
             WHERE c.server_id = l.server_id AND abs(epoch(c.prod_timestamp) - epoch(l.occurred_at)) <= 60)
           ELSE false END AS hit
  FROM incident_labels l)
SELECT kind, count(*) AS labelled, count(*) FILTER (WHERE hit) AS found,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS recall
FROM scored GROUP BY kind
"""
