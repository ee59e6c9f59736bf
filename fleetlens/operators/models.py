"""Learned and statistical models over the logs: a spike scorer and a traffic forecast."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import timeops
from fleetlens.operators.joins import interval_join
from fleetlens.session import checkpoint_dir

# ----------------------------------------------------------------------------- spikes

SPIKE_FEATURES = ("cpu_rise", "mem_rise", "cpu_utilization_pct_d", "memory_gb", "readings_before")


def spike_features(metrics: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Per reading: the largest CPU and memory rise over any earlier reading of its session
    within ``within_seconds``, plus its own level.

    Built on the same binned interval join as the spike report, then one
    aggregate per reading, so a long session is split by time and never sorted
    whole.
    """
    base = metrics.select("server_id", "log_id", "metric_id", "metric_timestamp",
                          "cpu_utilization_pct", "memory_space_usage_mb")
    prev = base.select("server_id", "log_id", F.col("metric_timestamp").alias("p_time"),
                       F.col("cpu_utilization_pct").alias("p_cpu"),
                       F.col("memory_space_usage_mb").alias("p_mem"))
    pairs = interval_join(prev, base, ["server_id", "log_id"], "p_time", "metric_timestamp",
                          within_seconds, lower_inclusive=False)
    rises = pairs.groupBy("server_id", "metric_id").agg(
        F.max((F.col("cpu_utilization_pct") - F.col("p_cpu")).cast("double")).alias("cpu_rise"),
        F.max((F.col("memory_space_usage_mb") - F.col("p_mem")).cast("double")).alias("mem_rise"),
        F.count(F.lit(1)).cast("double").alias("readings_before"))
    return (base.join(rises, ["server_id", "metric_id"], "left")
            .select("server_id", "log_id", "metric_id", "metric_timestamp", "cpu_utilization_pct",
                    "memory_space_usage_mb",
                    F.coalesce("cpu_rise", F.lit(0.0)).alias("cpu_rise"),
                    F.coalesce("mem_rise", F.lit(0.0)).alias("mem_rise"),
                    F.col("cpu_utilization_pct").cast("double").alias("cpu_utilization_pct_d"),
                    (F.col("memory_space_usage_mb") / F.lit(1024.0)).alias("memory_gb"),
                    F.coalesce("readings_before", F.lit(0.0)).alias("readings_before")))


def label_spike_readings(features: DataFrame, labels: DataFrame, tolerance_seconds: int = 1) -> DataFrame:
    """Mark readings that a recorded spike names (same server and session, time within tolerance)."""
    spikes = labels.where(F.col("kind") == "spike").select(
        "server_id", "log_id", F.col("occurred_at"),
        timeops.time_bin("occurred_at", 60).alias("_b"))
    bins = spikes.withColumn("_b", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)))
    f = features.withColumn("_b", timeops.time_bin("metric_timestamp", 60))
    cond = ((f["server_id"] == bins["server_id"]) & (f["log_id"] == bins["log_id"]) & (f["_b"] == bins["_b"])
            & (F.abs(timeops.seconds(f["metric_timestamp"]) - timeops.seconds(bins["occurred_at"]))
               <= F.lit(tolerance_seconds)))
    hit = f.join(bins, cond, "left_semi").select("server_id", "metric_id").withColumn("label", F.lit(1.0))
    return (features.join(hit, ["server_id", "metric_id"], "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))


def fixed_rule(cpu_jump: float = 15, mem_jump: int = 500):
    """The fixed detector: a rise of more than 15 CPU points or 500 MB within the window."""
    return (F.col("cpu_rise") > F.lit(cpu_jump)) | (F.col("mem_rise") > F.lit(mem_jump))


def _prf(df: DataFrame, flag, name: str) -> DataFrame:
    tp = F.count_if(flag & (F.col("label") == 1.0))
    fp = F.count_if(flag & (F.col("label") == 0.0))
    fn = F.count_if(~flag & (F.col("label") == 1.0))
    return df.agg(tp.alias("tp"), fp.alias("fp"), fn.alias("fn")).select(
        F.lit(name).alias("detector"), "tp", "fp", "fn",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
        (2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).alias("f1"))


def _best_threshold(scored: DataFrame, thresholds: list[float]) -> float:
    """The threshold with the best F1 on ``scored``, all candidates counted in one pass."""
    aggs = []
    for i, t in enumerate(thresholds):
        flag = F.col("score") >= F.lit(t)
        aggs += [F.count_if(flag & (F.col("label") == 1.0)).alias(f"tp{i}"),
                 F.count_if(flag & (F.col("label") == 0.0)).alias(f"fp{i}"),
                 F.count_if(~flag & (F.col("label") == 1.0)).alias(f"fn{i}")]
    row = scored.agg(*aggs).first()

    def f1(i: int) -> float:
        tp, fp, fn = row[f"tp{i}"], row[f"fp{i}"], row[f"fn{i}"]
        return 2 * tp / (2 * tp + fp + fn) if tp else 0.0

    return thresholds[max(range(len(thresholds)), key=f1)]


def spike_detector_model(metrics: DataFrame, labels: DataFrame, split_at: str | None = None) -> DataFrame:
    """Score every reading by a logistic model of recorded spikes.

    Readings before ``split_at`` (default: the midpoint of the history) train
    the model; the later ones are ``held_out``.  Positives are re-weighted by the
    class ratio.  ``score`` lies in 0 to 1, and ``is_spike`` tells whether it
    reaches the threshold with the best F1 on the training part.  ``label``
    is 1 where a recorded spike names the reading.  The features are written to
    the checkpoint folder once, as training reads them many times.
    """
    checkpoint_dir(metrics.sparkSession)
    feats = label_spike_readings(spike_features(metrics), labels).checkpoint()
    if split_at is None:
        bounds = feats.agg(F.min(timeops.seconds("metric_timestamp")).alias("lo"),
                           F.max(timeops.seconds("metric_timestamp")).alias("hi")).first()
        cut = timeops.from_seconds(F.lit((bounds["lo"] + bounds["hi"]) // 2))
    else:
        cut = timeops.ntz(split_at)
    assembled = (VectorAssembler(inputCols=list(SPIKE_FEATURES), outputCol="features").transform(feats)
                 .withColumn("held_out", F.col("metric_timestamp") >= cut))
    train = assembled.where(~F.col("held_out"))
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    pos = max(float(stats["pos"] or 0.0), 1.0)
    weight = (float(stats["n"]) - pos) / pos
    train = train.withColumn("w", F.when(F.col("label") == 1.0, F.lit(weight)).otherwise(F.lit(1.0)))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                               maxIter=100, regParam=0.001, standardization=True).fit(train)
    scored = model.transform(assembled).withColumn("score", vector_to_array("probability")[1])
    best = _best_threshold(scored.where(~F.col("held_out")), [i / 20 for i in range(1, 20)])
    return scored.select("server_id", "log_id", "metric_id", "metric_timestamp", "cpu_rise", "mem_rise", "score",
                         (F.col("score") >= F.lit(best)).alias("is_spike"), "label", "held_out")


def compare_with_fixed_rule(scored: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the learned score and of the fixed thresholds on held-out readings."""
    test = scored.where("held_out")
    return _prf(test, F.col("is_spike"), "learned").unionByName(_prf(test, fixed_rule(), "fixed_thresholds"))


# ----------------------------------------------------------------------------- traffic


def traffic_forecast(app_logs: DataFrame, target_day: str | None = None, level_days: int = 7,
                     season_weeks: int = 4) -> DataFrame:
    """Hourly request forecast per server for ``target_day`` (default: the day after the history).

    prediction(server, hour) = level * weekday_factor, where ``level`` is the
    mean count at that hour over the ``level_days`` days before the target
    (days without requests count as zero, so it is a sum divided by the day
    count, no calendar grid needed) and ``weekday_factor`` is the target
    weekday's mean daily total over the last ``season_weeks`` weeks divided by
    the mean daily total over the same weeks.  Everything is grouped
    aggregates over hourly counts.
    """
    hourly = (app_logs.groupBy("server_id", timeops.hour_start("app_timestamp").alias("hour_bucket"))
              .agg(F.count(F.lit(1)).alias("requests"))
              .withColumn("day", timeops.calendar_date("hour_bucket"))
              .withColumn("hour", timeops.hour_of_day("hour_bucket")))
    if target_day is None:
        last = hourly.agg(F.max("day").alias("d")).first()["d"]
        target = F.date_add(F.lit(last), 1)
    else:
        target = F.lit(target_day).cast("date")
    history = hourly.where(F.col("day") < target)
    recent = history.where(F.col("day") >= F.date_sub(target, level_days))
    level = recent.groupBy("server_id", "hour").agg((F.sum("requests") / F.lit(float(level_days))).alias("level"))
    season_days = 7 * season_weeks
    season = history.where(F.col("day") >= F.date_sub(target, season_days))
    totals = season.groupBy("server_id").agg(
        (F.sum("requests") / F.lit(float(season_days))).alias("daily_mean"),
        (F.sum(F.when(F.dayofweek("day") == F.dayofweek(target), F.col("requests")))
         / F.lit(float(season_weeks))).alias("weekday_mean"))
    factor = F.when(F.col("daily_mean") > 0, F.coalesce(F.col("weekday_mean"), F.lit(0.0)) / F.col("daily_mean")) \
        .otherwise(F.lit(1.0))
    servers = history.select("server_id").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    out = (servers.join(level, ["server_id", "hour"], "left").join(totals, "server_id", "left")
           .select("server_id",
                   timeops.plus_seconds(target.cast("timestamp_ntz"), F.col("hour") * F.lit(3600)).alias("forecast_hour"),
                   (F.coalesce(F.col("level"), F.lit(0.0)) * factor).alias("predicted_requests"),
                   F.coalesce(F.col("level"), F.lit(0.0)).alias("level"),
                   factor.alias("weekday_factor")))
    return out
