"""The learned models earn their place: each beats its simple baseline on data it did not see."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleet_rows import table
from fleetlens.functions import timeops
from fleetlens.operators import models
from fleetlens.plans import models as model_jobs
from fleetlens.plans.delivery import Delivery


def test_spike_scorer_beats_fixed_thresholds_on_held_out_readings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = model_jobs.spike_detector_model(spark, folder)
    assert scored.count() == Delivery(spark, folder).accepted("metrics").count()
    assert scored.where(~F.col("score").between(0, 1)).count() == 0
    out = {r.detector: r for r in models.compare_with_fixed_rule(scored).collect()}
    assert set(out) == {"learned", "fixed_thresholds"}
    assert out["learned"].tp + out["learned"].fn == out["fixed_thresholds"].tp + out["fixed_thresholds"].fn > 0
    assert out["learned"].f1 > out["fixed_thresholds"].f1
    assert out["learned"].recall >= 0.8


def test_forecast_beats_same_hour_yesterday_on_a_held_out_day(spark, data_dir):
    app = Delivery(spark, os.path.join(data_dir, "sf0.01")).accepted("app_logs")
    day, before = "2026-03-31", "2026-03-30"
    history = app.where(timeops.calendar_date("app_timestamp") < F.lit(day).cast("date"))
    forecast = models.traffic_forecast(history, target_day=day)

    def hourly(on):
        return (app.where(timeops.calendar_date("app_timestamp") == F.lit(on).cast("date"))
                .groupBy("server_id", timeops.hour_of_day("app_timestamp").alias("hour")).count())

    scored = (forecast.withColumn("hour", timeops.hour_of_day("forecast_hour"))
              .join(hourly(day).withColumnRenamed("count", "actual"), ["server_id", "hour"], "left")
              .join(hourly(before).withColumnRenamed("count", "naive"), ["server_id", "hour"], "left")
              .fillna(0, ["actual", "naive"]))
    err = scored.agg(F.avg(F.abs(F.col("predicted_requests") - F.col("actual"))).alias("model"),
                     F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
                     F.count(F.lit(1)).alias("rows")).first()
    assert err.rows == 24 * history.select("server_id").distinct().count()
    assert err.model < err.naive


def test_forecast_is_for_the_day_of_the_run(spark, data_dir):
    found = model_jobs.traffic_forecast(spark, os.path.join(data_dir, "sf0.001"))
    days = found.select(timeops.calendar_date("forecast_hour").alias("day")).distinct().collect()
    assert [r.day for r in days] == [dt.date(2026, 4, 2)]


def test_forecast_of_steady_traffic_is_that_traffic(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [dict(server_id=1, app_log_id=i, log_id=1, client_ip="192.0.2.1", http_method="GET",
                 event_type_id=1, end_point="/", status_code=200,
                 app_timestamp=start + dt.timedelta(hours=i // 3, minutes=10 * (i % 3)))
            for i in range(28 * 24 * 3)]  # four weeks, three requests every hour
    out = models.traffic_forecast(table(spark, "app_logs", rows)).collect()
    assert len(out) == 24
    assert {r.forecast_hour.date() for r in out} == {dt.date(2026, 3, 29)}
    assert all(abs(r.predicted_requests - 3.0) < 1e-9 for r in out)
