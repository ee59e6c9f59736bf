"""Model jobs over one delivery: the learned spike scorer and the traffic forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import models
from fleetlens.plans.delivery import Delivery
from fleetlens.plans.reports import AS_OF


def spike_detector_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every reading of the delivery as a resource spike."""
    d = Delivery(spark, source_dir)
    return models.spike_detector_model(d.accepted("metrics"), d.raw("incident_labels"))


def traffic_forecast(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per server and hour, the forecast request count of the day that begins at or before ``as_of``."""
    return models.traffic_forecast(Delivery(spark, source_dir).accepted("app_logs"), target_day=as_of[:10])
