"""Exact percentiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(counts: DataFrame, by: list[str], order: str) -> DataFrame:
    """Adds ``_upto``, the running total of ``_n``, to counted values."""
    running = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_upto", F.sum("_n").over(running))


def nearest_rank_percentiles(rows: DataFrame, group: str, value: str, percentiles: tuple[int, ...],
                             width: int) -> DataFrame:
    """Nearest-rank percentiles of a whole-number column, one column ``p<percentile>`` each.

    Values are first counted in bins of ``width`` and then one by one only in
    the bins that hold a percentile, so a task orders the bins of a group or
    the values of a bin, never all rows of a group.  Nulls do not count.
    """
    binned = rows.where(F.col(value).isNotNull()).select(
        group, F.col(value).alias("_value"), F.floor(F.col(value) / width).alias("_bin"))
    bins = _ranked(binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n")), [group], "_bin")
    wanted = (bins.withColumn("_total", F.sum("_n").over(Window.partitionBy(group)))
              .withColumn("_percentile", F.explode(F.array(*map(F.lit, percentiles))))
              .withColumn("_rank", F.ceil(F.col("_percentile") * F.col("_total") / 100) - (F.col("_upto") - F.col("_n")))
              .where(F.col("_rank").between(F.lit(1), F.col("_n")))
              .select(group, "_bin", "_percentile", "_rank"))
    inside = binned.join(wanted.select(group, "_bin"), [group, "_bin"], "left_semi")
    values = _ranked(inside.groupBy(group, "_bin", "_value").agg(F.count(F.lit(1)).alias("_n")), [group, "_bin"], "_value")
    return (values.join(wanted, [group, "_bin"])
            .where((F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_n")))
            .groupBy(group)
            .agg(*[F.max(F.when(F.col("_percentile") == p, F.col("_value"))).alias(f"p{p}") for p in percentiles]))
