"""The binned interval join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import timeops


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    within_seconds: int,
    lower_inclusive: bool = True,
) -> DataFrame:
    """All pairs with equal ``keys`` and ``left_time (<|<=) right_time <= left_time + within``.

    Spark would otherwise join on ``keys`` alone and test the range on every
    pair, which is quadratic for a busy key.  Both sides get a bin of width
    ``within_seconds``; the later (right) side, which should be the smaller, is
    repeated into its bin and the one before, the left side keeps its single
    bin, so each qualifying pair meets exactly once in an equi-join and the exact range test runs only on
    neighbours.  Hot keys are split by time as a side effect.
    Apart from ``keys``, ``left`` and ``right`` must have disjoint column names;
    the keys appear once in the result, taken from ``left``.
    """
    width = max(int(within_seconds), 1)
    lbin = timeops.time_bin(left_time, width)
    l2 = left.withColumn("_bin", lbin)
    r2 = right
    for k in keys:
        r2 = r2.withColumnRenamed(k, "_r_" + k)
    rbin = timeops.time_bin(right_time, width)
    r2 = r2.withColumn("_rbin", F.explode(F.array(rbin - F.lit(1), rbin)))
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & (l2[k] == r2["_r_" + k])
    cond = cond & (l2["_bin"] == r2["_rbin"])
    lt, rt = l2[left_time], r2[right_time]
    lower = (rt >= lt) if lower_inclusive else (rt > lt)
    cond = cond & lower & (rt <= timeops.plus_seconds(lt, within_seconds))
    return l2.join(r2, cond, "inner").drop("_bin", "_rbin", *["_r_" + k for k in keys])
