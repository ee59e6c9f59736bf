"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gapless_ranks(rows: DataFrame, group: str, order: list[str], name: str, blocks: int = 128) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in a new long column ``name``.

    A group may hold most of the table, so no task sorts a whole group: rows
    are dealt to ``blocks`` blocks by a hash of ``order``, numbered within
    their block, and shifted by the rows of the group's earlier blocks.
    ``group`` must not be null.  Rows equal in all of ``order`` get different
    numbers in no particular order.
    """
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy(group, "_block").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(group, "_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(group, "_block").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(inside) - 1)
    return (numbered.join(shifts, [group, "_block"])
            .withColumn(name, F.col("_row") + F.col("_shift"))
            .drop("_block", "_row", "_shift"))
