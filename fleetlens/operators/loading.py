"""Loading helpers: numbering new rows per server and merging per-server legacy tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import timeops


def assign_ids(new_rows: DataFrame, id_col: str, time_col: str, stored: DataFrame | None = None,
               order_cols: list[str] | None = None) -> DataFrame:
    """Number ``new_rows`` per server after the largest ``id_col`` already stored for it.

    Rows get ``max stored id + 1, + 2, ...`` in order of ``time_col``, then
    ``order_cols`` ascending (1, 2, ... for a server with nothing stored).
    A plain ``row_number`` over a server would put a whole server in one task,
    so rows are numbered within (server, clock hour) and shifted by the running
    count of the server's earlier hours, which is a small per-server-hour
    aggregate; a busy server is spread over as many tasks as it has hours.
    """
    order_cols = order_cols or [c for c in new_rows.columns if c not in ("server_id", time_col)]
    hour = timeops.hour_start(time_col)
    rows = new_rows.withColumn("_hour", hour)
    per_hour = rows.groupBy("server_id", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_hour.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.partitionBy("server_id").orderBy("_hour")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if stored is not None:
        base = (stored.groupBy("server_id").agg(F.max(id_col).alias("_base")))
        offsets = offsets.join(base, "server_id", "left")
    else:
        offsets = offsets.withColumn("_base", F.lit(None).cast("long"))
    w = Window.partitionBy("server_id", "_hour").orderBy(F.col(time_col), *[F.col(c) for c in order_cols])
    numbered = (rows.withColumn("_rn", F.row_number().over(w))
                .join(offsets.select("server_id", "_hour", "_before", "_base"), ["server_id", "_hour"], "inner"))
    new_id = F.coalesce(F.col("_base"), F.lit(0)) + F.col("_before") + F.col("_rn")
    return numbered.withColumn(id_col, new_id.cast("long")).drop("_hour", "_rn", "_before", "_base")


def consolidate_server_tables(tables: dict[int, DataFrame]) -> DataFrame:
    """Union one-table-per-server inputs, restoring ``server_id`` from the table each came from.

    Every row is kept, repeats and repeated keys included; nothing is validated.
    """
    parts = [df.withColumn("server_id", F.lit(int(sid)).cast("long")) for sid, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
