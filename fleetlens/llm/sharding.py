"""Shards by jump consistent hashing: no ring table, and growth moves only what it must."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ranks import gapless_ranks

#: Multiplier of the 64-bit linear congruential generator that jump hashing draws from.
LCG = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key.

    Every key jumps forward through ever larger shard counts; the last count
    it reaches below ``shards`` is its shard.  With one more shard a key
    either stays or jumps into the new one.
    """
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    landing = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = landing[moving]
        state[moving] = state[moving] * LCG + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        landing[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[landing[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """``jump_hash`` of a long column that holds well-mixed 64-bit keys."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return place(key)


def shard_rows(rows: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row by its id and number the rows of each shard.

    Returns, per input row, the id, ``size`` (UTF-8 bytes of the text plus 1,
    a null text counting none), ``text_crc32``, ``shard``, ``slot`` (0, 1, ...
    within the shard) and ``grown_shard``, the shard after one more is added.
    Only the id and the number of shards decide the place, so repeated rows
    land together; a null id is placed by its text.  A null text has the
    checksum of an empty one.
    """
    stable = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(0), F.col(text_col))).otherwise(F.xxhash64(id_col))
    placed = rows.select(
        F.col(id_col),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(stable, shards).alias("shard"),
        shard_of(stable, shards + 1).alias("grown_shard"))
    return gapless_ranks(placed, "shard", [id_col, "text_crc32"], "slot")
