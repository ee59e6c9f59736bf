"""Packs token spans into training sequences by solving for repeated length combinations."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.ranks import gapless_ranks
from fleetlens.llm.staging import Staging
from fleetlens.llm.tokenizing import encode_column

#: Spans of one length are bundled up to so many tokens.
BUNDLE = 256

SPANS = "id {kind}, start long, length long, ids_crc32 long, doc_tokens long"


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by the active-set method."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        slope = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(slope))
        if slope[best] <= tolerance:
            break
        free[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            bad = free & (trial <= 0)
            if not bad.any():
                break
            step = np.min(x[bad] / np.maximum(x[bad] - trial[bad], 1e-300))
            x += step * (trial - x)
            free &= x > 1e-15
            x[~free] = 0
        x = trial
    return x


def combinations(top: int) -> list[tuple[int, ...]]:
    """Shallow ways to fill a window of ``top`` units: up to three lengths, or one length repeated and its rest."""
    found = {(top,)}
    for a in range(1, top):
        for b in range(a, (top - a) // 2 + 1):
            found.add((a, b, top - a - b))
        found.add(tuple(sorted((a, top - a))))
        rest = top % a
        found.add(tuple(sorted((a,) * (top // a) + ((rest,) if rest else ()))))
    return sorted(found)


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Combinations, each with its repeat count, that together use up a histogram of lengths.

    ``counts[n]`` spans are n units long; the last index is the window.  Non-negative
    least squares says how often each shallow combination repeats.  The
    counts are rounded down, and what is left is packed greedily, longest first.
    """
    left = counts.astype(np.int64).copy()
    top = len(counts) - 1
    plan = [({top: 1}, int(left[top]))] if left[top] else []
    left[top] = 0
    if left.sum():
        ways = combinations(top)
        a = np.zeros((top + 1, len(ways)))
        for j, way in enumerate(ways):
            for n, m in Counter(way).items():
                a[n, j] = m
        repeats = nonnegative_least_squares(a, left / left.sum()) * left.sum()
        for j in np.argsort(-repeats):
            way = Counter(ways[j])
            times = min(int(repeats[j] + 1e-6), *(int(left[n]) // m for n, m in way.items()))
            if times > 0:
                plan.append((dict(way), times))
                for n, m in way.items():
                    left[n] -= m * times
    while left.any():
        way, room = {}, top
        while room and (fits := np.flatnonzero(left[:room + 1])).size:
            n = int(fits[-1])
            way[n] = min(room // n, int(left[n]))
            room -= n * way[n]
            left[n] -= way[n]
        times = 1 + min(int(left[n]) // m for n, m in way.items())
        for n, m in way.items():
            left[n] -= m * (times - 1)
        plan.append((way, times))
    return plan


def token_spans(docs: DataFrame, tokenizer_file: str, end_id: int, window: int, id_col: str, text_col: str) -> DataFrame:
    """Each text's ids with ``end_id`` behind them, cut into whole windows and one shorter rest."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        def emit(batch, coded):
            rows = []
            for i, ids in enumerate(coded):
                ids += end
                for at in range(0, len(ids), 4 * window):
                    part = ids[at:at + 4 * window]
                    rows.append((i, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            taken, *numbers = (np.array(c, np.int64) for c in zip(*rows))
            return pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(taken)), *map(pa.array, numbers)],
                                              ["id", "start", "length", "ids_crc32", "doc_tokens"])
        return encode_column(batches, tokenizer_file, "text", emit)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, SPANS.format(kind=docs.schema[id_col].dataType.simpleString()))


def bundle_spans(counts: dict[int, int], window: int, unit: int) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Bundle short spans of one length, so that rounding up to units wastes little of them.

    ``counts`` says how many spans have each length.  Returns how many bundles are each number of units long, and for each
    length its ranges of ranks: length, from, to, spans in a bundle, units and the number of its first bundle among those.
    """
    sizes, ranges = np.zeros(window // unit + 1, np.int64), []
    for length, count in sorted(counts.items()):
        each = max(1, min(BUNDLE, window) // length)
        whole = count - count % each
        for start, stop, held in ((0, whole, each), (whole, count, count - whole)):
            if stop > start:
                units = -(-held * length // unit)
                ranges.append((length, start, stop, held, units, int(sizes[units])))
                sizes[units] += (stop - start) // held
    return sizes, ranges


def spreading_step(count: int) -> int:
    """A step that visits all of ``count`` places, far apart from one to the next."""
    step = max(1, min(int(count * 0.618), 1 << 30))
    while math.gcd(step, count) > 1:
        step += 1
    return step


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096, unit: int = 16,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's tokens into sequences of at most ``window`` tokens with little padding.

    Whole windows of a long document are sequences of their own.  The rests, short ones bundled by
    length, are counted in units of ``unit`` tokens rounded up, and dealt to the
    planned combinations by their rank among those of that size.  Only
    histograms, at most ``window`` numbers, reach Spark's driver.  Ranks follow hashes and sequences
    that were planned together are numbered far apart, so every stretch of sequences holds sources and lengths
    in the shares of the whole table.

    Returns one row per span: the id, ``start``, ``length``, ``ids_crc32`` of
    its ids as little-endian unsigned 32-bit numbers, ``doc_tokens``,
    ``sequence_id`` (0, 1, ...) and ``offset`` in the sequence.  Null and empty
    texts are packed as their end id alone, repeated rows once each.
    """
    spark = docs.sparkSession
    spans = Staging(spark, "packing").table(
        token_spans(docs, tokenizer_file, end_id, window, id_col, text_col), "spans")
    counts, ranges = bundle_spans({r["length"]: r["count"] for r in spans.groupBy("length").count().collect()}, window, unit)
    places, used, sequence = [], np.zeros_like(counts), 0
    for way, times in plan_sequences(counts):
        for n, m in way.items():
            places.append((n, int(used[n]), int(used[n]) + m * times, m, sequence))
            used[n] += m * times
        sequence += times
    slots = spark.createDataFrame(places, "units int, low long, high long, each long, first long")
    bundles = spark.createDataFrame(ranges, "length long, start_rank long, stop_rank long, held long, units int, before long")
    ranked = gapless_ranks(spans, "length", ["id", "start", "length", "ids_crc32"], "rank")
    # Both tables have at most a few rows for each length.
    bundled = (ranked.join(F.broadcast(bundles), "length").where("rank >= start_rank and rank < stop_rank")
               .withColumn("place", F.col("before") + F.floor((F.col("rank") - F.col("start_rank")) / F.col("held"))))
    planned = F.col("first") + F.floor((F.col("place") - F.col("low")) / F.col("each"))
    placed = (bundled.join(F.broadcast(slots), "units").where("place >= low and place < high")
              .withColumn("sequence_id", planned * spreading_step(max(sequence, 1)) % max(sequence, 1)))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "start", "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
