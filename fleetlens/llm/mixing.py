"""Mixes corpus sources to temperature-scaled weights."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.staging import Staging
from fleetlens.llm.tokenizing import encode_column

#: Exponents tried at once in each narrowing of the search.
CUTS = 16


def fit_exponent(totals: DataFrame, target_entropy: float | None, max_repeats: float | None) -> float:
    """The exponent in [0, 1] whose weights meet the target.

    ``totals`` holds one row per source with its ``tokens``.  Weights are
    token shares to the power of the exponent, normalised: 1 keeps the corpus
    as it is, 0 gives every source the same weight.  Entropy, as a share of
    the greatest possible, falls and repetition eases as the exponent grows,
    so the interval that holds the answer is cut again and again.  A repetition
    limit gives the flattest weights that keep it; an entropy target gives the
    weights nearest to the corpus that reach it, within any repetition limit.
    Each pass sums over all sources for several exponents and returns only the sums.
    """
    total, most, least, sources = totals.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count("*")).first()
    if not total or sources < 2 or most == least:
        return 1.0
    low, high = 0.0, 1.0
    if max_repeats is not None:
        def fits(a: float) -> bool:  # relative to the largest source, which is read once
            return (1 - a) * math.log(most / least) <= math.log(max_repeats)
        if not fits(low):
            bottom, top = 0.0, 1.0
            for _ in range(40):
                middle = (bottom + top) / 2
                bottom, top = (bottom, middle) if fits(middle) else (middle, top)
            low = top
    if target_entropy is None:
        return low
    share = F.col("tokens") / F.lit(float(total))
    for _ in range(4):
        tried = [low + (high - low) * k / CUTS for k in range(CUTS + 1)]
        sums = totals.agg(*[c for i, a in enumerate(tried) for c in (
            F.sum(F.pow(share, F.lit(a))).alias(f"z{i}"), F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"s{i}"))]).first()
        entropy = [(math.log(sums[f"z{i}"]) - a * sums[f"s{i}"] / sums[f"z{i}"]) / math.log(sources)
                   for i, a in enumerate(tried)]
        best = max((i for i, h in enumerate(entropy) if h >= target_entropy), default=0)
        low, high = tried[best], tried[min(best + 1, CUTS)]
        if best == CUTS:
            break
    return low


def document_sizes(docs: DataFrame, key: Column, content: Column, text_col: str, tokenizer_file: str) -> DataFrame:
    """Each document's ``tokens``, its end mark included, beside its ``key`` and ``content``."""
    def measure(batches):
        def emit(batch, ids):
            sizes = pa.array([len(found) // 4 + 1 for found in ids], pa.int64())
            return pa.RecordBatch.from_arrays([batch.column("key"), batch.column("content"), sizes], ["key", "content", "tokens"])
        return encode_column(batches, tokenizer_file, "text", emit)

    rows = docs.select(key.alias("key"), content.alias("content"), F.col(text_col).alias("text"))
    return rows.mapInArrow(measure, f"key {rows.schema['key'].dataType.simpleString()}, content long, tokens long")


def mix_sources(docs: DataFrame, tokenizer_file: str, target_entropy: float | None = None, max_repeats: float | None = 2.0,
                blocks: int = 64, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", carry: list[str] | None = None) -> DataFrame:
    """Repeat and order documents so that each source gets its temperature-scaled share.

    The largest source is read once; every other source is read as often as
    its weight asks, at most ``max_repeats`` times if given, so no document is
    lost.  Each reading is a new permutation of the source, cut into
    ``blocks`` blocks by a hash of id and text.  Blocks are dealt until the
    source's token budget is met, rounded to a block.  A block's place in the
    mixture follows from the budget spent before it, so any stretch of the
    mixture holds all sources by weight.

    Returns a row per copy of a document: ``row``, a struct of the columns
    that ``carry`` names (id and source unless given), ``copy`` (0, 1, ...),
    ``weight`` of the source, ``mix_block`` (0 to ``blocks`` - 1) and
    ``mix_order``; reading by the last two gives the mixture.  A null source
    is a source of its own.  Repeated rows each count.  Null and empty texts
    weigh one token, their end mark.
    """
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    staged = Staging(docs.sparkSession, "mixing")
    key, content = F.struct(F.col(source_col).alias("source")), F.xxhash64(id_col, text_col)
    sizes = staged.table(document_sizes(docs, key, content, text_col, tokenizer_file), "sizes")
    totals = staged.table(sizes.groupBy("key").agg(F.sum("tokens").alias("tokens")), "totals")
    exponent = fit_exponent(totals, target_entropy, max_repeats)
    size = F.col("tokens").cast("double")
    most, scale = totals.agg(F.max(size), F.sum(F.pow(size, F.lit(exponent)))).first()
    rates = totals.select("key", (F.pow(size, F.lit(exponent)) / F.lit(scale)).alias("weight"),
                          F.pow(F.lit(most) / size, F.lit(1 - exponent)).alias("repeats"),
                          F.col("tokens").alias("total"))

    def readings(rows: DataFrame) -> DataFrame:
        times = F.ceil(F.round("repeats", 6)).cast("int")
        return (rows.join(rates, "key").withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1)))
                .withColumn("part", F.pmod(F.xxhash64("content", "copy", F.lit(seed)), F.lit(blocks)).cast("int")))

    parts = readings(sizes).groupBy("key", "copy", "part").agg(
        F.sum("tokens").alias("size"), F.first(F.col("repeats") * F.col("total")).alias("budget"))
    earlier = Window.partitionBy("key").orderBy("copy", "part").rowsBetween(Window.unboundedPreceding, -1)
    spent = parts.withColumn("spent", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    place = F.floor(F.col("spent") / F.col("budget") * blocks).cast("int")
    dealt = staged.table(
        spent.where((F.col("copy") == 0) | (F.col("spent") + F.col("size") / 2 <= F.col("budget")))
        .select("key", "copy", "part", F.least(place, F.lit(blocks - 1)).alias("mix_block")), "dealt")
    rows = docs.select(F.struct(*(carry or [id_col, source_col])).alias("row"), key.alias("key"), content.alias("content"))
    return (readings(rows).join(dealt, ["key", "copy", "part"])
            .select("row", "copy", "weight", "mix_block", F.xxhash64("content", "copy", F.lit(seed + 1)).alias("mix_order")))
