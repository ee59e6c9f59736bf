"""Exact duplicates of whole texts, found with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import Staging

#: A digest with a larger share of the rows than one in so many is salted, so at most this many are.
HOT_SHARE = 10_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents with equal normalised texts; the smallest id of a group stays.

    Returns one row per input row: the id, ``digest``, ``keep_id``,
    ``group_size`` and ``kept``.  Every step groups by the digest and the full
    text, so different texts with one digest stay apart.  Texts meet within
    each task first.  Digests that hold more than one row in ``HOT_SHARE`` then
    meet in salted parts, and the parts' winners in a last step, so no task
    gathers a large group; all others need a single merge.

    Null and empty texts form one group.  Rows that repeat an id count each
    and are kept or dropped together; null ids lose against any other id.
    """
    staged = Staging(docs.sparkSession, "exact-copies")
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    texts = texts.withColumn("digest", digest(F.col("body")))
    members = staged.table(texts.select("id", "digest", F.xxhash64("body", F.length("body")).alias("check")), "members")
    hot = F.broadcast(members.groupBy("digest").agg(F.count("*").alias("n"))
                      .where(F.col("n") > max(100, members.count() // HOT_SHARE)).select("digest"))
    once = [F.min("id").alias("keep_id"), F.count("*").alias("group_size")]
    cold = texts.join(hot, "digest", "left_anti").groupBy("digest", "body").agg(*once)
    salted = (texts.join(hot, "digest", "left_semi").withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
              .groupBy("digest", "salt", "body").agg(*once))
    winners = (salted.groupBy("digest", "body")
               .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    groups = staged.table(
        cold.union(winners).select("digest", F.xxhash64("body", F.length("body")).alias("check"), "keep_id", "group_size"), "groups")
    return (members.join(groups, ["digest", "check"])
            .select(F.col("id").alias(id_col), "digest", "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")))
