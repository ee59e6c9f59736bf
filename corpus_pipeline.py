"""Prepares a document table for training: language check, deduplication, mixing and packing.

Each stage takes and returns a table of documents with the columns it was
given; the last returns the packed sequences.  ``run`` writes every stage's
result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import jobs
from fleetlens.llm.copies import exact_copies
from fleetlens.llm.language import known_languages, learn_languages
from fleetlens.llm.minhash import near_documents
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.staging import Staging


def one_of_each(spark: SparkSession, docs: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Of each group of rows, the one with the smallest id; a null id comes last.

    ``group`` gets ``row`` and ``text`` and returns ``row`` and ``found``, the
    group's name.  ``row`` is unique and stored, because ids can be null, delivered
    twice or shared by different texts.
    """
    staged = Staging(spark, "one-of-each")
    rows = staged.table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = group(rows.select("row", F.col("doc.text").alias("text")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = (groups.join(rows.select("row", F.col("doc.doc_id").alias("doc_id")), "row")
             .groupBy("found").agg(F.min(order).alias("first")).select("first.row"))
    # What stays grows with the corpus, so this is planned as a shuffle at every size.
    return rows.join(first.hint("shuffle_merge"), "row", "left_semi").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are no text in a language: null, empty, without letters, or letters in no likely order."""
    return known_languages(docs, learn_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts."""
    return one_of_each(spark, docs, lambda rows: exact_copies(rows, "row").select("row", F.col("keep_id").alias("found")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(spark, docs, lambda rows: near_documents(rows, id_col="row").select("row", F.col("component_id").alias("found")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources so that each source gets its target weight."""
    return mix_sources(docs, jobs.tokenizer("word_bpe_49k.json"), carry=docs.columns).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences, each stretch of which holds the sources by weight."""
    return pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"), jobs.END_ID)


STAGES = [
    ("language", known_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    staged = Staging(spark, "corpus-pipeline")
    docs = jobs.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = staged.table(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
