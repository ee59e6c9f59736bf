"""Corpus jobs over a folder of stored tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.alignment import align_texts, score_alignment
from fleetlens.llm.copies import exact_copies
from fleetlens.llm.language import identify_languages, learn_languages
from fleetlens.llm.lines import drop_repeated_passages
from fleetlens.llm.minhash import near_documents
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.pages import extract_pages
from fleetlens.llm.quality import learn_quality, score_quality
from fleetlens.llm.sharding import shard_rows
from fleetlens.llm.tokens import count_tokens
from fleetlens.llm.vectors import near_vectors
from fleetlens.llm.whitening import whiten

SHARDS = 16
#: The id that ends each packed document.
END_ID = 2


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spread the corpus over 16 shards that can grow without moving most documents."""
    return shard_rows(documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Order the corpus as a mixture that reads small sources up to twice."""
    return mix_sources(documents(spark, folder), tokenizer("word_bpe_49k.json")).select("row.*", "copy", "weight", "mix_block", "mix_order")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 75 % alike."""
    return near_documents(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that earlier documents already hold."""
    return drop_repeated_passages(documents(spark, folder))


def held_out() -> Column:
    """A quarter of the documents, by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with models learned from the labelled part."""
    docs = documents(spark, folder)
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of one label whose cosine is at least 0.93."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Name, for every document, the copy of its text that stays."""
    return exact_copies(documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 4,096 tokens."""
    return pack_documents(documents(spark, folder), tokenizer("word_bpe_49k.json"), END_ID)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens and flag those over 512."""
    return count_tokens(documents(spark, folder), tokenizer("byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece vocabulary in every document, to carry token-wise data across."""
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    spelled = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_texts(documents(spark, folder), *files).select("*", spelled).drop("groups")
    return score_alignment(aligned, *files).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model learned from labels of the other three quarters."""
    docs = documents(spark, folder)
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project every embedding on the four main components, each scaled to variance one."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn("deviation", F.col("deviation").try_cast("long"))
