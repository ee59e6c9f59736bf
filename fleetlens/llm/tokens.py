"""Token counts of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tokenizing import encode_column


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count each text's UTF-8 bytes and tokens, and tell which texts exceed ``limit`` tokens.

    The texts are encoded in Arrow batches that hold about equal numbers of
    bytes, and only lengths return to Spark.  ``tokenizer_file`` must exist at
    that path on every executor.  Null and empty texts have no tokens.
    Returns one row per input row, repeated and null ids included.
    """
    def lengths(batches):
        def emit(batch, ids):
            counts = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(counts)],
                                              ["id", "n_bytes", "n_tokens"])
        return encode_column(batches, tokenizer_file, "text", emit)

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return (texts.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
