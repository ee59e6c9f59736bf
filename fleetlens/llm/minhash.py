"""Near-duplicate documents by MinHash signatures over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.staging import Staging
from fleetlens.llm.tokenizing import by_bytes

WORDS = 5
#: Bands of a signature and minima in each: texts of similarity 0.75 share a band with probability 0.999995.
BANDS, ROWS = 32, 4
#: Shingles that a task compares at once, with as many of another block.
BLOCK_SHINGLES = 100_000


class WordHashes(dict):
    """Remembers the 64-bit hash of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        found = xxhash.xxh64_intdigest(word)
        if len(word) <= 40:  # longer ones are rarely met again
            self[word] = found
        return found


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words, or of the whole sequence if it is shorter.

    Words are what ASCII white space parts; A-Z count as a-z.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    coded = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(WORDS, len(words))
    mixed = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ coded[k:len(words) - length + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def band_keys(found: np.ndarray, seed: int = 7) -> np.ndarray:
    """One 64-bit key per band, of the minima that universal hash functions take over the shingles."""
    draw = np.random.default_rng(seed)
    factors, shifts = draw.integers(0, np.iinfo(np.uint64).max, (2, BANDS * ROWS), np.uint64)
    narrow = found >> np.uint64(32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for i in range(0, len(narrow), 2048):
        least = np.minimum(least, (factors[:, None] * narrow[i:i + 2048] + shifts[:, None]).min(1))
    minima = least.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = (keys ^ minima[:, k]) * np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """Per text its number of shingles, a digest of their set and its band keys; texts without words have none."""
    def make(batches):
        hashes = WordHashes()
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                sets = [shingles(t.as_py(), hashes) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                     pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "content", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(make, f"id {kind}, n_shingles long, content binary, bands array<long>")


def similar_links(sets: list[np.ndarray], left: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches ``percent``, comparing those of ``left`` with all.

    A set's shared shingles with all others are counted in one pass.  Jaccard
    distance is a metric, so where every set near enough to matter for the
    partners of a set already belongs to its component, the partners need no
    pass of their own.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, local = np.unique(np.concatenate(sets), return_inverse=True)
    part = np.arange(len(sets))
    done = np.zeros(len(sets), bool)
    mark = np.zeros(len(values), np.int64)
    links = []
    for i in np.argsort(~left, kind="stable"):
        if not left[i]:
            break
        if done[i]:
            continue
        own = local[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[local], starts)
        mark[own] = 0
        union = sizes + sizes[i] - shared
        near = 100 * shared >= percent * union
        for j in np.flatnonzero(near & (part != part[i])):
            if part[j] != part[i]:
                links.append((int(i), int(j)))
                part[part == part[j]] = part[i]
        distance = 1 - shared / union
        apart = distance[part != part[i]].min(initial=2.0)
        # Partners of what lies within this reach of i are all in its component by now.
        done |= (distance < apart - (1 - percent / 100) - 1e-9) & (part == part[i])
        if (part == part[0]).all():
            break
    return links


def near_documents(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``percent`` percent alike.

    Texts with equal sets are handled once.  Texts that share the key of a
    band are candidates; all candidates that hang together form a clump, and
    within each clump the full sets are compared exactly, block by block, so
    that no candidate pair is skipped, however large a bucket is.  The links
    found are joined into components by large-star and small-star steps.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable) and ``kept``.  Null texts and texts without
    words have no shingles and link with nothing, nor do rows with a null id.
    Rows that repeat an id share its component.
    """
    staged = Staging(docs.sparkSession, "near-documents")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = staged.table(sketch(rows), "sketches")
    linked = sketches.where(F.col("id").isNotNull() & F.col("content").isNotNull())
    classes = staged.table(linked.groupBy("content").agg(F.min("id").alias("rep"), F.first("n_shingles").alias("size"),
                                                         F.first("bands").alias("bands")), "classes")
    members = classes.select("rep", F.explode("bands").alias("key"))
    heads = staged.table(members.groupBy("key").agg(F.min("rep").alias("head"), F.count("*").alias("n"))
                         .where(F.col("n") > 1).select("key", "head"), "heads")
    hints = members.join(heads, "key").select(F.col("rep").alias("a"), F.col("head").alias("b"))
    clumps = connected_components(hints, staged, "clumps").select(F.col("node").alias("rep"), F.col("component").alias("clump"))
    sized = staged.table(clumps.join(classes.select("rep", "size"), "rep"), "sized")
    parts = staged.table(sized.groupBy("clump").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts")), "parts")
    # A text goes to every pair of blocks that holds its own, so each pair of texts meets in one task.
    own = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    dealt = staged.table(
        sized.join(parts, "clump").withColumn("own", own)
        .select(F.col("rep").alias("id"), "clump", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("id", "clump", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")), "dealt")

    def confirm(table: pa.Table) -> pa.Table:
        hashes, ids, blocks, sets = WordHashes(), [], [], []
        for row in table.select(["id", "own", "low", "text"]).to_batches(max_chunksize=64):
            for i, block, low, text in zip(*(c for c in row.columns)):
                found = shingles(text.as_py(), hashes)
                if len(found):
                    ids.append(i.as_py())
                    blocks.append(block.as_py() == low.as_py())
                    sets.append(found)
        links = similar_links(sets, np.array(blocks), percent) if len(sets) > 1 else []
        kind = table.schema.field("id").type
        return pa.table({"a": pa.array([ids[i] for i, _ in links], kind), "b": pa.array([ids[j] for _, j in links], kind)})

    kind = docs.schema[id_col].dataType.simpleString()
    # The candidates grow with the corpus, so this is planned as a shuffle at every size.
    links = staged.table(rows.join(dealt.hint("shuffle_merge"), "id").groupBy("clump", "low", "high")
                         .applyInArrow(confirm, f"a {kind}, b {kind}"), "links")
    found = connected_components(links, staged, "components").select(F.col("node").alias("rep"), "component")
    labels = staged.table(classes.join(found, "rep", "left").select("content", F.coalesce("component", "rep").alias("component_id")), "labels")
    return (sketches.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("content")).alias("content"))
            .join(labels, "content", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
