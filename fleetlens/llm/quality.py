"""Text quality by logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tokenizing import by_bytes

#: Words, and runs of marks between them.
WORD = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 18
#: Words in an n-gram at most, and forms of words (case, marks, repetition) in one of these.
WORDS, FORMS = 2, 3


class WordCodes(dict):
    """Remembers a 64-bit hash of each word, of which the last three bits tell its form."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        if word.islower():
            form = 0
        elif word.isupper():
            form = 1 if len(word) > 1 else 2
        elif word.istitle():
            form = 2
        else:
            form = 3 if word.isalpha() else 4 if word.isalnum() else 5
        found = xxhash.xxh64_intdigest(word) & ~7 | form
        if len(word) <= 40:
            self[word] = found
        return found


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    found = (a ^ b) * np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(29))


def features(text: str | None, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams, and their weights: damped counts.

    N-grams of words and n-grams of forms are each scaled to length one, so
    that the many rare words of a long text don't drown its forms.
    """
    words = WORD.findall(text or "")
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    coded = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    forms = coded & np.uint64(7)
    forms[1:][coded[1:] == coded[:-1]] = 6
    found = []
    for kind, (items, most) in enumerate(((coded, WORDS), (forms, FORMS))):
        grams, mixed = np.full(len(items), kind + 1, np.uint64), []
        for k in range(min(most, len(items))):
            grams = mix(grams[:len(items) - k], items[k:])
            mixed.append(grams)
        # Each kind has half of the buckets.
        buckets, counts = np.unique(np.concatenate(mixed) >> np.uint64(47), return_counts=True)
        damped = np.log1p(counts)
        found.append((buckets.astype(np.int64) + kind * BUCKETS // 2, damped / np.linalg.norm(damped)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


@dataclass(frozen=True)
class QualityModel:
    """One weight per bucket, and a last one that every text has."""

    weights: np.ndarray

    def score(self, text: str | None, codes: WordCodes) -> float:
        """How likely the text is good, from 0 to 1; a text without words gets the last weight alone."""
        buckets, values = features(text, codes)
        return probability(self.weights[buckets] @ values + self.weights[-1])


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 5, rate: float = 1.0,
                      l1: float = 0.1, l2: float = 1.0, seed: int = 0) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates on every row, in a new order each epoch.

    Each update moves only the weights of the row's buckets, less the more they have moved before.
    Weights that the rows do not clearly ask for stay 0.
    """
    pull, moved = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(moved[at])) / rate + l2)

    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in draw.permutation(len(rows)):
            at, values = np.append(rows[k][0], BUCKETS), np.append(rows[k][1], 1.0)
            own = weights(at)
            slope = (probability(own @ values) - labels[k]) * values
            after = moved[at] + slope * slope
            pull[at] += slope - (np.sqrt(after) - np.sqrt(moved[at])) / rate * own
            moved[at] = after
    return weights(slice(None))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> QualityModel:
    """Fit a model to at most ``sample`` labelled texts, those with the smallest hashes of their ids.

    ``labels`` holds ids and labels 1 (good) or 0; null ones are not learned from.  The texts
    are hashed where they lie, one task learns from the hashed rows, and only weights that
    are not 0 reach Spark's driver.  Without labels every text scores 0.5.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    # At most ``sample`` rows, so always small enough to broadcast.
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def hashed(batches):
        codes = WordCodes()
        for batch in batches:
            found = [features(t.as_py(), codes) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32())),
                 pa.array([f[1].astype(np.float32) for f in found], pa.list_(pa.float32()))], ["id", "label", "buckets", "values"])

    def learn(batches):
        rows, marks = [], []
        for batch in batches:
            rows += zip((b.values.to_numpy() for b in batch.column("buckets")), (v.values.to_numpy() for v in batch.column("values")))
            marks += batch.column("label").to_pylist()
        found = follow_the_leader(rows, np.array(marks))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = known.mapInArrow(hashed, f"id {kind}, label double, buckets array<int>, values array<float>")
    # An id that many rows share must not make the sample larger.
    rows = rows.orderBy(F.xxhash64("id", "buckets"), "label").limit(sample).coalesce(1)
    found = rows.drop("id").mapInArrow(learn, "bucket long, weight double").toPandas()
    weights = np.zeros(BUCKETS + 1)
    weights[found["bucket"].to_numpy(np.int64)] = found["weight"].to_numpy()
    return QualityModel(weights)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score every whole text: the id, ``score`` and ``predicted`` (1 from ``threshold`` on, else 0).

    One row per input row, repeated and null ids included.  Null, empty and
    blank texts score what a text without words does.
    """
    def score(batches):
        codes = WordCodes()
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                found = [model.score(t.as_py(), codes) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.float64())], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
