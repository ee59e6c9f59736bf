"""Language identification by mixtures of character n-gram models."""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters hashed together, and the number of hash buckets for each model.
GRAM = 3
BUCKETS = 1 << 15
UNKNOWN = "und"
#: A text is no language if its n-grams fit worse than evenly spread ones by so many nats each.  Prose, also in
#: languages near the learned ones, stays above; random letters and encoded data mostly lie below.
WORSE_THAN_CHANCE = 3.0
#: Fewer n-grams than this tell nothing about the fit.
ENOUGH_GRAMS = 50
#: Letters rarer than one in so many are no part of a language's alphabet.
RARE = 10_000


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of letter n-grams occurs in the lower-cased text; other characters count as one gap."""
    codes = np.frombuffer(re.sub(r"[\W\d_]+", " ", f" {text.lower()} ").encode("utf-32-le"), "<u4").astype(np.uint32)
    mixed = codes[:len(codes) - GRAM + 1].copy()
    for k in range(1, GRAM):
        mixed = mixed * np.uint32(0x01000193) ^ codes[k:len(codes) - GRAM + 1 + k]
    mixed = mixed * np.uint32(0x9E3779B1)
    return np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """The probability of each n-gram bucket in each language, and the letters that the languages use."""

    languages: list[str]
    grams: np.ndarray
    letters: frozenset[str] = frozenset()

    def proportions(self, text: str, steps: int = 12) -> np.ndarray:
        """Each language's share of the text, 0 outside the set that its penalised likelihood selects.

        Languages join one by one, best first.  After each, expectation
        maximisation fits the shares, and the larger set is kept only if its
        log-likelihood rises by more than half the logarithm of the number of
        n-grams.
        """
        counts = gram_counts(text)
        seen = np.flatnonzero(counts)
        weights, likely = counts[seen].astype(float), self.grams[seen]
        total = weights.sum()
        alone = weights @ np.log(likely)
        chosen, best, shares = [int(np.argmax(alone))], alone.max(), np.ones(1)
        while len(chosen) < len(self.languages):
            fit = likely[:, chosen] @ shares
            # A language's gain at the margin: how much better than the fit it explains the n-grams.
            gain = weights @ (likely / fit[:, None])
            gain[chosen] = -np.inf
            more = [*chosen, int(np.argmax(gain))]
            if gain.max() <= total:
                break
            part = likely[:, more]
            mix = np.append(shares * 0.9, 0.1)
            for _ in range(steps):
                mix = mix * (weights / (part @ mix) @ part) / total
            score = weights @ np.log(part @ mix)
            if score - best <= 0.5 * np.log(total):
                break
            chosen, best, shares = more, score, mix
        out = np.zeros(len(self.languages))
        out[chosen] = shares
        return out

    def predict(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """The main language, its share, and the shares of all languages found."""
        if not has_letter(text) or not self.languages:
            return UNKNOWN, 0.0, {}
        found = self.proportions(text)
        top = int(np.argmax(found))
        return self.languages[top], float(min(1.0, found[top])), {
            self.languages[i]: float(found[i]) for i in np.flatnonzero(found)}

    def recognises(self, text: str | None) -> bool:
        """Whether the text can be prose: it has letters, and no learned language or mixture is far too unlikely.

        Without learned languages, or where most letters are foreign to them, the letters alone decide.
        """
        if not has_letter(text):
            return False
        counts = gram_counts(text)
        seen = np.flatnonzero(counts)
        weights, likely = counts[seen], self.grams[seen]
        total = weights.sum()
        if not self.languages or total < ENOUGH_GRAMS:
            return True
        least = -total * (np.log(BUCKETS) + WORSE_THAN_CHANCE)
        if (weights @ np.log(likely)).max() >= least:  # a mixture fits no worse than its best language
            return True
        letters = [c for c in text.lower() if c.isalpha()]
        if 2 * sum(c in self.letters for c in letters) < len(letters):
            return True
        return bool(weights @ np.log(likely @ self.proportions(text)) >= least)


def learn_languages(labelled: DataFrame, per_language: int = 400, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Fit n-gram models to at most ``per_language`` labelled texts of each language.

    The texts are those with the smallest hashes of their ids.  They are
    chosen by id alone, counted whole on the executors, and only one table of
    counts per language and task reaches Spark's driver.  Rows whose text or
    language is null are not learned from.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (known.select("id", "lang").withColumn("place", F.row_number().over(first))
              .where(F.col("place") <= per_language).select("id", "lang"))

    def count(frames):
        sums: dict[str, np.ndarray] = {}
        letters: dict[str, Counter] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                sums[lang] = sums.get(lang, 0) + gram_counts(text)
                letters.setdefault(lang, Counter()).update(text.lower())
        yield pd.DataFrame({"lang": list(sums), "counts": [c.astype(np.int64).tobytes() for c in sums.values()],
                            "letters": [json.dumps(letters[k]) for k in sums]})

    # At most per_language rows of each language, so always small enough to broadcast.
    texts = known.join(F.broadcast(chosen), ["id", "lang"], "left_semi").repartition(8)
    totals: dict[str, np.ndarray] = {}
    used: dict[str, Counter] = {}
    for row in texts.mapInPandas(count, "lang string, counts binary, letters string").toLocalIterator():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
        used.setdefault(row["lang"], Counter()).update(json.loads(row["letters"]))
    languages = sorted(totals)
    grams = np.array([totals[k] + 0.1 for k in languages]).reshape(len(languages), BUCKETS)
    alphabet = frozenset(c for found in used.values() for c, n in found.items() if n * RARE >= found.total())
    return LanguageModel(languages, np.ascontiguousarray((grams / grams.sum(1, keepdims=True)).T), alphabet)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id, ``lang_pred``, ``score`` (the main
    language's share, 0 to 1) and ``shares`` of all languages found.  A text
    that is null, empty or without letters is ``und`` with score 0.
    """
    shares = pa.map_(pa.string(), pa.float64())

    def predict(batches):
        for batch in batches:
            names, scores, parts = zip(*(model.predict(t.as_py()) for t in batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([list(p.items()) for p in parts], shares)], ["id", "lang_pred", "score", "shares"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, f"id {kind}, lang_pred string, score double, shares map<string, double>")
            .withColumnRenamed("id", id_col))


def known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose texts ``model`` takes for prose (see ``LanguageModel.recognises``)."""
    def keep(batches):
        for batch in batches:
            found = [model.recognises(t.as_py()) for t in batch.column(batch.schema.get_field_index(text_col))]
            yield batch.filter(pa.array(found, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
