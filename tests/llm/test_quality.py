"""The quality classifier on held-out texts and odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from invented_text import prose

from fleetlens.llm import jobs
from fleetlens.llm.quality import BUCKETS, WordCodes, features, follow_the_leader, learn_quality, score_quality


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = jobs.document_quality(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    good, bad = held[held.quality == 1], held[held.quality == 0]
    assert len(bad) > 50 and good.predicted.mean() > 0.98 and bad.predicted.mean() < 0.05
    assert good.score.rank().count() and (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean() > 0.995


def test_odd_rows_are_scored_once_each(spark, make_docs):
    rng = random.Random(1)
    # Made up: prose against shouting.
    rows = [(i, prose(rng, 30) if i % 2 else prose(rng, 30).upper() + "!!", None, None) for i in range(200)]
    odd = [(200, None, None, None), (201, "", None, None), (202, " \n", None, None), (None, prose(rng, 9), None, None),
           (203, prose(rng, 50_000), None, None), (1, rows[1][1], None, None), (204, "word", None, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(1, None), (None, 1), (999, 0), (1, 1)], "doc_id long, quality int")
    docs = make_docs(rows + odd)
    found = score_quality(docs, learn_quality(docs, labels)).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, *_ in rows + odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].predicted == i % 2 for i in range(200)) and by_id[203].predicted == 1
    assert by_id[200].score == by_id[201].score == by_id[202].score
    assert {r.score for r in score_quality(docs, learn_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(make_docs([]), learn_quality(make_docs([]), labels)).count() == 0


def test_updates_equal_the_plain_rule():
    """The same updates one weight at a time, over dictionaries."""
    rng = random.Random(2)
    codes = WordCodes()
    rows = [features(prose(rng, 12, "abc"), codes) for _ in range(20)]
    labels = np.array([rng.randint(0, 1) for _ in rows], float)
    z, n = Counter(), Counter()

    def weight(i):
        return 0.0 if abs(z[i]) <= 0.1 else -(z[i] - np.sign(z[i]) * 0.1) / (1 + n[i] ** 0.5 + 1.0)

    draw = np.random.default_rng(0)
    for _ in range(3):
        for k in draw.permutation(len(rows)):
            x = {**dict(zip(rows[k][0].tolist(), rows[k][1].tolist())), BUCKETS: 1.0}
            own = {i: weight(i) for i in x}
            error = 1 / (1 + np.exp(-sum(own[i] * v for i, v in x.items()))) - labels[k]
            for i, v in x.items():
                g = error * v
                z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) * own[i]
                n[i] += g * g
    found = follow_the_leader(rows, labels, epochs=3)
    assert np.allclose(found[list(z)], [weight(i) for i in z]) and np.count_nonzero(found) <= len(z)
