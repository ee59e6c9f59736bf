"""Stages of the corpus pipeline over tables whose ids do not tell rows apart."""

from __future__ import annotations

import random

import pytest
from invented_text import prose

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_group_stays_whatever_its_id(spark, make_docs, stage):
    rng = random.Random(4)
    twice, unnamed, shared, own = (prose(rng, 30) for _ in range(4))
    docs = make_docs([(i, t, "en", "a") for i, t in [
        (1, twice), (1, twice), (None, unnamed), (None, unnamed), (2, shared), (3, shared), (3, own), (None, own)]])
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, twice), (0, unnamed), (2, shared), (3, own)])


def test_language_stage_drops_only_what_is_no_language(spark, make_docs):
    rng = random.Random(6)
    words = ["the", "river", "was", "high", "and", "nobody", "crossed", "before", "morning", "came"]
    texts = {i: " ".join(rng.choices(words, k=2000)) for i in range(30)}
    odd = {30: "", 31: "12 !", 32: "short", 33: "すべての人間は生まれながらにして自由である" * 4}
    noise = {34: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400))}  # made up, like encoded data

    def kept(lang):
        docs = make_docs([(i, t, lang, "a") for i, t in texts.items()] + [(i, t, None, "a") for i, t in (odd | noise).items()])
        return {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept(None) == {*texts, 32, 33, 34}
    assert kept("en") == {*texts, 32, 33}


def test_every_stage_takes_what_the_last_one_left(spark, make_docs, tmp_path):
    rng = random.Random(9)
    texts = [prose(rng, rng.randint(5, 60)) for _ in range(60)]
    near = texts[0].replace("a", "b", 1)
    rows = [(i, t, "en", "big" if i < 50 else "small") for i, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "small"), (101, " 12 ", None, None), (102, None, None, None), (None, texts[4] + "\t", None, None),
             (103, f"{texts[5]} more", "en", "small"), (104, near, "en", "big")]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    whole = packed.groupby("doc_id").length.sum()
    assert set(range(60)) - {0, 3, 4, 5} <= set(whole.index) <= {*range(60), 103, 104}
    counts = packed.doc_id.value_counts()
    assert counts[[i for i in range(50) if i in counts.index]].max() == 1 and counts[[50, 51, 52, 53, 54, 55]].max() == 2


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_an_empty_table_passes_every_stage(spark, make_docs, stage):
    assert stage(spark, make_docs([]), "").count() == 0
