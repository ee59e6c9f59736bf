"""Operators on texts against brute-force results, over small tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from invented_text import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.copies import exact_copies
from fleetlens.llm.language import UNKNOWN, identify_languages, known_languages, learn_languages
from fleetlens.llm.lines import drop_repeated_passages
from fleetlens.llm.minhash import near_documents, similar_links
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.packing import nonnegative_least_squares, pack_documents, plan_sequences, spreading_step
from fleetlens.llm.sharding import jump_hash, shard_rows
from fleetlens.llm.tokenizing import TextEncoder
from fleetlens.llm.tokens import count_tokens


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_jump_hash_moves_keys_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20_000)
    for shards in (1, 2, 16, 100):
        old, new = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        moved = old != new
        assert set(new[moved]) <= {shards}
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.02
        assert np.bincount(old, minlength=shards).min() > 0.7 * len(keys) / shards


def test_shards_have_gapless_slots(corpus):
    rows, docs = corpus
    found = shard_rows(docs, 4).collect()
    assert len(found) == len(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = {i: t or "" for i, t, *_ in rows}
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in found if r.doc_id is not None)


@pytest.mark.parametrize("digest", [None, lambda body: F.lit(b"all alike")])
def test_exact_copies_compare_whole_texts(corpus, digest):
    rows, docs = corpus
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = Counter((i, min((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids)
    found = exact_copies(docs, **({"digest": digest} if digest else {})).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def word_sets(rows):
    for i, t, *_ in rows:
        words = (t or "").encode().lower().split()
        yield i, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_documents_equal_all_pairs(corpus):
    rows, docs = corpus
    sets = [(i, s) for i, s in word_sets(rows) if i is not None]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (a, x) in enumerate(sets):
        for b, y in sets[:n]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    found = near_documents(docs).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == root(r.doc_id) for r in found if r.doc_id is not None)
    assert Counter(r.n_shingles for r in found) == Counter(len(s) for _, s in word_sets(rows))


def test_similar_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    for _ in range(30):
        core = rng.integers(0, 400, 60)
        sets = [np.unique(np.where(rng.random(60) < rng.choice([0.02, 0.1, 0.2]), rng.integers(0, 400, 60), core)).astype(np.uint64)
                for _ in range(40)]

        def parts(pairs):
            label = list(range(len(sets)))
            for a, b in pairs:
                label = [label[a] if x == label[b] else x for x in label]
            return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

        near = [(i, j) for i in range(40) for j in range(i)
                if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
        assert parts(similar_links(sets, np.ones(40, bool), 75)) == parts(near)


def test_mixture_keeps_every_document_and_limits_repeats(make_docs):
    rows = [(i, "some words in a text", "en", "big" if i < 900 else "small" if i < 990 else None) for i in range(1000)]
    found = mix_sources(make_docs(rows), WORD_FILE, max_repeats=3.0).select("row.*", "copy", "mix_block").collect()
    times = Counter(r.doc_id for r in found)
    assert set(times) == set(range(1000)) and max(times.values()) <= 3
    tokens = Counter(r.source for r in found)
    assert tokens["big"] == 900 and tokens[None] == 30 and 90 < tokens["small"] < 270
    early = Counter(r.source for r in found if r.mix_block < 32)
    assert abs(early["big"] / tokens["big"] - 0.5) < 0.1


def test_mixture_meets_an_entropy(make_docs):
    rows = [(i, "word", "en", "abcd"[min(3, int(math.log2(1000 / (i + 1))))]) for i in range(1000)]
    found = mix_sources(make_docs(rows), WORD_FILE, target_entropy=0.95, max_repeats=None).select("row.source", "weight").distinct().collect()
    weights = [r.weight for r in found]
    assert abs(sum(weights) - 1) < 1e-9
    assert abs(-sum(w * math.log(w) for w in weights) / math.log(4) - 0.95) < 0.01


def test_sources_weigh_by_their_tokens(make_docs):
    """Made up: one source has texts without spaces, one is empty but for end marks."""
    rows = [(i, "日本語の文章" * 20 if i % 2 else "one two three", None, "ab"[i % 2]) for i in range(100)] + [(100 + i, None, None, "c") for i in range(50)]
    library = Tokenizer.from_file(WORD_FILE)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(library.encode(text or "", add_special_tokens=False).ids) + 1
    found = mix_sources(make_docs(rows), WORD_FILE, max_repeats=1.0).select("row.source", "weight").distinct().collect()
    assert {r.source: round(r.weight, 9) for r in found} == {k: round(n / sizes.total(), 9) for k, n in sizes.items()}


def test_repeated_passages_go_and_unique_text_stays(make_docs):
    long_line = " ".join(f"w{i}" for i in range(60))
    run = "\n".join(f"line {i} of a shared run" for i in range(30))
    rows = [(1, f"first\n{long_line}\nend one", "en", "a"), (2, f"second\n{long_line}\nend two", "en", "a"),
            (3, f"third\n{run}\nend three", "en", "a"), (4, f"fourth\n{run}\nend four", "en", "a"),
            (5, "All rights reserved.", "en", "a"), (6, "All rights reserved.", "en", "a"), (7, None, "en", "a"), (8, "", "en", "a")]
    found = {r.doc_id: r for r in drop_repeated_passages(make_docs(rows)).collect()}
    for i in (1, 3, 5, 6, 7, 8):
        assert found[i].text == rows[i - 1][1] and found[i].n_removed == 0
    assert found[2].text == "second\nend two"
    assert found[4].text.startswith("fourth") and found[4].text.endswith("end four")
    assert len(found[4].text.split("\n")) < 12


def test_short_shared_runs_of_lines_go_whole(make_docs):
    rng = random.Random(9)
    rows, expected = [], {}
    for n in range(40):  # runs of 50 words or more, whose last line can be short, between lines of their own
        run = [prose(rng, 20) for _ in range(2 + n % 4)] + ["", prose(rng, 10 + n % 9)]
        for i in (2 * n, 2 * n + 1):
            own = [prose(rng, 8), prose(rng, 12)]
            rows.append((i, "\n".join([own[0], *run, own[1]]), "en", "a"))
            expected[i] = (rows[-1][1], 0) if i % 2 == 0 else ("\n".join(own), 1)
    rows.append((1, "another text of document 1", "en", "a"))
    found = [(r.doc_id, r.text, r.n_removed) for r in drop_repeated_passages(make_docs(rows)).collect()]
    assert sorted(found) == sorted([(i, *e) for i, e in expected.items()] + [(1, rows[-1][1], 0)])


def test_a_passage_stays_whole_in_some_document(make_docs):
    """Lines B C, A B C and A B: the second document loses B C to the first, so the third keeps A B."""
    rng = random.Random(11)
    a, b, c = (prose(rng, 30) for _ in range(3))
    docs = make_docs([(1, f"{b}\n{c}", None, None), (2, f"{a}\n{b}\n{c}", None, None), (3, f"{a}\n{b}", None, None),
                      (4, f"{b}\n{c}", None, None), (None, f"{b}\n{c}", None, None), (5, f"{prose(rng, 60_000)}\n{b}\n{c}", None, None)])
    found = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert (found[1], found[2], found[3], found[4], found[None]) == (f"{b}\n{c}", a, f"{a}\n{b}", "", f"{b}\n{c}")
    assert b not in found[5] and len(found[5]) > 200_000


def test_languages_are_told_apart(make_docs):
    rng = __import__("random").Random(2)
    kinds = {"aa": "abcdefgh", "bb": "mnopqrst"}
    rows = [(i, prose(rng, 40, kinds[k]), k, "s") for i, k in enumerate(["aa", "bb"] * 40)]
    model = learn_languages(make_docs(rows))
    test = make_docs([(0, prose(rng, 30, kinds["aa"]), None, None), (1, prose(rng, 30, kinds["bb"]), None, None),
                      (2, prose(rng, 40, kinds["aa"]) + " " + prose(rng, 40, kinds["bb"]), None, None),
                      (3, None, None, None), (4, "12 34 !? 5² = 25, ½ ①", None, None)])
    found = {r.doc_id: r for r in identify_languages(test, model).collect()}
    assert (found[0].lang_pred, found[1].lang_pred) == ("aa", "bb")
    assert set(found[2].shares) == {"aa", "bb"} and abs(found[2].score - 0.5) < 0.1
    assert found[3].lang_pred == found[4].lang_pred == UNKNOWN
    kept = known_languages(test, model)
    assert kept.columns == test.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


WORD_FILE = vocabulary("word_bpe_49k.json")
ODD = ["", " ", "\n", "a", "\na", "a\n", " a ", "a  b", "a   b\t\tc", "a \nb", "a\n\nb", "a\n b", "a\x1cb \x1c c", "<|endoftext|>",
       "a <|endoftext|> b<|endoftext|>.", "e ́x", "Don't!!! we'll.", "ΑΣ. ΣΑ", "a!̸ b", "日本 語。", "x" * 5000, "12345 1.5%",
       "x  y", "x　　 y"]


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_the_library(name, plain):
    own, library = TextEncoder(vocabulary(name), plain), Tokenizer.from_file(vocabulary(name))
    library.encode_special_tokens = plain
    rng = random.Random(8)
    pieces = [t for t in ODD if len(t) < 30]
    long = [prose(rng, 30_000), "," .join(prose(rng, 40_000).split()), "語、" * 150_000, " " * 250_000 + "x"]  # made up
    for text in [*ODD, *("".join(rng.choices(pieces, k=4)) for _ in range(3000)), *long]:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:99])


def test_token_counts(corpus):
    rows, docs = corpus
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    found = count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)


def test_packed_sequences_hold_every_token_once(corpus):
    rows, docs = corpus
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    found = pack_documents(docs, vocabulary("word_bpe_49k.json"), 2, window=256, unit=4).collect()
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t, *_ in rows}
    assert sum(r.length for r in found) == sum(len(ids[i]) for i, *_ in rows)
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in found)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256


def test_short_texts_fill_sequences_of_mixed_sources(make_docs):
    docs = make_docs([(i, "a b" if i < 900 else None, None, None) for i in range(1000)])
    found = pack_documents(docs, WORD_FILE, 2, window=256, unit=16).toPandas()
    assert found.length.sum() == 2800 and found.sequence_id.nunique() <= 12
    early = found[found.sequence_id < found.sequence_id.max() / 2]
    assert 0.3 < (early.doc_id < 450).sum() / (found.doc_id < 450).sum() < 0.7


def test_sequence_numbers_are_spread_and_used_once():
    for count in (1, 2, 3, 10, 97, 1000, 12_345):
        step = spreading_step(count)
        assert {i * step % count for i in range(count)} == set(range(count))


def test_plans_use_up_the_histogram():
    counts = np.random.default_rng(4).integers(0, 3000, 65)
    counts[0] = 0
    used = np.zeros_like(counts)
    plan = plan_sequences(counts)
    for way, times in plan:
        assert sum(n * m for n, m in way.items()) <= 64
        for n, m in way.items():
            used[n] += m * times
    assert (used[1:] == counts[1:]).all()
    assert sum(t for _, t in plan) <= 1.02 * (counts * np.arange(65)).sum() / 64 + 1
    x = nonnegative_least_squares(np.array([[1.0, 1.0], [0.0, 1.0]]), np.array([1.0, -1.0]))
    assert np.allclose(x, [1.0, 0.0])


def test_empty_tables_give_empty_results(make_docs):
    none = make_docs([])
    path = vocabulary("byte_bpe_50k.json")
    for result in (shard_rows(none, 4), exact_copies(none), near_documents(none), mix_sources(none, WORD_FILE), drop_repeated_passages(none),
                   identify_languages(none, learn_languages(none)), count_tokens(none, path), pack_documents(none, path, 2)):
        assert result.count() == 0
