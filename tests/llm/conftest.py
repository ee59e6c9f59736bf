"""Small document tables with odd rows."""

from __future__ import annotations

import random

import pytest
from invented_text import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, rank long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build documents from (id, text, lang, source); the last columns clash with names that operators use."""
    def make(rows):
        full = [(i, t, lang, src, len(t) if t else None, 1, None) for i, t, lang, src in rows]
        return spark.createDataFrame(full, SCHEMA)
    return make


@pytest.fixture(scope="session")
def corpus(make_docs):
    """Texts, copies, near copies, empties and a very long text, invented for the tests."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(1, 80)) for _ in range(40)]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "a", "a", "b", None])) for i, t in enumerate(base)]
    for t in base[:15]:
        words = t.split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((len(rows), " ".join(words), "en", "b"))
        rows.append((len(rows), t.replace(" ", "\t "), "en", "a"))
    rows += [(len(rows), None, None, None), (len(rows) + 1, "", "en", "a"), (len(rows) + 2, " \n ", "en", "a"),
             (len(rows) + 3, prose(rng, 20_000), "en", "c"), (None, "no id here", "en", "a"), (3, base[3], "en", "a")]
    return rows, make_docs(rows)
