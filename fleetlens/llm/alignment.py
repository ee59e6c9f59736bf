"""Aligns the tokens of two tokenizers on the same texts and counts which tokens stand for each other."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import Staging
from fleetlens.llm.tokenizing import TextEncoder, by_bytes, cut_text

#: Between these, no piece of the second vocabulary joins characters.
WORD_CUT = re.compile(r"(?<=\S)(?= \S)")
#: The most frequent irregular pairs, whose counts every task gets; all others are joined.
FREQUENT = 1 << 16

ALIGNED = "id {kind}, row long, n_a long, n_b long, n_groups long, groups string, same binary, other binary"


class TokenAligner:
    """Cuts texts into groups where tokens of both tokenizers end at the same byte.

    ``first_file`` is a byte-level vocabulary for ``tokenizers``, ``second_file`` a
    ``sentencepiece`` model, which puts a space before each text; the first
    encodes that space too.  ``twin`` maps each id of the first to the id of the second
    with the same bytes, or to -1.  A link between twins is a group of one token each.
    """

    def __init__(self, first_file: str, second_file: str):
        import sentencepiece

        self.first = TextEncoder(first_file, plain=True)
        self.second = sentencepiece.SentencePieceProcessor(model_file=second_file)
        a_bytes, size = self.first.tokens, self.second.get_piece_size()
        pieces = [self.second.id_to_piece(i) for i in range(size)]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{second_file}: pieces cross words, so texts can't be cut between them")
        b_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(pieces)]
        self.a_bytes = np.array([a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)], object)
        self.b_bytes = np.array(b_bytes, object)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in found]) for found in (self.a_bytes, self.b_bytes))
        by_spelling = {t: i for i, t in enumerate(b_bytes)}
        self.twin = np.array([by_spelling.get(t, -1) for t in self.a_bytes])
        self.b_count = size
        ends = [f"{i}{mark}" for mark in ",|" for i in range(len(self.a_bytes))]
        self.spelled = np.array([*ends, *(f"{i}{mark}" for mark in ",;" for i in range(size))], object)

    def second_ids(self, text: str) -> np.ndarray:
        """The second tokenizer puts a space before each stretch, which stands for the one that it was cut at."""
        found = [self.second.encode(p[1:] if i else p) for i, p in enumerate(cut_text(text, WORD_CUT))]
        return np.array(found[0] if len(found) == 1 else [t for part in found for t in part], np.int64)

    def both(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers, or none where the tokens of either do not spell the text."""
        if text:
            wanted = b" " + text.encode()
            a, b = np.frombuffer(self.first.ids(" " + text), "<u4").astype(np.int64), self.second_ids(text)
            if b"".join(self.a_bytes[a]) == wanted and b"".join(self.b_bytes[b]) == wanted:
                return a, b
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def align(self, texts: list[str | None]) -> dict[str, list]:
        """Per text: tokens of each kind, groups, their spelling, links between twins and other links.

        All texts are aligned at once, end to end.  Twins are kept as ids of the
        first tokenizer, other links as ``a * b_count + b``.
        """
        coded = [self.both(t) for t in texts]
        a, b = (np.concatenate([c[k] for c in coded]) for k in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        shared = np.zeros((2, (a_ends[-1] if len(a) else 0) + 1), bool)
        shared[0, a_ends] = shared[1, b_ends] = True
        a_last, b_last = shared[1, a_ends], shared[0, b_ends]
        link_a, link_b = a[a_last], b[b_last]
        # A group is spelled as its tokens of the first tokenizer, then those of the second.
        a_until, b_until = (np.append(0, np.flatnonzero(last) + 1) for last in (a_last, b_last))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_until[np.cumsum(a_last) - a_last]] = a + len(self.a_bytes) * a_last
        order[np.arange(len(b)) + a_until[1:][np.cumsum(b_last) - b_last]] = b + self.b_count * b_last + 2 * len(self.a_bytes)
        same = self.twin[link_a] == link_b
        n_a, n_b = (np.array([len(c[k]) for c in coded]) for k in (0, 1))
        stops = np.cumsum(n_a + n_b)
        groups = np.diff(np.append(0, np.cumsum(a_last))[np.append(0, np.cumsum(n_a))])
        found = {"n_a": n_a, "n_b": n_b, "n_groups": groups, "groups": [], "same": [], "other": []}
        for start, stop, upto, n in zip(stops - n_a - n_b, stops, np.cumsum(groups), groups):
            mine = slice(upto - n, upto)
            twins = same[mine]
            found["groups"].append("".join(self.spelled[order[start:stop]])[:-1])
            found["same"].append(link_a[mine][twins].astype("<u4").tobytes())
            found["other"].append((link_a[mine][~twins] * self.b_count + link_b[mine][~twins]).astype("<i8").tobytes())
        return found


_aligners: dict[tuple[str, str], TokenAligner] = {}


def aligner(first_file: str, second_file: str) -> TokenAligner:
    """The worker's aligner of these files."""
    files = first_file, second_file
    if files not in _aligners:
        _aligners[files] = TokenAligner(*files)
    return _aligners[files]


def align_texts(docs: DataFrame, first_file: str, second_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align both tokenizers' tokens of every whole text.

    Both files must exist at their paths on every executor.  Returns per input
    row ``id``, a unique ``row``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``groups`` (``a1,a2|b1;a3|b2,b3``: ids in order) and the links for
    ``score_alignment``.  Null and empty texts, and texts that the tokens of
    either tokenizer do not spell exactly, have no tokens.  Null and repeated ids are
    rows like any other.
    """
    def align(batches):
        own = aligner(first_file, second_file)
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                found = own.align(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), *map(pa.array, found.values())],
                                                 ["id", "row", *found])

    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, ALIGNED.format(kind=docs.schema[id_col].dataType.simpleString()))


def link_counts(aligned: DataFrame, own: TokenAligner) -> DataFrame:
    """How many links of the corpus hold each pair of ids: ``pair``, ``b``, ``n`` and whether they are ``twins``.

    Each task counts links between twins in one vector as long as the vocabulary; only other pairs are
    shuffled pair by pair.
    """
    width, twin, size = len(own.twin), own.twin, own.b_count

    def count_twins(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            for links in batch.column("same"):
                total += np.bincount(np.frombuffer(links.as_buffer(), "<u4"), minlength=width)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen * size + twin[seen]), pa.array(total[seen])], ["pair", "n"])

    def count_others(batches):
        for batch in batches:
            links = np.frombuffer(b"".join(batch.column("other").to_pylist()), "<i8")
            pairs, n = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    def total(links: DataFrame, twins: bool) -> DataFrame:
        return links.groupBy("pair").agg(F.sum("n").alias("n")).select(
            "pair", (F.col("pair") % size).alias("b"), "n", F.lit(twins).alias("twins"))
    return total(aligned.select("same").mapInArrow(count_twins, "pair long, n long"), True).union(
        total(aligned.select("other").mapInArrow(count_others, "pair long, n long"), False))


def score_alignment(aligned: DataFrame, first_file: str, second_file: str, frequent: int = FREQUENT) -> DataFrame:
    """Judge each text's links by how often the whole corpus links the same ids.

    ``aligned`` comes from ``align_texts``; its further columns are carried.
    Returns them with ``n_links``, ``n_best`` (links whose count is the highest of
    their second id, ties included) and ``count_sum`` (the counts of all links).
    Counts of twins and of the ``frequent`` most frequent other pairs go to all
    tasks, at most one per id of the vocabulary and ``frequent``; rarer pairs are
    joined, so no pair gathers many rows in one task.
    """
    spark = aligned.sparkSession
    staged = Staging(spark, "token-alignment")
    aligned = staged.table(aligned, "aligned")
    own = aligner(first_file, second_file)
    counts = staged.table(link_counts(aligned, own), "counts")
    # One row for each id of the second vocabulary, so always small enough to broadcast.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    judged = staged.table(counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"), "twins"), "judged")
    others = judged.where("not twins")
    top = others.orderBy(F.desc("n"), "pair").limit(frequent)
    known = judged.where("twins").union(top).select("pair", "n", F.col("best").cast("long").alias("best"), "twins").toPandas()
    twins, known = known[known["twins"]], known[~known["twins"]].sort_values("pair")
    twin_scores = np.zeros((2, len(own.twin)), np.int64)
    twin_scores[:, twins["pair"].to_numpy() // own.b_count] = twins[["n", "best"]].to_numpy().T
    pairs, scores = known["pair"].to_numpy(np.int64), known[["n", "best"]].to_numpy(np.int64).T

    def score(batches):
        for batch in batches:
            sums, rare = [], []
            for same, other in zip(batch.column("same"), batch.column("other")):
                links = np.frombuffer(other.as_buffer(), "<i8")
                place = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                met = pairs[place] == links if len(pairs) else np.zeros(len(links), bool)
                sums.append(twin_scores[:, np.frombuffer(same.as_buffer(), "<u4")].sum(1) + scores[:, place[met]].sum(1))
                rare.append(links[~met])
            count_sum, n_best = np.array(sums).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(count_sum), pa.array(n_best), pa.array(rare, pa.list_(pa.int64()))],
                ["row", "count_sum", "n_best", "rare"])

    scored = staged.table(aligned.select("row", "same", "other").mapInArrow(
        score, "row long, count_sum long, n_best long, rare array<long>"), "scored")
    met = scored.select("row", F.explode("rare").alias("pair")).join(others, "pair")
    sums = (scored.select("row", "count_sum", "n_best").union(met.select("row", "n", F.col("best").cast("long")))
            .groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    return (aligned.drop("same", "other").join(sums, "row")
            .withColumn("n_links", F.col("n_groups")).drop("row"))
