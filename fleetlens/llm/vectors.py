"""Near-duplicate vectors by an exact metric range join over pivot cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.staging import Staging

#: Slack for rounding when the triangle inequality decides which cells a vector may have partners in.
SLACK = 1e-6


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spanning_links(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column pairs that connect all that the boolean matrix connects: at most one per row and column."""
    rows, cols = np.nonzero(close)
    first_row = np.zeros(close.shape[1], np.int64)
    first_row[cols[::-1]] = rows[::-1]
    first_col = np.zeros(close.shape[0], np.int64)
    first_col[rows[::-1]] = cols[::-1]
    parent = np.arange(close.shape[0])

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    kept = {(int(r), int(first_col[r])) for r in np.unique(rows)} | {(int(first_row[c]), int(c)) for c in np.unique(cols)}
    for r, c in kept:
        a, b = find(r), find(int(first_row[c]))
        parent[max(a, b)] = min(a, b)
    for r, c in zip(rows.tolist(), cols.tolist()):
        a, b = find(r), find(int(first_row[c]))
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.add((r, c))
    out = np.array(sorted(kept), np.int64).reshape(-1, 2)
    return out[:, 0], out[:, 1]


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, pivots: int = 8, block: int = 1024,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine`` and group them by links.

    On the unit sphere that cosine is a distance.  Each vector's home cell is
    that of its nearest pivot; it is copied to every earlier cell whose border
    lies within the distance.  So two partners meet in exactly one cell, the
    earlier of their homes, and each cell is joined on its own.  Cells are cut
    into blocks of about ``block`` vectors, and each task compares two blocks in
    double precision, once for both sides.
    Equal vectors are compared once.  At most ``pivots`` vectors, those with the
    smallest hashes, serve as pivots; they change the speed, never the links.

    Returns one row per input row: the id, ``n_links`` (other rows linked to
    it directly), ``component_id`` (the smallest id reachable) and ``kept``.
    Rows with a null label, and vectors that are null, empty, zero or hold a
    null or non-finite number, link with nothing, nor do vectors of different
    lengths.  A null id links with nothing.
    """
    spark = vectors.sparkSession
    staged = Staging(spark, "near-vectors")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    valid = rows.where(usable)
    distinct = staged.table(valid.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "distinct")
    chosen = [np.array(r["vector"], float) for r in
              distinct.select("vector").orderBy(F.xxhash64("rep")).limit(pivots).toLocalIterator()]
    reach = float(np.sqrt(2 - 2 * least_cosine)) + SLACK

    def cells(batches):
        for batch in batches:
            found = []
            for i, values in enumerate(batch.column("vector").to_pylist()):
                v = np.array(values, float)
                v /= np.linalg.norm(v)
                centres = [(k, p / np.linalg.norm(p)) for k, p in enumerate(chosen) if len(p) == len(v)]
                if not centres:
                    found.append((i, -1, True))
                    continue
                far = np.array([np.sum((v - p) ** 2) for _, p in centres])
                home = int(np.argmin(far))
                apart = np.array([np.linalg.norm(p - centres[home][1]) for _, p in centres])
                earlier = np.flatnonzero(far[:home] - far[home] <= 2 * reach * apart[:home])
                found += [(i, centres[j][0], j == home) for j in (*earlier, home)]
            taken = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(taken) for c in ("label", "rep", "copies", "vector")]
                + [pa.array([f[1] for f in found], pa.int32()), pa.array([bool(f[2]) for f in found])],
                ["label", "rep", "copies", "vector", "cell", "home"])

    fields = {f.name: f.dataType.simpleString() for f in distinct.schema}
    spread = distinct.select("label", "rep", "copies", "vector").mapInArrow(
        cells, f"label {fields['label']}, rep {fields['rep']}, copies long, vector {fields['vector']}, cell int, home boolean")
    spread = staged.table(spread.withColumn("width", F.size("vector")), "cells")
    group = ["label", "width", "cell", "home"]
    sizes = staged.table(spread.groupBy(group).agg(F.ceil(F.count("*") / block).alias("parts")), "sizes")

    def gather(table: pa.Table) -> pa.Table:
        matrix = np.array(table.column("vector").to_pylist(), float)
        return pa.table({c: table.column(c).slice(0, 1) for c in ("label", "width", "cell", "home", "part")} | {
            "ids": pa.array([table.column("rep").to_pylist()]), "counts": pa.array([table.column("copies").to_pylist()]),
            "matrix": pa.array([unit(matrix).tobytes()], pa.binary())})

    blocks = staged.table(
        spread.join(sizes, group).withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
        .groupBy(*group, "part").applyInArrow(
            gather, f"label {fields['label']}, width int, cell int, home boolean, part long, ids array<{fields['rep']}>, "
                    "counts array<long>, matrix binary"), "blocks")
    others = blocks.select("label", "width", "cell", *[F.col(c).alias(f"other_{c}") for c in ("home", "part", "ids", "counts", "matrix")])
    pairs = (blocks.where("home").join(others, ["label", "width", "cell"]).where("not other_home or part <= other_part")
             .select("width", (F.col("other_home") & (F.col("part") == F.col("other_part"))).alias("same"),
                     "ids", "counts", "matrix", "other_ids", "other_counts", "other_matrix"))

    def compare(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                width, same, ids, own_counts, left, other, counts, right = (batch.column(c)[k].as_py() for c in batch.schema.names)
                ids, other = np.array(ids), np.array(other)
                close = np.frombuffer(left).reshape(-1, width) @ np.frombuffer(right).reshape(-1, width).T >= least_cosine
                close &= ids[:, None] != other[None, :]
                links = close @ np.array(counts, np.int64)
                nodes = ids
                if not same:
                    links = np.concatenate([links, np.array(own_counts, np.int64) @ close])
                    nodes = np.concatenate([ids, other])
                r, c = spanning_links(close)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([nodes[linked], ids[r]])),
                     pa.array(np.concatenate([np.zeros(len(linked), np.int64), other[c]]), mask=np.arange(len(linked) + len(r)) < len(linked)),
                     pa.array(np.concatenate([links[linked], np.zeros(len(r), np.int64)]))], ["a", "b", "links"])

    found = staged.table(pairs.mapInArrow(compare, f"a {fields['rep']}, b {fields['rep']}, links long"), "links")
    parts = connected_components(found.where(F.col("b").isNotNull()).select("a", "b"), staged, "components")
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    classes = staged.table(
        distinct.join(counts, "rep", "left").join(parts.withColumnRenamed("node", "rep"), "rep", "left")
        .select("label", "vector", F.coalesce("component", "rep").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (valid.join(classes, ["label", "vector"]).select("id", "n_links", "component_id").union(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
