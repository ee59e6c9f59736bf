"""Whitening of embeddings by shifted Cholesky QR."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import Staging

#: Entries are rounded down to whole steps of 1 / STEPS, so that sums over any number of vectors are exact.
STEPS = 256
#: Larger entries, in steps, do not fit the exact sums.
LARGEST = 1 << 31
#: Components whose variance is a smaller share of the largest one's are rounding errors.
FLAT = 1e-12


def stepped(vector: Column) -> Column:
    """The vector in whole steps, or null if it is null or holds null, non-finite or too large entries."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * STEPS) < LARGEST, F.lit(False)))
    return F.when(fits, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def total(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(x)`` over all batches ``x`` of the vectors.

    Each task sums its own batches, and the tasks' matrices are summed line by
    line on the executors, so Spark's driver receives one matrix, whatever the
    number of tasks.
    """
    def local(batches):
        found = None
        for batch in batches:
            if batch.num_rows:
                more = part(matrix(batch))
                found = more if found is None else found + more
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(found))), pa.array(list(found))], ["line", "x"])

    def add(table: pa.Table) -> pa.Table:
        cells = sum(matrix(batch).sum(0) for batch in table.to_batches())
        return pa.table({"line": table.column("line").slice(0, 1), "x": pa.array([cells])})

    schema = f"line long, x array<{kind}>"
    lines = fit.select("x").mapInArrow(local, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([r["x"] for r in sorted(lines)])


def centred_factor(fit: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """A square matrix C with C'C = X'X, where X holds the centred vectors as rows.

    Each pass makes the rows more orthogonal by a triangular solve with the
    factors found so far, and takes the Cholesky factor of their Gram matrix.
    The shift keeps that factor in being however close to dependent the columns
    are; later passes undo its effect.  What the last Gram matrix still
    differs from the identity enters the result.
    """
    width = len(mean)
    factor, rounding = np.eye(width), np.finfo(float).eps / 2
    for turn in range(5):
        def product(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            rows = np.linalg.solve(factor.T, (x - mean).T)
            return rows @ rows.T
        gram = total(fit, product)
        if not gram.any() or np.abs(gram - np.eye(width)).max() < 1e-12 or turn == 4:
            break
        shift = 11 * (n * width + width * (width + 1)) * rounding * np.trace(gram)
        factor = np.linalg.cholesky(gram + min(shift, 1e-3 * np.trace(gram)) * np.eye(width)).T @ factor
    values, turned = np.linalg.eigh(gram)
    return (turned * np.sqrt(np.maximum(values, 0))).T @ factor


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors: the fit list's ``n`` and ``sums``, and its components with their variances, largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The squared distance of each vector from the mean, times ``n`` squared: a whole number."""
        furthest = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        if len(self.sums) * furthest ** 2 < 1 << 63:
            return pa.array(((self.n * x - self.sums) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        apart = self.n * x.astype(object) - self.sums.astype(object)
        return pa.array([Decimal(d) for d in (apart ** 2).sum(1)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, keep: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on the ``keep`` main components of their distribution, each scaled to variance one.

    Entries count in whole steps of 1/256, rounded down.  The mean and the
    components are those of the distinct vectors, so copies don't weigh more.

    Returns a row per vector and component, numbered from 1 by falling
    variance: the id, ``component``, ``n`` (distinct vectors), ``deviation`` (exact
    squared distance from the mean times ``n`` squared), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity at most).

    Vectors that are null, hold null, non-finite or huge entries (from 2**31
    steps on), or have another length than most have no rows.  Directions without variance
    are no components, so a table of equal vectors gives no rows.  Null and repeated ids are rows like any other.
    """
    rows = vectors.select(F.col(id_col).alias("id"), stepped(F.col(vector_col)).alias("x")).where("x is not null and size(x) > 0")
    fit = Staging(vectors.sparkSession, "whitening").table(rows.select("x").distinct(), "fit")
    schema = (f"id {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    usual = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    same = F.size("x") == usual["width"]
    fit, rows, n = fit.where(same), rows.where(same), usual["count"]
    sums = total(fit, lambda x: x.sum(0, keepdims=True), "long")[0]
    _, spread, turned = np.linalg.svd(centred_factor(fit, sums / n, n))
    variances = spread ** 2 / n
    used = int((variances[:keep] > FLAT * max(variances[0], FLAT)).sum())
    model = Whitening(n, sums, turned[:used].T, variances[:used], float(variances.sum()))
    covariance = total(fit, lambda x: model.project(x).T @ model.project(x)) / n if used else np.eye(0)
    error = float(np.abs(covariance - np.eye(used)).max(initial=0))

    def project(batches):
        for batch in batches:
            if not batch.num_rows or not used:
                continue
            x = matrix(batch)
            whitened, deviations, each = model.project(x), model.deviations(x), pa.array(np.arange(len(x)).repeat(used))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(each), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), n)), deviations.take(each), pa.array(whitened.ravel()),
                 pa.array(np.tile(model.variances / model.trace, len(x))), pa.array(np.full(len(each), error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)
