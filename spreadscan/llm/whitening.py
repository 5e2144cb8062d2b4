"""Whitening: vectors in the coordinates of their principal components, each with variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.llm.vectors import matrix, number_lists

HIGH = np.longdouble


@dataclass
class Whitening:
    """Counts and components of the fitted vectors: ``sums`` and ``total_variance`` belong to all dimensions,
    ``variances`` (falling) and the columns of ``directions`` to the components."""

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    directions: np.ndarray


def _summed(vectors: DataFrame, column: str, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The matrix ``part`` returns for a block of vectors, summed over all blocks.

    Each input partition adds up its blocks and sends one matrix, row by row, so the shuffle and the driver
    depend on the width and the number of partitions, not on the number of vectors.
    """
    schema = f"line int, numbers array<{kind}>"

    def batch(lines, rows):
        return pa.RecordBatch.from_arrays([pa.array(np.asarray(lines, np.int32)), number_lists(rows)], ["line", "numbers"])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if b.num_rows:
                found = part(matrix(b.column(0), width))
                total = found if total is None else total + found
        if total is not None:
            yield batch(np.arange(len(total)), total)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for b in batches:
            rows = b.column(1).flatten().to_numpy().reshape(b.num_rows, -1)
            for line, row in zip(b.column(0).to_pylist(), rows):
                totals[line] = totals[line] + row if line in totals else row.copy()
        if totals:
            yield batch(list(totals), np.stack(list(totals.values())))

    sums = vectors.select(column).mapInArrow(begin, schema).repartition("line").mapInArrow(finish, schema)
    return np.stack([r.numbers for r in sorted(sums.collect())])


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Eigenvectors X found in single precision are corrected by matrix products in extended precision
    (Ogita and Aishima): R = I - X'X and S = X'AX tell how far X is from orthogonal and AX from diagonal,
    and each step doubles the correct digits. Eigenvalues closer than the present error can't be told
    apart that way. Their own small matrix X'(A - m)X, with their mean m taken off, is solved by itself.
    """
    scale = np.abs(a).max(initial=0) or 1
    a = np.asarray(a, HIGH) / HIGH(scale)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(HIGH)
    one = np.eye(len(a), dtype=HIGH)
    norm = np.linalg.norm(a.astype(np.float64), 2) if len(a) else 0.0
    moved = np.inf
    for _ in range(12):
        r = one - x.T @ x
        s = x.T @ (a @ x)
        s = (s + s.T) / 2  # rounding must not turn close eigenvectors towards each other
        values = np.diag(s) / (1 - np.diag(r))
        rest = (s - np.diag(values)).astype(np.float64)
        limit = 2 * (np.linalg.norm(rest, 2) + norm * np.linalg.norm(r.astype(np.float64), 2))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= limit
        step = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gaps))
        x = x + x @ step
        before, moved = moved, np.abs(step).max()
        if limit < 2.0 ** -52 and (moved < 2.0 ** -56 or moved > before / 2):
            break
        order = np.argsort(values)
        for group in np.split(order, np.flatnonzero(np.diff(values[order]) > limit) + 1):
            if len(group) > 1:
                own = x[:, group]
                small = own.T @ (a @ own) - values[group].mean() * (own.T @ own)
                size = np.abs(small).max()
                if size:
                    x[:, group] = own @ np.linalg.eigh((small / size).astype(np.float64))[1].astype(HIGH)
    order = np.argsort(-values)
    return (values[order] * HIGH(scale)).astype(np.float64), x[:, order].astype(np.float64)


def fit(vectors: DataFrame, components: int | None = None) -> Whitening | None:
    """Principal components of all rows of ``vectors`` (vector: array of whole numbers); None without any.

    Null vectors take no part, repeated rows count each time, and short vectors count as if they ended in
    zeros. The covariance is exact: whole numbers are centred at the mean's nearest whole number, their
    products are added as integers, and what the rounding of the mean left is taken off at the end.
    Directions without variance are no components.
    """
    rows = vectors.where("vector IS NOT NULL")
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None
    n, *sums = _summed(rows, "vector", width, lambda x: np.append(len(x), x.sum(0)).astype(np.int64)[None], "bigint")[0].tolist()
    centre = np.array([round(s / n) for s in sums])
    products = _summed(rows, "vector", width, lambda x: ((x - centre).T @ (x - centre)).astype(np.int64), "bigint")
    left = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    covariance = (n * products.astype(object) - np.outer(left, left)).astype(HIGH) / HIGH(n) ** 2
    variances, directions = eigen(covariance)
    real = variances > variances.max() * width * np.finfo(np.float64).eps
    keep = np.flatnonzero(real)[:components]
    return Whitening(n, np.array(sums), float(np.trace(covariance)), variances[keep], directions[:, keep])


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """(vec_id, deviation, whitened) for every row of ``vectors`` with a vector.

    ``deviation`` is the exact sum of (n * x - sum)^2 over the dimensions; ``whitened`` has one number for
    each component of the model, and none without a model.
    """
    rows = vectors.where("vector IS NOT NULL").select("vec_id", "vector")
    if model is None:
        return rows.select("vec_id", F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    n, sums, width = model.n, model.sums, len(model.sums)
    project = model.directions / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            apart = matrix(b.column(1), width).astype(np.int64) * n - sums
            if (apart.astype(np.float64) ** 2).sum(1).max(initial=0) < 2.0 ** 62:
                deviation = pa.array((apart ** 2).sum(1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(int(v)) for v in (apart.astype(object) ** 2).sum(1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([b.column(0), deviation, number_lists(apart / n @ project)],
                                             ["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening | None) -> float:
    """The largest entry of the covariance of ``whitened`` minus the identity, as measured on all its rows."""
    if model is None or not len(model.variances):
        return 0.0
    width = len(model.variances)
    mean = _summed(whitened, "whitened", width, lambda z: z.sum(0)[None], "double")[0] / model.n
    products = _summed(whitened, "whitened", width, lambda z: (z - mean).T @ (z - mean), "double")
    return float(np.abs(products / model.n - np.eye(width)).max())
