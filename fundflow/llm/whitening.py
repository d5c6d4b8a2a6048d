"""Whitening of embeddings: uncorrelated components of variance 1, from exact covariances.

Vectors become whole numbers. One aggregation sums, for every dimension and every sum of two dimensions, the squared
values; as the variance of a sum is both variances and twice the covariance, the differences give all covariances, each
exact to the last digit whatever the order of the rows. Only these sums reach the Spark driver: one for each pair of
dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are rounded down to 1 / STEPS; OFFSET keeps the whole numbers of usual embeddings positive.
STEPS, OFFSET = 64, 1_000_000
#: Larger numbers count as this one, so that sums over any number of vectors have room.
MOST = 10**12
#: Rows handled at once, and the largest distance from the centre whose squares, of so many rows, fit in 64 bits.
ROWS = 1 << 12
LARGEST = 1 << 24


def whole_numbers(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """id and x, the vector in whole numbers, of the vectors that are complete.

    Null vectors and those with a null, infinite or undefined entry are left out, also those of another length than most
    (of equally common lengths, the longest counts) and empty ones.
    """
    doubles = F.transform(F.col(vector), lambda entry: entry.cast("double"))
    finite = lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)) & ~F.isnan(entry)
    complete = vectors.select(F.col(id), doubles.alias("x")).where((F.size("x") > 0) & F.forall("x", finite))
    common = complete.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return complete.where(F.size("x") == (common["size"] if common else 0)).select(
        id, F.transform("x", lambda entry: F.floor(F.greatest(F.least(entry * STEPS, F.lit(float(MOST))), F.lit(-float(MOST)))) + OFFSET).alias("x")
    )


def _matrices(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some rows and their vectors as distances from the centre, whole numbers of 64 bits or, if large, of any size."""
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            part = batch.slice(first, ROWS)
            rows = part["x"].flatten().to_numpy().reshape(len(part), len(centre)) - centre
            yield part, rows if np.abs(rows).max() < LARGEST else rows.astype(object)


def _squares(centre: np.ndarray):
    """Per pair of dimensions: sum of the squares of their sum; for a dimension and itself, of its own squares."""
    first, second = np.triu_indices(len(centre))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(first), object)
        for _, rows in _matrices(batches, centre):
            columns = np.ascontiguousarray(rows.T)
            for i in range(len(centre)):
                sums = columns[i:] + columns[i]
                sums[0] = columns[i]
                total[first == i] += (sums * sums).sum(axis=1).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first), pa.array(second), pa.array(map(int, total), pa.decimal128(38))], ["first", "second", "squares"]
        )

    return run


@dataclass(frozen=True)
class Components:
    """What turns vectors into components: x minus centre minus rest / n, times axes."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def of(self, rows: np.ndarray) -> np.ndarray:
        return (rows.astype(float) - self.rest / self.n) @ self.axes

    def deviation(self, rows: np.ndarray) -> list[int | None]:
        """Per row, the sum over dimensions of (n * x - sum of x) squared; null where that has no room in 64 bits."""
        rest = self.rest.astype(object)
        fits = rows.dtype != object and self.n < 1 << 32
        squares, products = (rows * rows).sum(axis=1), rows @ self.rest if fits else rows.astype(object) @ rest
        fixed = rest @ rest
        found = (self.n**2 * int(own) - 2 * self.n * int(product) + fixed for own, product in zip(squares, products))
        return [value if value < 1 << 63 else None for value in found]


def fit(numbers: DataFrame, most: int) -> Components | None:
    """The leading components of all vectors, by falling variance; None without vectors."""
    size = numbers.select(F.size("x")).first()
    if size is None:
        return None
    places = range(size[0])
    sums = numbers.agg(F.count("*"), *[F.sum(F.col("x")[i].cast("decimal(38)")) for i in places]).first()
    n, sums = sums[0], [int(value) for value in sums[1:]]
    centre = np.array([value // n for value in sums])
    rest = np.array([value % n for value in sums])

    squares = numbers.select("x").mapInArrow(_squares(centre), "first long, second long, squares decimal(38)")
    covariance = np.zeros((len(places), len(places)))
    exact = {}
    for row in squares.groupBy("first", "second").agg(F.sum("squares").alias("squares")).collect():
        i, j = row["first"], row["second"]
        moved = int(rest[i]) if i == j else int(rest[i]) + int(rest[j])
        exact[i, j] = n * int(row["squares"]) - moved * moved
    for (i, j), value in exact.items():
        covariance[i, j] = covariance[j, i] = value / n**2 if i == j else (value - exact[i, i] - exact[j, j]) / (2 * n**2)

    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:most]
    variances, axes = variances[order], axes[:, order]
    varies = variances > max(variances.max(), 0) * len(places) * np.finfo(float).eps
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, variances, 1)), 0)
    trace = np.trace(covariance)
    return Components(n, centre, rest, axes * scale, np.where(varies, variances, 0) / (trace if trace > 0 else 1))


def _identity_error(numbers: DataFrame, fitted: Components) -> float:
    """Largest difference between the covariances of the whitened vectors, measured over all, and those wanted."""
    size = len(fitted.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = np.zeros(size), np.zeros((size, size))
        for _, rows in _matrices(batches, fitted.centre):
            white = fitted.of(rows)
            total, products = total + white.sum(axis=0), products + white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(size * (size + 1))), pa.array([*total, *products.ravel()])], ["place", "part"])

    parts = numbers.select("x").mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("part"))
    found = np.array([row["part"] for row in sorted(parts.collect(), key=lambda row: row["place"])]) / fitted.n
    means, covariance = found[:size], found[size:].reshape(size, size)
    wanted = np.diag((fitted.explained > 0).astype(float))
    return float(np.abs(covariance - np.outer(means, means) - wanted).max())


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", most: int = 32) -> DataFrame:
    """Per complete vector and component: id, component (from 1), n, deviation, whitened, explained and identity_error.

    whitened has mean 0 and variance 1 over all complete vectors and is uncorrelated between components; explained is
    the component's share of all variance. A component without variance (fewer vectors than dimensions, or constant
    ones) has whitened 0 and explained 0. Repeated vectors all count. See whole_numbers for the vectors left out;
    other columns are left out too.
    """
    numbers = whole_numbers(vectors, id, vector)
    kind = numbers.schema[0].dataType.simpleString()
    schema = f"`{id}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit(numbers, most)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, size = _identity_error(numbers, fitted), len(fitted.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _matrices(batches, fitted.centre):
            each = np.repeat(np.arange(len(part)), size)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(each), fitted.n)),
                    pa.array(fitted.deviation(rows), pa.int64()).take(pa.array(each)),
                    pa.array(fitted.of(rows).ravel()),
                    pa.array(np.tile(fitted.explained, len(part))),
                    pa.array(np.full(len(each), error)),
                ],
                [id, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return numbers.mapInArrow(run, schema)
