"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance matrix is never built from raw sums. Every task keeps the mean
and the eigenvectors of the vectors seen so far and updates them for each new
vector: a rank-one change, whose eigenvalues are the roots of the secular
equation. The tasks' spectra are combined by the same updates. A last pass
projects all centred vectors on the directions found and solves the small
problem that is left (Rayleigh-Ritz), which removes the rounding errors of the
many updates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.staging import Staging

# Entries become whole numbers, so that sums are exact in any order: steps for each unit, and what is added.
STEPS = 64
OFFSET = 1_000_000

# Larger entries count as this one.
LARGEST = float(1 << 40)

# Components that are returned for each vector.
COMPONENTS = 32

# Spectra that one task combines.
FAN_IN = 16

# A direction with less than this share of the largest variance has none.
NO_VARIANCE = 1e-12

EPSILON = np.finfo(float).eps

SPECTRUM = "part bigint, n bigint, sums array<bigint>, variances array<double>, directions array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances from every pole (row) to every root (column) of 1 + sum(weights / (poles - x)) = 0.

    Poles ascend and differ, and weights are positive. One root lies behind each
    pole. It is sought as a distance from the nearer pole, which keeps it exact
    where both are close, by fitting a fraction with the two poles around it.
    """
    n = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middles = (ends - poles) / 2
    at_middle = 1 + (weights[:, None] / ((poles[:, None] - poles) - middles)).sum(axis=0)
    origin = np.arange(n) + (at_middle < 0)
    origin[-1] = n - 1
    apart = poles[:, None] - poles[origin]
    from_right = origin > np.arange(n)
    low = np.where(from_right, -middles, 0.0)
    high = np.where(from_right, 0.0, np.where(at_middle < 0, ends - poles, middles))
    low[-1] = middles[-1] if at_middle[-1] < 0 else 0.0
    # To begin with, all but the two nearest poles count as they do in the middle.
    gaps, behind = ends - poles, np.append(weights[1:], 0.0)
    others = at_middle + weights / middles - behind / middles
    near = others * gaps + np.where(from_right, -weights - behind, weights + behind)
    own = np.where(from_right, -behind, weights) * gaps
    divisor = np.where(from_right, -near, near) + np.sqrt(np.maximum(near * near - 4 * others * own, 0))
    x = 2 * own / np.where(divisor == 0, 1, divisor)
    x = np.where((x > low) & (x < high), x, (low + high) / 2)
    # The last root has no pole behind it; one without weight stands in for it.
    next_pole = np.append(apart[np.arange(1, n), np.arange(n - 1)], 2 * (ends[-1] - poles[-1]))
    left = np.tri(n, dtype=bool).T  # poles up to each root
    for _ in range(60):
        distance = apart - x
        terms = weights[:, None] / distance
        value = 1 + terms.sum(axis=0)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        found = np.abs(value) <= 8 * EPSILON * n * (1 + np.abs(terms).sum(axis=0))
        if found.all():
            break
        slopes = terms / distance
        slope = slopes.sum(axis=0)
        before, behind = np.diagonal(distance), next_pole - x
        left_slope = np.where(left, slopes, 0).sum(axis=0)
        c = value - before * left_slope - behind * (slope - left_slope)
        a = (before + behind) * value - before * behind * slope
        b = before * behind * value
        root = np.sqrt(np.abs(a * a - 4 * b * c))
        step = np.where(a <= 0, (a - root) / np.where(c == 0, 1, 2 * c), 2 * b / np.where(a + root == 0, 1, a + root))
        new = x + step
        outside = ~((new > low) & (new < high))
        x = np.where(found | (new == x), x, np.where(outside, (low + high) / 2, new))
    return apart - x


class Spectrum:
    """The mean of the vectors added so far and the eigenvectors of their scatter around it."""

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.variances, self.directions = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray, times: int = 1) -> None:
        """Add a vector, or so many equal ones."""
        gap = vector - self.mean
        weight = self.n * times / (self.n + times)
        self.n += times
        self.mean += gap * (times / self.n)
        self.update(gap, weight)

    def merge(self, other: "Spectrum") -> None:
        """Add all vectors of another spectrum, as one change for each of its directions and one for its mean."""
        gap = other.mean - self.mean
        weight = self.n * other.n / (self.n + other.n)
        self.n += other.n
        self.mean += gap * (other.n / self.n)
        self.update(gap, weight)
        for variance, direction in zip(other.variances, other.directions.T):
            self.update(direction, variance)

    def update(self, change: np.ndarray, weight: float) -> None:
        """The eigenvectors after weight * change * change' is added to the matrix."""
        z = change @ self.directions
        total = weight * (z @ z)
        if not total > 0:
            return
        order = np.argsort(self.variances, kind="stable")
        values, vectors, z = self.variances[order], self.directions[:, order], z[order]
        tolerance = 8 * EPSILON * max(values[-1], total)
        # Of directions with equal variance one is turned towards the change; the others keep theirs.
        edges = np.flatnonzero(np.diff(values) > tolerance) + 1
        if len(edges) < len(values) - 1:
            for group in np.split(np.arange(len(values)), edges):
                mirror = z[group]
                size = np.sqrt(mirror @ mirror)
                if len(group) > 1 and size > 0:
                    sign = -1.0 if mirror[-1] > 0 else 1.0
                    mirror[-1] -= sign * size
                    mirror /= np.sqrt(mirror @ mirror)
                    vectors[:, group] -= 2 * np.outer(vectors[:, group] @ mirror, mirror)
                    z[group] = 0
                    z[group[-1]] = sign * size
        active = np.flatnonzero(weight * np.abs(z) * np.sqrt(z @ z) > tolerance)
        poles, z = values[active], z[active]
        if len(active):
            distances = secular_roots(poles, weight * z * z)
            # The change for which these roots are exact; its eigenvectors are at right angles.
            between = poles - poles[:, None]
            np.fill_diagonal(between, 1.0)
            exact = np.copysign(np.sqrt(np.abs(np.prod(distances / between, axis=1))), z)
            turned = exact[:, None] / distances
            turned /= np.sqrt((turned * turned).sum(axis=0))
            values[active] = poles - np.diagonal(distances)
            vectors[:, active] = vectors[:, active] @ turned
        self.variances, self.directions = values, vectors


def whole_numbers(vector: Column) -> Column:
    """The entries of a vector in steps of 1/64, as whole numbers."""
    limited = lambda entry: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), entry.cast("double") * STEPS))
    return F.transform(vector, lambda entry: F.floor(limited(entry)) + OFFSET)


def _is_complete(vector: Column) -> Column:
    finite = lambda entry: F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False))
    return vector.isNotNull() & F.forall(vector, finite)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _row(part: int, spectrum: Spectrum, sums: np.ndarray) -> dict:
    return {
        "part": part, "n": spectrum.n, "sums": sums.tolist(),
        "variances": spectrum.variances.tolist(), "directions": spectrum.directions.ravel().tolist(),
    }


SPECTRUM_ROWS = pa.schema(
    [("part", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
     ("variances", pa.list_(pa.float64())), ("directions", pa.list_(pa.float64()))]
)


def _combined(size: int, rows: list[dict]) -> tuple[Spectrum, np.ndarray]:
    """One spectrum for several stored ones, and the exact sums of all their vectors."""
    total, sums = Spectrum(size), np.zeros(size, np.int64)
    for row in rows:
        one = Spectrum(size)
        one.n, one.mean = row["n"], np.array(row["sums"]) / row["n"]
        one.variances, one.directions = np.array(row["variances"]), np.array(row["directions"]).reshape(size, size)
        if total.n:
            total.merge(one)
        else:
            total = one
        sums += np.array(row["sums"])
    return total, sums


def fit_spectrum(vectors: DataFrame, size: int, staging: Staging) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums of their entries and all directions; `vectors` has the column `x`."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, sums = Spectrum(size), np.zeros(size, np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            sums += x.sum(axis=0)
            different, times = np.unique(x, axis=0, return_counts=True)
            for vector, count in zip(different.astype(float), times.tolist()):
                spectrum.add(vector, count)
        if spectrum.n:
            yield pa.RecordBatch.from_pylist([_row(TaskContext.get().partitionId(), spectrum, sums)], SPECTRUM_ROWS)

    def combine(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["part"])
        return pa.Table.from_pylist([_row(rows[0]["part"] // FAN_IN, *_combined(size, rows))], SPECTRUM_ROWS)

    spectra = staging.save(vectors.select("x").mapInArrow(scan, SPECTRUM))
    while spectra.agg(F.max("part")).first()[0] >= FAN_IN:
        spectra = staging.save(spectra.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(combine, SPECTRUM))
    spectrum, sums = _combined(size, spectra.orderBy("part").toArrow().to_pylist())
    return spectrum.n, sums, np.linalg.qr(spectrum.directions)[0]


def _products(vectors: DataFrame, size: int, n: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The covariance matrix of all centred vectors as seen along `directions`."""
    width = directions.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            seen = ((_matrix(batch.column(0), size) * n - sums) / n) @ directions
            total += seen.T @ seen
        rows, columns = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(columns), pa.array(total[rows, columns])], ["i", "j", "total"])

    parts = vectors.select("x").mapInArrow(multiply, "i bigint, j bigint, total double")
    entries = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    matrix = np.zeros((width, width))
    matrix[entries["i"].to_numpy(), entries["j"].to_numpy()] = entries["total"].to_numpy() / n
    return np.triu(matrix) + np.triu(matrix, 1).T


def whiten(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance.

    Columns: `vec_id`, `component`, `n` (vectors that were used), `deviation`
    (the vector's squared distance from the mean, times n squared; null where
    it exceeds 64 bits), `whitened`, `explained` (the component's share of all
    variance) and `identity_error` (how far the covariance of all whitened
    values is from the identity).

    Vectors that are null or hold null or non-finite entries are left out, as
    are those of another length than most. Repeated rows and null ids are used
    like any other; other columns are ignored. Directions in which nothing
    varies are no components, so a single vector, or equal ones, give no row.
    """
    staging = Staging(vectors.sparkSession, "whitening")
    complete = vectors.where(_is_complete(F.col(vector_column)))
    rows = staging.save(complete.select(F.col(id_column).alias("vec_id"), whole_numbers(F.col(vector_column)).alias("x")))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kinds = dict(vectors.select(F.col(id_column).alias("vec_id")).dtypes)
    schema = (
        f"vec_id {kinds['vec_id']}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    if not sizes or not sizes["size"]:
        return vectors.sparkSession.createDataFrame([], schema)
    size = sizes["size"]
    used = rows.where(F.size("x") == size)
    n, sums, directions = fit_spectrum(used, size, staging)
    variances, turned = np.linalg.eigh(_products(used, size, n, sums, directions))
    order = [i for i in np.argsort(-variances, kind="stable") if variances[i] > NO_VARIANCE * variances.max()][:components]
    scaled = directions @ turned[:, order] / np.sqrt(variances[order])
    explained = variances[order] / variances.sum()
    error = float(np.abs(_products(used, size, n, sums, scaled) - np.eye(len(order))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = _matrix(batch.column(1), size) * n - sums
            # 64-bit sums wrap around, so a total is exact whenever it fits.
            too_large = (gaps.astype(float) ** 2).sum(axis=1) > 9.2e18
            deviation = pa.array((gaps * gaps).sum(axis=1), pa.int64(), mask=too_large)
            each = np.repeat(np.arange(len(gaps)), len(order))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, len(order) + 1), len(gaps)), pa.int32()),
                    pa.array(np.full(len(each), n), pa.int64()),
                    deviation.take(pa.array(each)),
                    pa.array(((gaps / n) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(gaps))),
                    pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return used.select("vec_id", "x").mapInArrow(project, schema)


def whitening_job(spark, tables_dir: str) -> DataFrame:
    """Whiten the stored embeddings."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
