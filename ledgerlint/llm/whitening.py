"""Whitening: vectors turned so that their leading directions are uncorrelated and equally wide.

Means and the covariance are summed over all vectors in the tasks that hold them; only
sums, whose size depends on the number of dimensions alone, reach the driver.  There the
covariance is brought to tridiagonal form by Householder reflections, bisection with
Sturm counts finds the largest eigenvalues, and inverse iteration finds their vectors,
made orthogonal within groups of close eigenvalues.  The components then go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlint.llm.tables import written
from ledgerlint.sources.tables import read_table

COMPONENTS = 32

# Eigenvalues closer than this share of the largest one get vectors made orthogonal to each other.
CLOSE = 1e-3
LARGEST_LONG = 2.0**63 * (1 - 1e-9)
EPSILON = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and basis Q of a symmetric matrix, which equals Q T Q'."""
    rest, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        mirror = rest[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        mirror /= size
        rest[k + 1 :, :] -= 2 * np.outer(mirror, mirror @ rest[k + 1 :, :])
        rest[:, k + 1 :] -= 2 * np.outer(rest[:, k + 1 :] @ mirror, mirror)
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), basis


def values_below(diagonal: np.ndarray, side: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each bound: the negative pivots of T - bound (Sturm count)."""
    least = EPSILON * max(1e-300, np.abs(diagonal).max(), np.abs(side).max(initial=0)) ** 2
    count, pivot = np.zeros(len(bounds), np.int64), np.ones(len(bounds))
    for k, entry in enumerate(diagonal):
        pivot = entry - bounds - (side[k - 1] ** 2 / pivot if k else 0)
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, side: np.ndarray, wanted: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection down to neighbouring numbers."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    ranks = len(diagonal) - np.arange(wanted)
    low, high = (np.full(wanted, v) for v in ((diagonal - reach).min(), (diagonal + reach).max()))
    low, high = low - EPSILON * np.abs(low), high + EPSILON * np.abs(high)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        above = values_below(diagonal, side, middle) >= ranks
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solved(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solves (T - shift) x = right by elimination with row exchanges."""
    size = len(diagonal)
    least = EPSILON * max(1e-300, np.abs(diagonal).max())
    main, up, far = (diagonal - shift).tolist(), [*side.tolist(), 0.0], [0.0] * size
    low, x = side.tolist(), right.tolist()
    for k in range(size - 1):
        if abs(low[k]) > abs(main[k]):
            main[k], low[k] = low[k], main[k]
            up[k], main[k + 1] = main[k + 1], up[k]
            far[k], up[k + 1] = up[k + 1], 0.0
            x[k], x[k + 1] = x[k + 1], x[k]
        factor = low[k] / (main[k] or least)
        main[k + 1] -= factor * up[k]
        up[k + 1] -= factor * far[k]
        x[k + 1] -= factor * x[k]
    for k in reversed(range(size)):
        behind = up[k] * x[k + 1] if k + 1 < size else 0.0
        behind += far[k] * x[k + 2] if k + 2 < size else 0.0
        x[k] = (x[k] - behind) / (main[k] if abs(main[k]) > least else least)
    return np.array(x)


def vectors_of(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray, steps: int = 4) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one row per eigenvalue, by inverse iteration."""
    random, found, first = np.random.default_rng(1), [], 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * values[0]:
            first = k
        vector = random.normal(size=len(diagonal))
        for _ in range(steps):
            vector = solved(diagonal, side, value, vector / np.linalg.norm(vector))
            for _ in range(2):
                for other in found[first:]:
                    vector -= (vector @ other) * other
        found.append(vector / np.linalg.norm(vector))
    return np.array(found)


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit vectors as rows.

    Directions without variance are left out.  The largest entry of a vector is positive.
    """
    diagonal, side, basis = tridiagonal(covariance)
    values = largest_values(diagonal, side, min(wanted, len(diagonal)))
    values = values[values > len(diagonal) * EPSILON * max(0.0, np.trace(covariance))]
    if not len(values):
        return values, np.zeros((0, len(diagonal)))
    vectors = vectors_of(diagonal, side, values) @ basis.T
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(1)[:, None], 1)
    return values, vectors * np.sign(largest)


def rows_of(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


@dataclass
class Centre:
    """Number, exact sums and means of all vectors; a mean is kept as a whole number and the rest."""

    count: int
    sums: np.ndarray

    def __post_init__(self) -> None:
        self.whole = np.floor_divide(self.sums, max(1, self.count))
        self.rest = (self.sums - self.count * self.whole) / max(1, self.count)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    return vectors.where((F.size(column) > 0) & finite)


def summed(vectors: DataFrame, column: str, size: int, part, kind: str) -> np.ndarray:
    """Adds up ``part(matrix of vectors)`` over all tasks: one array per task, added entry by entry."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            one = part(rows_of(batch.column(0), size))
            total = one if total is None else total + one
        if total is not None:
            yield pa.record_batch([pa.array([total.ravel()])], ["sums"])

    entries = vectors.select(column).mapInArrow(parts, f"sums array<{kind}>").select(F.posexplode("sums"))
    found = entries.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").select("total").collect()
    return np.array([r.total for r in found])


def centre(vectors: DataFrame, column: str, size: int) -> Centre:
    """Number and sums of the vectors, exact for whole numbers."""
    kind = vectors.schema[column].dataType.elementType.simpleString()
    whole = kind in ("tinyint", "smallint", "int", "bigint")
    type_of_sums = np.int64 if whole else np.float64

    def sums(rows: np.ndarray) -> np.ndarray:
        return np.append(rows.astype(type_of_sums).sum(0), type_of_sums(len(rows)))

    total = summed(vectors, column, size, sums, "bigint" if whole else "double")
    return Centre(int(total[-1]), total[:-1]) if len(total) else Centre(0, np.zeros(size))


def covariance(vectors: DataFrame, column: str, middle: Centre) -> np.ndarray:
    """Covariance of all vectors, centred before multiplying; the divisor is their number."""
    size = len(middle.sums)

    def products(rows: np.ndarray) -> np.ndarray:
        centred = middle.centred(rows)
        return centred.T @ centred

    return summed(vectors, column, size, products, "double").reshape(size, size) / middle.count


@dataclass
class Whitening:
    """What whitening needs: the centre, the largest eigenvalues with their vectors, and the whole variance."""

    middle: Centre
    values: np.ndarray
    vectors: np.ndarray
    variance: float


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Fits on all vectors, repeated ones included.  ``None`` if there are none.

    All vectors must have one length and hold finite numbers (see :func:`usable`).
    """
    first = vectors.select(F.size(column)).first()
    if first is None:
        return None
    middle = centre(vectors, column, first[0])
    spread = covariance(vectors, column, middle)
    values, found = leading_components(spread, components)
    return Whitening(middle, values, found, float(np.trace(spread)))


def whiten(vectors: DataFrame, column: str, model: Whitening, into: str = "whitened") -> DataFrame:
    """Adds the whitened coordinates of each vector, in order of falling variance."""
    turn = (model.vectors / np.sqrt(model.values)[:, None]).T
    middle = model.middle

    def project(column: pa.Array) -> pa.Array:
        found = middle.centred(rows_of(column, len(turn))) @ turn
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(ends, found.ravel())

    return vectors.withColumn(into, arrow_udf(project, "array<double>")(column))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding and component: its whitened coordinate, with how much of the variance the component explains.

    Embeddings are taken in steps of 1/64, as whole numbers, so that sums over all of them
    are exact.  ``deviation`` is the squared distance from the mean, times the square of the
    number of vectors (NULL beyond a long); ``identity_error`` says how far the covariance of
    the result is from the identity.  NULL vectors and those with NULL or non-finite
    entries are left out, and components without variance too.
    """
    rows = usable(read_table(spark, tables_dir, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    rows = written(rows.select("vec_id", steps.alias("steps")), "vector-steps")
    model = fit_whitening(rows, "steps")
    if model is None or not len(model.values):
        empty = "0 AS component, 0L AS n, 0L AS deviation, 0D AS whitened, 0D AS explained, 0D AS identity_error"
        return rows.selectExpr("vec_id", *empty.split(", ")).where("false")
    done = whiten(rows, "steps", model)
    again = centre(done, "whitened", len(model.values))
    error = np.abs(covariance(done, "whitened", again) - np.eye(len(model.values))).max()
    count, sums = model.middle.count, model.middle.sums

    def deviations(column: pa.Array) -> pa.Array:
        away = rows_of(column, len(sums)) * count - sums
        fits = (away.astype(np.float64) ** 2).sum(1) < LARGEST_LONG
        return pa.array((away**2).sum(1), mask=~fits)

    shares = F.lit([float(v) for v in model.values / model.variance])
    deviation = arrow_udf(deviations, "bigint")("steps").alias("deviation")
    done = done.select("vec_id", deviation, "whitened").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return done.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
