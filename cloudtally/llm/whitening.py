"""Whitened embeddings from an incremental eigendecomposition.

Vectors are fixed-point whole numbers, so their count, sums and deviations are
exact.  The covariance itself is never built from raw products:

1. each task keeps the eigenvalues and eigenvectors of the scatter of the rows it
   has read.  A row adds a centred rank-one term, whose new eigenvalues are the
   roots of a secular equation; directions that the term leaves alone, or that
   share an eigenvalue, are deflated first;
2. the tasks' spectra are combined a few at a time, one eigenpair of one of them
   after another as a rank-one term of the other;
3. a last pass over the rows takes the covariance in the basis found (Rayleigh
   and Ritz), whose small eigenproblem removes what the updates have rounded.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.session import new_run_dir

COMPONENTS = 8
COMBINED_AT_ONCE = 16
STEPS = 40  # a bound on the iterations for a root; about six are needed
CLOSE = 1e-4  # a root's error falls with the square of its last step
NEGLIGIBLE = 1e-14
ROWS_BETWEEN_CLEANUPS = 2000


def _rational_root(c: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The root of ``c x^2 - a x + b`` between the two poles that the equation was fitted to."""
    root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
    falling = a <= 0
    return np.where(falling, a - root, 2 * b) / np.where(falling, 2 * c, a + root)


def secular_roots(values: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(values) + z z'`` for rising distinct ``values`` and ``squares = z * z > 0``.

    They are the roots of ``1 + sum(squares / (values - x))``, one above each value.
    Returns ``values[j] - root[i]`` for all pairs, free of cancellation, and the
    roots.  Each step fits the equation with the two poles around a root, the
    nearer one with its true weight; steps that leave the root's bounds halve them.
    """
    poles = values[None, :] - values[:, None]
    room = np.append(values[1:] - values[:-1], squares.sum())  # the last root lies at most the whole term above its pole
    behind = np.append(squares[1:], 0.0)
    low, high, at = np.zeros(len(values)), room, room / 2
    rest = 1 + (1 / (poles - at[:, None])) @ squares + (squares - behind) / at  # without the two nearest poles
    first = _rational_root(rest, rest * room + squares + behind, squares * room)
    at = np.where((first > 0) & (first < room), first, at)
    for _ in range(STEPS):
        inverse = 1 / (poles - at[:, None])
        total = 1 + inverse @ squares
        inverse *= inverse
        slope = inverse @ squares
        negative = total < 0
        low, high = np.where(negative, at, low), np.where(negative, high, at)
        near, far = -at, room - at
        both = near * far
        c = np.where(at <= far, total - far * slope + room * squares / (at * at),
                     total - near * slope - room * behind / (far * far))
        new = at + _rational_root(c, (near + far) * total - both * slope, both * total)
        new = np.where((new >= low) & (new <= high) & (new > 0) & (new < room), new, (low + high) / 2)
        close = (np.abs(new - at) <= CLOSE * np.minimum(new, room - new) + 1e-15 * room).all()
        at = new
        if close:
            break
    return poles - at[:, None], values + at


@dataclass
class Spectrum:
    """Rows read so far: their number, exact sums, mean, and the eigenvalues and eigenvectors of their scatter."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray  # rising
    vectors: np.ndarray  # in columns

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, row: np.ndarray) -> None:
        """Read one row: a rank-one term along its difference from the mean."""
        apart = row - self.mean
        self.sums += row
        self.count += 1
        self.mean += apart / self.count
        if self.count > 1:
            self.add_term(apart * np.sqrt((self.count - 1) / self.count))
        if self.count % ROWS_BETWEEN_CLEANUPS == 0:
            self.vectors = np.linalg.qr(self.vectors)[0]  # rounding slowly turns the directions towards each other

    def add_term(self, term: np.ndarray) -> None:
        """Add ``term term'`` to the scatter."""
        z, values = term @ self.vectors, self.values
        size = float(z @ z)
        scale = max(size, float(values[-1]))
        if size <= NEGLIGIBLE * scale:
            return
        # Directions with one eigenvalue are turned so that the term touches one of them only.
        edges = np.flatnonzero(np.diff(values) > NEGLIGIBLE * scale) + 1
        if len(edges) < len(values) - 1:
            for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), len(values)]):
                if end - begin > 1:
                    mirror = z[begin:end].copy()
                    length = np.sqrt(mirror @ mirror)
                    mirror[-1] += np.copysign(length, mirror[-1])
                    norm = mirror @ mirror
                    if norm > 0:
                        part = self.vectors[:, begin:end]
                        part -= np.outer(part @ mirror, mirror * (2 / norm))
                        z[begin:end] = 0
                        z[end - 1] = -np.copysign(length, mirror[-1])
        touched = np.flatnonzero(z * z > NEGLIGIBLE * NEGLIGIBLE * scale)
        gaps, roots = secular_roots(values[touched], z[touched] ** 2)
        turn = z[touched] / gaps
        turn /= np.sqrt(np.einsum("ij,ij->i", turn, turn))[:, None]
        if len(touched) == len(values):
            self.values, self.vectors = roots, self.vectors @ turn.T
            return
        values, vectors = values.copy(), self.vectors
        values[touched] = roots
        vectors[:, touched] = vectors[:, touched] @ turn.T
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def combine(self, other: Spectrum) -> None:
        """Take in another spectrum, one eigenpair after another."""
        total = self.count + other.count
        apart = other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T):
            if value > NEGLIGIBLE * other.values[-1]:
                self.add_term(vector * np.sqrt(value))
        self.add_term(apart * np.sqrt(self.count * (other.count / total)))
        self.mean = self.mean + apart * (other.count / total)
        self.sums = self.sums + other.sums
        self.count = total
        self.vectors = np.linalg.qr(self.vectors)[0]


@dataclass
class Products:
    """Summed products of every pair of columns of centred rows."""

    count: int
    sums: np.ndarray

    def combine(self, other: Products) -> None:
        self.count += other.count
        self.sums = self.sums + other.sums


def _by_length(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a batch as one matrix for each length."""
    lengths = pc.list_value_length(column)
    for length in pc.unique(lengths).to_pylist():
        if length:
            yield column.filter(pc.equal(lengths, length)).flatten().to_numpy().reshape(-1, length)


def _summary(vectors: DataFrame, read: Callable[[Iterator[np.ndarray]], dict[int, object]]) -> object | None:
    """What ``read`` makes of each task's matrices, combined over all tasks; of several lengths the most frequent.

    Tasks' parts are written, then combined a few at a time, so no task and not
    the driver holds more than a few of them.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = read(matrix for batch in batches for matrix in _by_length(batch["vector"]))
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {"part": [task] * len(made), "length": list(made), "state": [pickle.dumps(m) for m in made.values()]},
            pa.schema([("part", pa.int64()), ("length", pa.int64()), ("state", pa.binary())]))

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        whole, *others = map(pickle.loads, parts["state"])
        for other in others:
            whole.combine(other)
        return pd.DataFrame({"part": [parts["part"].iloc[0] // COMBINED_AT_ONCE], "length": parts["length"].iloc[:1],
                             "state": [pickle.dumps(whole)]})

    spark, schema = vectors.sparkSession, "part long, length long, state binary"
    folder = new_run_dir(spark, "spectra")
    vectors.select("vector").mapInArrow(first, schema).write.parquet(folder)
    parts = spark.read.schema(schema).parquet(folder)
    left = 1 + (parts.agg(F.max("part")).first()[0] or 0)
    while True:
        parts = parts.groupBy("length", F.expr(f"part div {COMBINED_AT_ONCE}")).applyInPandas(
            lambda parts: merge(parts), schema)
        left = -(-left // COMBINED_AT_ONCE)
        if left == 1:
            break
    found = [pickle.loads(row["state"]) for row in parts.select("state").toLocalIterator()]
    return max(found, key=lambda state: (state.count, -state.sums.shape[0]), default=None)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector along the greatest principal components, each scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector``, a list of whole numbers.  Returns a
    row for each vector and component, numbered from 1 by falling eigenvalue:
    ``vec_id, component, n`` (vectors in all), ``deviation`` (the sum over the
    entries of ``(n * x - sum)^2``, NULL beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``
    (the largest entry of the whitened rows' covariance less the identity).

    Vectors that are NULL, empty or not of the most frequent length have no rows.
    Components without variance are left out, so vectors that are all equal, and
    an empty table, give no rows.  Rows that repeat a ``vec_id`` count one by one.
    Other columns are not read.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))

    def spectra(matrices: Iterator[np.ndarray]) -> dict[int, Spectrum]:
        found: dict[int, Spectrum] = {}
        for matrix in matrices:
            spectrum = found.setdefault(matrix.shape[1], Spectrum.empty(matrix.shape[1]))
            for row in matrix:
                spectrum.add(row)
        return found

    spectrum = _summary(vectors, spectra)
    if spectrum is None:
        return vectors.sparkSession.createDataFrame([], schema)
    count, sums = spectrum.count, spectrum.sums
    vectors = vectors.filter(F.size("vector") == len(sums))

    def products(directions: np.ndarray) -> np.ndarray:
        """The covariance of all rows along some directions."""
        def read(matrices: Iterator[np.ndarray]) -> dict[int, Products]:
            total = np.zeros((directions.shape[1],) * 2)
            for matrix in matrices:
                along = ((count * matrix - sums) / count) @ directions
                total += along.T @ along
            return {len(sums): Products(1, total)}

        return _summary(vectors, read).sums / count

    values, turn = np.linalg.eigh(products(spectrum.vectors))
    kept = [i for i in range(len(values))[::-1] if values[i] > 1e-12 * values[-1]][:components]
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    directions = (spectrum.vectors @ turn)[:, kept] / np.sqrt(values[kept])
    explained = values[kept] / values.sum()
    error = float(np.abs(products(directions) - np.eye(len(kept))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = count * batch["vector"].flatten().to_numpy().reshape(-1, len(sums)) - sums
            rows, each = len(apart), len(kept)
            too_large = np.square(apart, dtype=float).sum(1) > 9.2e18
            yield pa.record_batch([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), each))),
                pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * each, count)),
                pa.array(np.repeat((apart * apart).sum(1), each), mask=np.repeat(too_large, each)),
                pa.array(((apart / count) @ directions).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * each, error)),
            ], names=[column.split()[0] for column in schema.split(", ")])

    return vectors.mapInArrow(project, schema)
