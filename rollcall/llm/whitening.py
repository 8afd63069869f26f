"""Whitening of embeddings by an eigendecomposition that is kept up to date vector by vector.

Every partition keeps the spectrum of its own scatter matrix.  A vector changes that
matrix by one centred rank-one term, whose effect on the eigenvalues are the roots of
a secular equation; directions that the term does not touch, and all but one of
several equal eigenvalues, are deflated first.  Spectra of partitions are joined the
same way, one eigenpair at a time.  A last pass over the vectors projects the exact
covariance on the joined basis (Rayleigh-Ritz), which brings the components to double
precision whatever rounding the updates left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged, summed_arrays

#: Spectra that one task joins with another at a time.
FAN_IN = 8
#: Eigenvalues and weights smaller than this, relative to the largest eigenvalue, count as equal and as zero.
DEFLATED = 1e-15
#: Bisection alone would find a root to double precision in about as many steps.
MOST_STEPS = 60
SPECTRUM = "part long, n long, mean array<double>, roots array<double>, basis array<double>"


def secular_gaps(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots r of ``1 + sum(weights / (poles - r)) = 0`` for rising poles and positive weights.

    Returns the roots and the matrix ``poles[j] - roots[i]``, whose small entries are
    exact to rounding because each root is found as a distance from its nearest pole.
    """
    last = poles[-1] + weights.sum()
    right = np.append(poles[1:], last)
    middle = (poles + right) / 2
    at_middle = 1 + (weights / (poles - middle[:, None])).sum(axis=1)
    from_left = at_middle >= 0
    from_left[-1] = True
    origin = np.where(from_left, poles, right)
    apart = poles - origin[:, None]
    low, high = poles - origin, right - origin
    half = middle - origin
    low, high = np.where(at_middle < 0, half, low), np.where(at_middle < 0, high, half)
    pole_low, pole_high = poles - origin, right - origin
    at = (low + high) / 2
    before = np.tri(len(poles), dtype=bool)
    for _ in range(MOST_STEPS):
        gap = apart - at[:, None]
        terms = weights / gap
        value = 1 + terms.sum(axis=1)
        slopes = terms / gap
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Between its two poles the function is close to a constant plus one fraction for either pole.
        to_low, to_high = pole_low - at, pole_high - at
        part_low = np.where(before, slopes, 0).sum(axis=1) * to_low**2
        part_high = np.where(before, 0, slopes).sum(axis=1) * to_high**2
        flat = value - part_low / to_low - part_high / to_high
        a = flat * (to_low + to_high) + part_low + part_high
        b = to_low * to_high * value
        root = np.sqrt(np.maximum(a * a - 4 * b * flat, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = at + np.where(a <= 0, (a - root) / (2 * flat), 2 * b / (a + root))
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = np.abs(new - at) <= 4e-16 * np.abs(new)
        at = new
        if done.all():
            break
    return origin + at, apart - at[:, None]


@dataclass
class Spectrum:
    """Number of vectors, their mean, and eigenvalues and eigenvectors (columns) of their scatter matrix."""

    n: int
    mean: np.ndarray
    roots: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add_outer(self, vector: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``vector`` with itself to the matrix."""
        z = self.basis.T @ vector
        size = weight * (z @ z)
        if not size > 0:
            return
        scale = max(self.roots[-1], size)
        # Of equal eigenvalues, turn the basis so that only the first one meets the vector.
        starts = np.flatnonzero(np.diff(self.roots, prepend=-np.inf) > DEFLATED * scale)
        for lo, hi in zip(starts, np.append(starts[1:], len(z))):
            if hi - lo > 1:
                part = z[lo:hi].copy()
                length = np.linalg.norm(part)
                if length > 0:
                    mirror = part.copy()
                    mirror[0] += np.copysign(length, part[0])
                    mirror /= np.linalg.norm(mirror)
                    self.basis[:, lo:hi] -= 2 * np.outer(self.basis[:, lo:hi] @ mirror, mirror)
                    z[lo:hi] = 0
                    z[lo] = -np.copysign(length, part[0])
        live = np.flatnonzero(weight * z * z > DEFLATED * size)
        poles = self.roots[live]
        roots, gaps = secular_gaps(poles, weight * z[live]**2)
        # Weights for which these roots are exact keep the new eigenvectors orthogonal.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1)
        exact = np.sqrt(np.abs(np.prod(gaps / between, axis=0)))
        turn = np.copysign(exact, z[live]) / gaps
        turn /= np.linalg.norm(turn, axis=1, keepdims=True)
        self.basis[:, live] = self.basis[:, live] @ turn.T
        self.roots[live] = roots
        order = np.argsort(self.roots, kind="stable")
        self.roots, self.basis = self.roots[order], self.basis[:, order]

    def add_vectors(self, vector: np.ndarray, times: int) -> None:
        """Take in ``vector``, met ``times`` times."""
        away = vector - self.mean
        total = self.n + times
        if self.n:
            self.add_outer(away, self.n * times / total)
        self.mean = self.mean + away * (times / total)
        self.n = total

    def join(self, other: Spectrum) -> None:
        """Take in the vectors behind ``other``, one of its eigenpairs after the other."""
        away = other.mean - self.mean
        total = self.n + other.n
        for root, vector in zip(other.roots, other.basis.T):
            if root > 0:
                self.add_outer(vector, root)
        self.add_outer(away, self.n * other.n / total)
        self.mean = self.mean + away * (other.n / total)
        self.n = total

    def row(self, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int64()), "n": pa.array([self.n], pa.int64()), "mean": [self.mean.tolist()],
            "roots": [self.roots.tolist()], "basis": [self.basis.ravel().tolist()]})


def _read_spectra(table: pa.Table) -> Iterator[Spectrum]:
    for row in table.to_pylist():
        roots = np.array(row["roots"])
        yield Spectrum(row["n"], np.array(row["mean"]), roots, np.array(row["basis"]).reshape(len(roots), -1))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def joined_basis(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal basis close to the eigenvectors of the covariance of ``x``, an array column of ``vectors``."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for batch in batches:
            if batch.num_rows:
                distinct, times = np.unique(_matrix(batch.column("x"), width), axis=0, return_counts=True)
                for vector, n in zip(distinct.astype(float), times.tolist()):
                    spectrum.add_vectors(vector, n)
        if spectrum.n:
            yield spectrum.row(TaskContext.get().partitionId())

    def join(table: pa.Table) -> pa.Table:
        first, *others = _read_spectra(table)
        for other in others:
            first.join(other)
        return pa.Table.from_batches([first.row(table.column("part")[0].as_py())])

    spectra = staged(vectors.select("x").mapInArrow(update, SPECTRUM), "spectra")
    parts = spectra.agg(F.max("part")).first()[0] + 1
    while parts > 1:
        parts = -(-parts // FAN_IN)
        spectra = spectra.withColumn("part", F.col("part") % parts).groupBy("part").applyInArrow(join, SPECTRUM)
    return next(_read_spectra(spectra.toArrow())).basis


def _projected_scatter(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``basis.T @ scatter @ basis`` for the scatter matrix of ``x`` about its mean."""
    rank = basis.shape[1]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            placed = (_matrix(batch.column("x"), len(sums)) * n - sums) / n @ basis
            total += placed.T @ placed
        yield pa.RecordBatch.from_pydict({"entries": [total.ravel().tolist()]})

    return summed_arrays(vectors.select("x").mapInArrow(scatter, "entries array<double>"), "entries").reshape(rank, rank)


def _usable(vector: Column) -> Column:
    """The vector as doubles, null if it is empty or holds a null, NaN or infinite entry."""
    doubles = vector.cast("array<double>")
    finite = F.forall(doubles, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when((F.size(doubles) > 0) & finite, doubles)


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 32, scale: int = 64, shift: int = 1_000_000,
           keep: list[str] | None = None) -> DataFrame:
    """``doc``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` for every usable vector.

    Entries are read as the whole numbers ``floor(scale * c) + shift``, so sums over any
    number of vectors are exact.  ``whitened`` holds the vector's distance from the mean
    along each component in standard deviations, strongest component first, for at most
    ``components`` of them; a component is the same for all rows, its sign is arbitrary, and
    directions in which no vector differs are left out.  ``explained`` is each component's
    share of the variance, ``deviation`` the squared length of ``n`` times the distance from
    the mean, and ``identity_error`` how far the covariance of ``whitened`` is from the identity.

    Null and empty vectors and those with a null or non-finite entry are dropped, as are
    vectors shorter or longer than most (of equally common lengths the longest stays).
    Repeated rows count as often as they occur.  Without two different vectors there is
    no component and no row.
    """
    columns = vectors.columns if keep is None else keep
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), _usable(F.col(f"`{vector}`")).alias("c")).where("c is not null")
    rows = staged(rows.select("doc", F.transform("c", lambda c: F.floor(c * scale) + shift).cast("array<long>").alias("x")), "whole-vectors")
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = common
    rows = rows.where(F.size("x") == width)
    sums = summed_arrays(rows, "x")

    basis = joined_basis(rows, width)
    basis = np.linalg.qr(basis)[0]
    roots, turn = np.linalg.eigh(_projected_scatter(rows, n, sums, basis) / n)
    total = roots.sum()
    strongest = np.argsort(-roots, kind="stable")[:components]
    strongest = strongest[roots[strongest] > width * 1e-13 * max(total, 0)]
    if not len(strongest):
        return vectors.sparkSession.createDataFrame([], schema)
    filters = basis @ turn[:, strongest] / np.sqrt(roots[strongest])
    error = float(np.abs(_projected_scatter(rows, n, sums, filters) / n - np.eye(len(strongest))).max())
    explained = (roots[strongest] / total).tolist()

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def place(x: pa.Array) -> pa.Array:
        away = _matrix(x, width) * n - sums
        if (away.astype(float)**2).sum(axis=1).max(initial=0) >= 2**63:
            raise OverflowError("the squared deviation of a vector exceeds 64 bits")
        spots = away / n @ filters
        starts = np.arange(0, spots.size + 1, len(strongest), dtype=np.int32)
        return pa.StructArray.from_arrays([pa.array((away * away).sum(axis=1)), pa.ListArray.from_arrays(starts, spots.ravel())],
                                          ["deviation", "whitened"])

    return rows.withColumn("place", place("x")).select(
        "doc", F.lit(n).cast("long").alias("n"), "place.deviation", "place.whitened",
        F.array(*[F.lit(share) for share in explained]).alias("explained"), F.lit(error).alias("identity_error"))
