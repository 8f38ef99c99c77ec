"""Whitening of embeddings by an eigendecomposition that grows with the data.

Every task keeps the spectrum of the vectors it has seen and adds each further one as a
centred rank-one update. The spectra of all tasks are combined in the same way. The result is
then refined on all vectors by the Rayleigh-Ritz method until the whitened vectors have the
identity as their covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.vectors import matrix
from polarity.llm.workspace import Workspace, slices

#: Partial results that one task combines, and the error at which refinement ends.
FAN_IN, PRECISION, MOST_ROUNDS = 16, 1e-9, 8

_EPS = np.finfo(float).eps
_PARTIAL = "part long, rows double, mean array<double>, values array<double>, basis array<double>"


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The roots of ``1 + sum(weights / (poles - root))``, as ``poles[j] - roots[i]``.

    ``poles`` ascend strictly and ``weights`` are positive, so one root lies above each pole and
    below the next. All are sought together, each measured from the pole next to it so that no
    digits are lost. Steps come from a function with two poles that fits the sums on either
    side; where one leaves the known bounds, these are halved instead.
    """
    size = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    gaps = above - poles
    middle = 1 + (1 / (poles - (poles + gaps / 2)[:, None])) @ weights
    near_lower = middle > 0
    near_lower[-1] = True
    origin = np.where(near_lower, poles, above)
    shifted = poles - origin[:, None]
    low, high = np.where(near_lower, 0, -gaps / 2), np.where(near_lower, gaps / 2, 0)
    if middle[-1] <= 0:
        low[-1], high[-1] = gaps[-1] / 2, gaps[-1]
    elif size == 1:
        high[-1] = gaps[-1]
    lower, upper = poles - origin, above - origin
    below = np.tri(size) * weights
    root = (low + high) / 2
    for _ in range(60):
        inverse = 1 / (shifted - root[:, None])
        value, lower_sum = 1 + inverse @ weights, np.einsum("ij,ij->i", inverse, below)
        done = np.abs(value) <= 8 * _EPS * size * (value - 2 * lower_sum)
        if done.all():
            break
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        inverse *= inverse
        left = np.einsum("ij,ij->i", inverse, below)
        right = inverse @ weights - left
        to_lower, to_upper = lower - root, upper - root
        with np.errstate(all="ignore"):
            both = to_lower * to_upper
            a = (to_lower + to_upper) * value - both * (left + right)
            b, c = both * value, value - to_lower * left - to_upper * right
            square = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - square) / (2 * c), 2 * b / (a + square))
            step[-1] = to_lower[-1] * (1 + to_lower[-1] * left[-1] / (value[-1] - to_lower[-1] * left[-1]))
            moved = root + step
        inside = (moved > low) & (moved < high)
        root = np.where(done, root, np.where(inside, moved, (low + high) / 2))
    return shifted - root[:, None]


@dataclass
class Spectrum:
    """Number, mean, and eigenvalues and eigenvectors (columns) of the scatter of some rows."""

    rows: float
    mean: np.ndarray
    values: np.ndarray = field(default=None)
    basis: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.values is None:
            self.values, self.basis = np.zeros(len(self.mean)), np.eye(len(self.mean))

    def add(self, row: np.ndarray) -> None:
        """Add one row, centred on the mean so far."""
        apart = row - self.mean
        self.update(apart, self.rows / (self.rows + 1))
        self.rows += 1
        self.mean = self.mean + apart / self.rows

    def merge(self, other: Spectrum) -> None:
        """Add the rows of another spectrum, one of its directions after the other."""
        for value, direction in zip(other.values, other.basis.T, strict=True):
            self.update(direction, value)
        apart, rows = other.mean - self.mean, self.rows + other.rows
        self.update(apart, self.rows * other.rows / rows)
        self.rows, self.mean = rows, self.mean + apart * (other.rows / rows)

    def update(self, direction: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``direction`` with itself."""
        size = weight * (direction @ direction)
        if not size > 0:
            return
        part = np.sqrt(weight) * (direction @ self.basis)
        scale = self.values[-1] + size
        # Directions with equal eigenvalues are turned so that only one of them is concerned.
        equal = np.flatnonzero(np.diff(self.values) <= 8 * _EPS * scale)
        if len(equal):
            for group in np.split(equal, np.flatnonzero(np.diff(equal) > 1) + 1):
                own = slice(group[0], group[-1] + 2)
                mirror = part[own].copy()
                length = np.sqrt(mirror @ mirror)
                sign = -1.0 if mirror[-1] > 0 else 1.0
                mirror[-1] -= sign * length
                if mirror @ mirror > 0:
                    turned = self.basis[:, own] @ mirror
                    self.basis[:, own] -= np.outer(turned, mirror * (2 / (mirror @ mirror)))
                part[own] = 0
                part[own.stop - 1] = sign * length
        concerned = np.flatnonzero(np.abs(part) * np.sqrt(size) > 8 * _EPS * scale)
        if not len(concerned):
            return
        poles, part = self.values[concerned], part[concerned]
        distance = _secular_roots(poles, part**2)  # [root, pole]
        # The update whose exact roots these are; it keeps the new directions orthogonal.
        gaps = poles - poles[:, None]
        np.fill_diagonal(gaps, -1)
        exact = np.sqrt(np.abs(np.prod(distance / gaps, axis=0)))
        turn = np.copysign(exact, part) / distance
        turn /= np.sqrt((turn**2).sum(1, keepdims=True))
        self.values[concerned] = poles - np.diag(distance)
        self.basis[:, concerned] = self.basis[:, concerned] @ turn.T
        if (np.diff(self.values) < 0).any():
            order = np.argsort(self.values, kind="stable")
            self.values, self.basis = self.values[order], self.basis[:, order]


@dataclass
class Whitening:
    """``components`` are unit eigenvectors (columns) of the covariance by falling eigenvalue.

    ``error`` is the largest entry of the whitened vectors' covariance minus the identity, as
    measured on all of them.
    """

    rows: int
    mean: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    error: float


def _partial(part: int, state: Spectrum) -> pa.RecordBatch:
    row = {"part": part, "rows": state.rows, "mean": state.mean, "values": state.values, "basis": state.basis.ravel()}
    kinds = [pa.int64(), pa.float64(), *[pa.list_(pa.float64())] * 3]
    return pa.RecordBatch.from_arrays(
        [pa.array([value], kind) for value, kind in zip(row.values(), kinds, strict=True)], list(row)
    )


def _states(table: pa.Table | pa.RecordBatch) -> Iterator[Spectrum]:
    for row in range(table.num_rows):
        rows, mean, values, basis = (table.column(at)[row] for at in range(1, 5))
        mean = np.array(mean.values)
        yield Spectrum(rows.as_py(), mean, np.array(values.values), np.array(basis.values).reshape(-1, len(mean)))


def _over_tasks(
    work: Workspace,
    vectors: DataFrame,
    summarize: Callable[[Iterable[np.ndarray]], Spectrum | None],
    combine: Callable[[Spectrum, Spectrum], None],
) -> Spectrum | None:
    """One summary of all vectors: first of each task, then of up to 16 summaries each."""

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = summarize(matrix(batch.column(0)) for batch in slices(batches))
        if state is not None:
            yield _partial(TaskContext.get().partitionId(), state)

    def together(table: pa.Table) -> pa.Table:
        states = _states(table.sort_by("part"))
        total = next(states)
        for state in states:
            combine(total, state)
        return pa.Table.from_batches([_partial(table.column(0)[0].as_py(), total)])

    partial = work.keep(vectors.mapInArrow(within_task, _PARTIAL))
    while partial.count() > 1:
        dealt = partial.withColumn("part", F.floor(F.col("part") / FAN_IN))
        partial, before = work.keep(dealt.groupBy("part").applyInArrow(together, _PARTIAL)), partial
        work.drop(before)
    rows = partial.toArrow()
    return next(_states(rows)) if rows.num_rows else None


def _spectrum(blocks: Iterable[np.ndarray]) -> Spectrum | None:
    state = None
    for block in blocks:
        for row in block:
            if state is None:
                state = Spectrum(0.0, np.zeros(len(row)))
                state.mean = row.copy()
            state.add(row)
    return state


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """Learn the whitening of all vectors in ``column``, equally long arrays of finite numbers.

    Directions without variance cannot be whitened and are left out, so there may be fewer
    ``components``, or none if all vectors are equal. Without vectors the result is None. What a
    task or the driver holds depends on the length of the vectors, not on their number.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    only = vectors.select(F.col(column).cast("array<double>"))
    found = _over_tasks(work, only, _spectrum, Spectrum.merge)
    if found is None:
        return None

    def add(total: Spectrum, other: Spectrum) -> None:
        share = other.rows / (total.rows + other.rows)
        total.mean = total.mean + (other.mean - total.mean) * share
        total.rows, total.basis = total.rows + other.rows, total.basis + other.basis

    def average(blocks: Iterable[np.ndarray]) -> Spectrum | None:
        total = None
        for block in blocks:
            shift = block[0]
            own = Spectrum(len(block), shift + (block - shift).mean(0))
            total = own if total is None else total
            if total is not own:
                add(total, own)
        return total

    mean = _over_tasks(work, only, average, add).mean
    basis, values = found.basis[:, ::-1], found.values[::-1] / found.rows
    for turn in range(MOST_ROUNDS):
        basis = np.linalg.qr(basis)[0]

        def scatter(blocks: Iterable[np.ndarray], basis: np.ndarray = basis) -> Spectrum | None:
            total, rows = np.zeros_like(basis), 0
            for block in blocks:
                projected = (block - mean) @ basis
                total, rows = total + projected.T @ projected, rows + len(block)
            return Spectrum(rows, mean, np.zeros(0), total) if rows else None

        seen = _over_tasks(work, only, scatter, add)
        covariance = seen.basis / seen.rows
        kept = values > len(values) * _EPS * max(values[0], 0)
        kept &= np.arange(len(values)) < components
        spread = np.sqrt(values[kept])
        error = np.abs(covariance[np.ix_(kept, kept)] / np.outer(spread, spread) - np.eye(kept.sum())).max(initial=0)
        if turn and error <= PRECISION:
            break
        values, turned = (part[..., ::-1] for part in np.linalg.eigh((covariance + covariance.T) / 2))
        basis = basis @ turned
    total = np.trace(covariance)
    return Whitening(int(seen.rows), mean, values[kept], basis[:, kept], values[kept] / total, float(error))


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: each vector of ``column``, centred, along the components
    and scaled to unit variance. A column of that name is replaced; all others stay."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = (matrix(batch.column(batch.num_columns - 1)) - model.mean) @ model.components
            rows = rows / np.sqrt(model.values)
            bounds = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            whitened = pa.ListArray.from_arrays(bounds, pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whitened], batch.schema.names)

    kept = vectors.drop("whitened") if column != "whitened" else vectors
    given = kept.select("*", F.col(column).cast("array<double>").alias("whitened"))
    return given.mapInArrow(project, given.schema)
