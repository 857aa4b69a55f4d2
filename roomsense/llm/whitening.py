"""Whitening of embeddings by shifted Cholesky QR.

Vectors are put on a grid of integers, so that their number, sums and deviations are exact
however the rows are split.  The centred rows A are then factored into A = Q R without ever
being in one place: each pass adds up the Gram matrix of the rows in parallel, takes its
Cholesky factor (the first time with a small shift, which keeps it positive definite), and
the next pass solves the rows against it.  After a few passes the rows are orthonormal to
machine precision, and the product of the factors is R.  Its singular values and right
singular vectors are those of A: the principal components and their variances.

Only matrices of (dimensions x dimensions) reach the driver or the tasks.

Defined results: a vector that is null or empty, or holds a null, a non-finite entry or one
too large for the grid, takes no part, nor does one whose length is not the most frequent
(the longer of two equally frequent ones counts); repeated rows count each; directions
without variance have no component; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.common import read_corpus

COMPONENTS = 32
#: Grid steps in a unit, and the step that zero falls on.
STEPS, ZERO_STEP = 64, 1_000_000
#: Steps beyond this are too large to be added up exactly.
LARGEST_STEP = 2.0**44
#: Passes after which rows count as orthonormal; three do for full rank, more help nearly dependent dimensions.
MAX_PASSES = 6
#: Standard deviations below this share of the largest one are rounding errors.
LEAST_SPREAD = 1e-9
ROWS_TOGETHER = 4096


@dataclass
class Whitening:
    """Exact sums over ``n`` vectors on the grid, and the components found."""

    n: int
    sums: list[int]
    factors: list[np.ndarray] = field(default_factory=list)
    directions: np.ndarray | None = None
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0

    def __post_init__(self) -> None:
        if self.directions is None:
            self.directions = np.zeros((len(self.sums), 0))

    def scaled_deviations(self, grid: np.ndarray) -> np.ndarray:
        """``n * grid - sums``, exact: in Python's integers where 64 bits may not do."""
        largest = int(np.abs(grid).max(initial=0))
        if self.n * largest + max(map(abs, self.sums)) < 1 << 62:
            return self.n * grid - np.array(self.sums, np.int64)
        return self.n * grid.astype(object) - np.array(self.sums, object)

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return self.scaled_deviations(grid).astype(np.float64) / self.n

    def orthogonalised(self, grid: np.ndarray) -> np.ndarray:
        """Centred rows solved against the triangular factors found so far."""
        rows = self.centred(grid)
        for factor in self.factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.directions / np.sqrt(self.variances)

    def squared_deviations(self, grid: np.ndarray) -> list[int]:
        """Sum over dimensions of the squared scaled deviations, exact."""
        rows = self.scaled_deviations(grid)
        if rows.dtype != object and int(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] >= 1 << 63:
            rows = rows.astype(object)
        return (rows * rows).sum(axis=1).tolist()


def grid_rows(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows that take part, and their entries on the grid as 64-bit integers."""
    places = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False)
                            .to_numpy(zero_copy_only=False))
    entries = pc.list_flatten(vectors.take(pa.array(places))).cast(pa.float64())
    entries = pc.fill_null(entries, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    with np.errstate(over="ignore", invalid="ignore"):
        grid = np.floor(STEPS * entries)
        usable = (np.abs(grid) < LARGEST_STEP).all(axis=1)
    return places[usable], grid[usable].astype(np.int64) + ZERO_STEP


def added_up(rows: DataFrame, column: str, dimensions: int, table, kind: str) -> dict[int, float]:
    """Sums over all rows of what ``table`` makes of a block of grid rows, by place in its result.

    A task sends one sum for each place, and Spark merges the tasks' sums.
    """
    def of_task(batches):
        total = None
        for batch in batches:
            grid = grid_rows(batch.column(0), dimensions)[1]
            for first in range(0, len(grid), ROWS_TOGETHER):
                found = table(grid[first:first + ROWS_TOGETHER])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    parts = rows.select(F.col(column)).mapInArrow(of_task, f"place long, part {kind}")
    # Sums of 64-bit integers may need more digits than a task's share.
    total = F.sum(F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part"))
    return {row["place"]: row["total"] for row in parts.groupBy("place").agg(total.alias("total")).collect()}


def gram_matrix(rows: DataFrame, column: str, dimensions: int, change) -> np.ndarray:
    """Gram matrix of all rows after ``change``; only its upper half is sent."""
    size = change(np.zeros((1, dimensions), np.int64)).shape[1]
    upper = np.triu_indices(size)

    def products(grid: np.ndarray) -> np.ndarray:
        changed = change(grid)
        return (changed.T @ changed)[upper]

    found = added_up(rows, column, dimensions, products, "double")
    gram = np.zeros((size, size))
    gram[upper] = [found[place] for place in range(len(upper[0]))]
    return np.triu(gram) + np.triu(gram, 1).T


def fit_whitening(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Principal components of all vectors in ``column``; None if there are none."""
    lengths = rows.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return None
    dimensions = common["length"]
    found = added_up(rows, column, dimensions,
                     lambda grid: np.append(grid.sum(axis=0), len(grid)), "long")
    if not found.get(dimensions):
        return None
    model = Whitening(int(found[dimensions]), [int(found[place]) for place in range(dimensions)])
    for _ in range(MAX_PASSES):
        gram = gram_matrix(rows, column, dimensions, model.orthogonalised)
        if model.factors and np.abs(gram - np.eye(dimensions)).max() < 1e-13 * dimensions:
            break
        if not gram.any():
            return model
        # The shift is far below what double precision tells apart, but lifts rounding errors above zero.
        shift = 11 * dimensions * (dimensions + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
        try:
            factor = np.linalg.cholesky(gram if model.factors else gram + shift * np.eye(dimensions)).T
        except np.linalg.LinAlgError:
            factor = np.linalg.cholesky(gram + shift * np.eye(dimensions)).T
        model.factors.append(factor)
    product = np.eye(dimensions)
    for factor in model.factors:
        product = factor @ product
    _, spreads, directions = np.linalg.svd(product)
    varied = int((spreads > LEAST_SPREAD * spreads[0]).sum())
    model.explained = (spreads**2 / (spreads**2).sum())[:min(varied, components)]
    model.directions = directions[:min(varied, components)].T
    model.variances = spreads[:min(varied, components)] ** 2 / model.n
    covariance = gram_matrix(rows, column, dimensions, model.whitened) / model.n
    model.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return model


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Rows (key, deviation, whitened) of the vectors that take part.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared;
    ``whitened`` has a value for each component.
    """
    dimensions = len(model.sums)

    def changed(batches):
        for batch in batches:
            places, grid = grid_rows(batch.column(1), dimensions)
            values = model.whitened(grid)
            ends = np.arange(len(grid) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)),
                 pa.array([Decimal(value) for value in model.squared_deviations(grid)], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                [key, "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, column).mapInArrow(changed, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the leading principal components, scaled to unit variance."""
    rows = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(rows)
    if model is None:
        model, rows = Whitening(1, [0]), rows.limit(0)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    values = whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return values.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long"), "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
