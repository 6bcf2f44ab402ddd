"""Whitening of embeddings with a covariance matrix found exactly, by polarisation.

Entries are first rounded down to whole steps, so that all sums are whole numbers.  Each task
adds up the squared centred values of every dimension and of the sum of every two dimensions.
The variance of a sum exceeds the variances of its parts by twice their covariance, so these
sums give the whole matrix.  Only they, one number for each two dimensions, reach the driver,
which finds the components there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches
from cellwright.session import new_output_path, table_path

#: Whole numbers of any size travel as four parts of so many bits, the last of them signed.
BITS = 42
#: Centred values below this can be squared and added up over a batch of ``ROWS`` rows in 64 bits.
SMALL, ROWS = 1 << 20, 1 << 16
#: Components with less than this part of all variance are rounding errors.
NO_VARIANCE = 1e-12
SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_sums(vectors: DataFrame, add_up: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum, over all batches of vectors, of what ``add_up`` makes of each, as Python integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                own = add_up(matrix(batch.column(0).slice(at, ROWS))).astype(object)
                total = own if total is None else total + own
        if total is not None:
            yield {"place": np.arange(len(total)), **{f"part{k}": [(v >> BITS * k) & ((1 << BITS) - 1) if k < 3 else v >> BITS * k for v in total]
                                                     for k in range(4)}}

    parts = map_batches(vectors, run, "place int, part0 long, part1 long, part2 long, part3 long")
    rows = parts.groupBy("place").agg(*(F.sum(f"part{k}") for k in range(4))).orderBy("place").collect()
    return np.array([sum(row[k + 1] << BITS * k for k in range(4)) for row in rows], dtype=object)


def _sums(x: np.ndarray) -> np.ndarray:
    """Sum of every dimension; both halves of the numbers are added up apart, so none overflows."""
    return (x >> 32).sum(axis=0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(axis=0)


def _centred(x: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Distances from whole means, as 64-bit integers where their squares can be added up as such."""
    near = max(abs(int(x.max())), abs(int(x.min())), *map(abs, means)) < SMALL // 2
    return x - means.astype(np.int64) if near else x.astype(object) - means


def _polarised_squares(x: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of the sum of each dimension with each after it."""
    c = _centred(x, means)
    sums = [(c * c).sum(axis=0)]
    for i in range(c.shape[1] - 1):
        both = c[:, i + 1:] + c[:, i:i + 1]
        sums.append((both * both).sum(axis=0))
    return np.concatenate(sums)


@dataclass
class Whitening:
    """Means and leading components of ``n`` vectors.

    The mean of each dimension is ``means + rests / n``, both whole numbers; ``axes`` are the
    components as columns, ``values`` their variances, null where there is none.
    """

    n: int
    means: np.ndarray
    rests: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Each vector's place along every component, in standard deviations."""
        c = _centred(x, self.means).astype(float) - (self.rests / self.n).astype(float)
        return c @ self.axes / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * x - sum of x) squared; null if a long can't hold it."""
        c = _centred(x, self.means)
        cross = (c * self.rests).sum(axis=1) if self.n >= SMALL else c @ self.rests.astype(np.int64)
        exact = (c * c).sum(axis=1).astype(object) * self.n**2 - 2 * self.n * cross.astype(object) + int((self.rests**2).sum())
        return [v if v < 1 << 63 else None for v in exact]


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Components of the covariance of all rows, of which there must be one at least."""
    n = vectors.count()
    sums = _exact_sums(vectors, _sums)
    means = sums // n
    rests = sums - n * means
    squares = _exact_sums(vectors, lambda x: _polarised_squares(x, means))
    # n * n times a variance: what centring on whole means adds is taken off again
    dims = len(sums)
    own = n * squares[:dims] - rests**2
    first, second = np.triu_indices(dims, 1)
    double = n * squares[dims:] - (rests[first] + rests[second])**2 - own[first] - own[second]
    covariance = np.zeros((dims, dims))
    covariance[np.diag_indices(dims)] = own / n**2
    covariance[first, second] = covariance[second, first] = double / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    total = np.trace(covariance)
    values = np.where(values > NO_VARIANCE * total, values, np.nan)
    return Whitening(n, means, rests, axes, values, np.nan_to_num(values / total) if total else np.zeros(len(values)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = len(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            w = model.whitened(matrix(batch.column(0)))
            yield {"place": np.arange(size * (size + 1)), "sum": np.concatenate([(w.T @ w).ravel(), w.sum(axis=0)])}

    rows = map_batches(vectors, run, "place int, sum double").groupBy("place").agg(F.sum("sum")).orderBy("place").collect()
    means = np.array([row[1] for row in rows]) / model.n
    covariance = means[:size * size].reshape(size, size) - np.outer(means[size * size:], means[size * size:])
    return float(np.nanmax(np.abs(covariance - np.eye(size)), initial=0.0))


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = 4, steps: int = 256) -> DataFrame:
    """Place of every vector along the leading components of all distinct ones, in standard deviations.

    An entry c counts as the whole number x = floor(steps * c), and each distinct vector of these
    counts once.  Returns a row for each vector and component: ``vec_id``, ``component`` from 1 by
    falling variance, ``n`` distinct vectors, ``deviation`` (sum over dimensions of (n * x - sum of
    x) squared), ``whitened``, ``explained`` (the component's part of all variance) and
    ``identity_error``, how far the covariance of ``whitened`` is from the identity.

    Null vectors and those with null or non-finite entries are left out, and so are those of
    another length than most.  ``whitened`` is null along components without variance, as when
    all vectors are equal, ``deviation`` where a long can't hold it.
    """
    spark, folder = df.sparkSession, new_output_path(df.sparkSession, "whitening")
    vector = F.col(vector_col)
    usable = vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * float(steps)))
    df.filter(usable).select(F.col(id_col).alias("vec_id"), whole.alias("x")).write.parquet(f"{folder}/all")
    every = spark.read.parquet(f"{folder}/all")
    kind, length = dict(every.dtypes)["vec_id"], F.size("x").alias("length")
    usual = every.groupBy(length).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return spark.createDataFrame([], f"vec_id {kind}, {SCHEMA}")
    every = every.filter(length == usual.length)
    every.select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    model = fit_whitening(distinct, components)
    error = identity_error(distinct, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x, size = matrix(part.column(1)), len(model.values)
                rows = np.repeat(np.arange(len(x)), size)
                yield {"vec_id": part.column(0).take(pa.array(rows)), "component": np.tile(np.arange(1, size + 1), len(x)),
                       "n": np.full(len(rows), model.n), "deviation": pa.array(model.deviations(x), pa.int64()).take(pa.array(rows)),
                       "whitened": pa.array(model.whitened(x).ravel(), from_pandas=True), "explained": np.tile(model.explained, len(x)),
                       "identity_error": np.full(len(rows), error)}

    return map_batches(every, run, f"vec_id {kind}, {SCHEMA}")


def whiten_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding of the corpus along its four leading components."""
    return whiten(spark.read.parquet(table_path(sf_dir, "embeddings")), "vec_id", "embedding")
