"""Whitened leading components of embeddings, the same for all rows.

Each entry becomes a whole number on a grid of ``1/GRID``, so equal vectors are
equal exactly and copies count once. The covariance of the distinct vectors is summed
in the tasks, centred first, and only its cells, as many as the square of the
vectors' width, reach the driver. ``spectrum`` finds its leading eigenvectors there, and every
row is projected on them in one more pass.

Rows take no part if their vector is null, empty, has a null or non-finite entry, or is of
another length than most. Repeated rows each get their result. Components without
variance can't be whitened and are left out, so a table of fewer than two distinct vectors
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.spectrum import leading_eigenpairs
from cardlake.session import scratch_dir

#: Steps of the grid in one unit.
GRID = 256


def on_grid(vector: Column) -> Column:
    """Whole numbers for the entries of a vector; null where one of them is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(entries, lambda c: F.floor(c * GRID).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, width: int, value) -> np.ndarray:
    """Sum over all tasks of the array that ``value`` gives for a matrix of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((value(matrix(batch.column("x")).astype(float)) for batch in batches if len(batch)), np.zeros(()))
        if total.ndim:
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells)), pa.int32()), pa.array(cells)], names=["cell", "value"])

    cells = rows.select("x").mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(width)
    for r in cells.collect():
        out[r["cell"]] = r["value"]
    return out


@dataclass
class Whitening:
    """Number and per-dimension sums of the distinct vectors, eigenvalues, eigenvectors as rows and the trace."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Components of each vector, with unit variance over the distinct vectors."""
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.vectors.T / np.sqrt(self.values)


def fit(distinct: DataFrame, components: int) -> Whitening:
    """Learn from distinct vectors ``x`` of one length, each once."""
    n = distinct.count()
    if not n:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    width = distinct.select(F.size("x")).first()[0]
    totals = distinct.select(*[F.sum(F.col("x")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(width)]).first()
    mean = np.array([int(s) / n for s in totals])
    spread = _summed(distinct, width * width, lambda x: (x - mean).T @ (x - mean)).reshape(width, width) / n
    values, vectors = leading_eigenpairs((spread + spread.T) / 2, components)
    kept = values > width * np.finfo(float).eps * np.trace(spread)
    return Whitening(n, [int(s) for s in totals], values[kept], vectors[kept], float(np.trace(spread)))


def whiten(table: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable row and leading component, numbered from 1 by falling variance.

    ``whitened`` is the component's value, ``explained`` its share of all variance, ``n`` the number of
    distinct vectors, ``deviation`` the exact squared distance from their mean, times n² (null if it has
    more than 38 digits), and ``identity_error`` how far the covariance of the whitened distinct vectors is from the identity.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col), on_grid(F.col(vector_col)).alias("x")).where("x is not null")
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (length["size"] if length else 0))
    path = f"{scratch_dir(spark, 'vectors')}/distinct"
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    model = fit(distinct, components)
    kept = len(model.values)
    sent = spark.sparkContext.broadcast(model)

    def only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = sent.value.project(matrix(batch.column("x")))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, values.T)), names=[f"z{k}" for k in range(kept)])

    error = 0.0
    if kept:
        pairs = [(i, j) for i in range(kept) for j in range(i + 1)]
        whitened = distinct.mapInArrow(only, ", ".join(f"z{k} double" for k in range(kept)))
        spread = whitened.agg(*[F.covar_pop(f"z{i}", f"z{j}").alias(f"c{i}_{j}") for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(spread, pairs))

    schema = T.StructType([rows.schema[id_col]])
    for field in T.StructType.fromDDL("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"):
        schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            if not kept or not len(batch):
                continue
            x = matrix(batch.column("x"))
            far = ((x.astype(object) * model.n - np.array(model.sums, object)) ** 2).sum(axis=1)  # Python's whole numbers don't overflow
            row, part = np.divmod(np.arange(len(x) * kept), kept)
            same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(row))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col).take(pa.array(row)), pa.array(part + 1, pa.int32()), same(model.n, pa.int64()),
                 pa.array([Decimal(d) if d < 10**38 else None for d in far], pa.decimal128(38, 0)).take(pa.array(row)), pa.array(model.project(x).ravel()),
                 pa.array((model.values / model.trace)[part]), same(error, pa.float64())], names=schema.names)

    return rows.mapInArrow(run, schema)
