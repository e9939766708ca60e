"""Whitening embeddings: uncorrelated components of unit variance, by falling variance.

Vectors are whole numbers (see ``fixed_point``), so their sums are exact and do
not depend on the order in which tasks finish. Tasks add up sums first and then
products of centred vectors; only these, whose size depends on the number of
dimensions alone, reach the driver.

The covariance's eigenvectors start as those of a single-precision solver. Steps
of matrix products in extended precision correct them all together (the
iteration of Ogita and Aishima), each step squaring the error. Eigenvalues too
close to each other for such a correction span a space that is right while the
vectors in it are not: a small eigenproblem within that space turns them.

Defined cases: a vector that is null or empty, or holds a null or an entry of
2**40 or more in size, takes no part, and neither does one whose length is not
the most common one; repeated rows count repeatedly; a direction without
variance has null whitened values; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import stored

LARGEST = 2 ** 40


def fixed_point(vector: Column, steps: int = 1024) -> Column:
    """Entries as whole numbers of ``1 / steps``, rounded down; null if not finite."""
    return F.transform(vector.cast("array<double>"), lambda c: F.when(
        F.abs(c) < LARGEST, F.floor(c * steps)))


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    size = np.abs(matrix).max(initial=0) or 1
    a = matrix.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(steps):
        x, moved = _corrected(a, x)
        if moved < 1e-17:
            break
    for _ in range(3):  # rounding may still turn vectors of nearly equal eigenvalues; this keeps them orthogonal
        x = x + x @ (np.eye(len(x)) - x.T @ x) / 2
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(np.float64), x[:, order].astype(np.float64)


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors after one correction, and its largest entry."""
    skew = np.eye(len(a)) - x.T @ x
    product = x.T @ (a @ x)
    product = (product + product.T) / 2
    values = np.diag(product) / (1 - np.diag(skew))
    # Corrections by more than a twentieth would not converge; such pairs are left to the turn of their cluster.
    unsure = 20 * (np.linalg.norm((product - np.diag(values)).astype(float))
                   + np.linalg.norm(a.astype(float)) * np.linalg.norm(skew.astype(float))
                   + len(a) ** 2 * np.finfo(np.longdouble).eps)
    gaps = values - values[:, None]
    apart = np.abs(gaps) > unsure
    # Half the lack of orthogonality, and a turn, whose opposite entries cancel exactly so that it adds none.
    turn = (product + (values + values[:, None]) / 2 * skew) / np.where(apart, gaps, np.inf)
    change = skew / 2 + turn
    x = x + x @ change
    order = np.argsort(values, kind="stable")
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1):
        if len(cluster) > 1:
            x[:, cluster] = x[:, cluster] @ _turn(a, x[:, cluster])
    return x, float(np.abs(change).max(initial=0))


def _turn(a: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The rotation of a cluster's basis to eigenvectors; without their common part, close eigenvalues are far apart."""
    inner = basis.T @ (a @ basis)
    inner = inner - np.eye(len(inner)) * (np.trace(inner) / len(inner))
    turn = np.linalg.eigh((inner / (np.abs(inner).max() or 1)).astype(np.float64))[1].astype(np.longdouble)
    return turn + turn @ (np.eye(len(turn)) - turn.T @ turn) / 2


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, as Python integers where 64 bits may not hold them."""
    if n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0) < 2 ** 62:
        return n * x - np.array(sums, np.int64)
    return n * x.astype(object) - np.array(sums, object)


def _squares(deviations: np.ndarray) -> list[int]:
    if int(np.abs(deviations).max(initial=0)) ** 2 * deviations.shape[1] >= 2 ** 62:
        deviations = deviations.astype(object)
    return (deviations * deviations).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project each vector on the directions of largest variance, scaled to variance one.

    Returns ``id``, ``n`` (the number of vectors), ``deviation`` (the squared
    length of ``n * vector - sum of all``, exact), ``whitened`` (one value for each
    component), ``explained`` (each component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened``, measured over all
    rows, is from the identity).
    """
    vector = F.col(vector_col)
    usable = vectors.select(F.col(id_col).alias("id"), vector.cast("array<bigint>").alias("x")).where(
        (F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)))
    common = usable.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims, n = common or (1, 0)
    usable = usable.where(F.size("x") == dims)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, object)  # grows beyond 64 bits if it must
        for batch in batches:
            total = total + _matrix(batch.column("x"), dims).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total.tolist(), pa.decimal128(38))],
                                         ["i", "total"])

    found = usable.select("x").mapInArrow(add_up, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total").alias("s"))
    sums = [0] * dims
    for row in found.collect():
        sums[row.i] = int(row.s)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            centred = _deviations(_matrix(batch.column("x"), dims), n, sums).astype(np.float64) / n
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         ["i", "products"])

    products = (usable.select("x").mapInArrow(multiply, "i int, products array<double>")
                .select("i", F.posexplode("products").alias("j", "p")).groupBy("i", "j").agg(F.sum("p").alias("p")).toPandas())
    covariance = np.zeros((dims, dims))
    covariance[products["i"], products["j"]] = products["p"] / max(n, 1)
    values, directions = eigenvectors(covariance)
    values, directions = values[:components], directions[:, :components]
    trace = np.trace(covariance)
    varies = values > trace * dims * 1e-15
    scaled = directions / np.sqrt(np.where(varies, values, np.nan))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _deviations(_matrix(batch.column("x"), dims), n, sums)
            whitened = (apart.astype(np.float64) / n) @ scaled
            flat = pa.array(whitened.ravel(), from_pandas=True)  # NaN becomes null
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(apart) + 1, dtype=np.int32) * len(values)), flat)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_squares(apart), pa.decimal128(38)), lists],
                                             ["id", "deviation", "whitened"])

    id_type = usable.schema["id"].dataType.simpleString()
    rows = stored(usable.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>"), "whitened")
    error = _identity_error(rows, [i for i, seen in enumerate(varies) if seen]) if n else None
    explained = F.array(*[F.lit(float(v / trace) if trace else None).cast("double") for v in values])
    return rows.select("id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"),
                       F.lit(error).cast("double").alias("identity_error"))


def _identity_error(rows: DataFrame, components: list[int]) -> float | None:
    """The largest entry of the whitened values' covariance less the identity."""
    pairs = [(i, j) for i in components for j in components if i <= j]
    if not pairs:
        return None
    found = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for (i, j), c in zip(pairs, found))
