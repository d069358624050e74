"""Whitening embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without building it: each step multiplies
a narrow basis Q by XᵀX in one distributed pass over the centred vectors. A Chebyshev
polynomial of such products damps the unwanted part of the spectrum; QR and a Rayleigh-Ritz
step then give the eigenpairs, until their residuals certify them. Only matrices of the size
of the basis pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.shared import stored

SCALE, SHIFT = 1024, 100_000
LARGEST = 2.0**40  # a scaled entry beyond this counts as non-finite
DEGREE = 10
TOLERANCE = 1e-14  # largest residual, as a share of the largest eigenvalue


def fixed_point(embeddings: DataFrame) -> DataFrame:
    """Blocks of valid vectors of one length: their ids and whole numbers floor(1024 c) + 100000."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = batch.column(1), batch.column(0)
            sizes = np.array(vectors.value_lengths().fill_null(0))
            for size in np.unique(sizes[sizes > 0]):
                rows = pa.array(np.flatnonzero(sizes == size))
                entries = vectors.take(rows).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
                scaled = SCALE * entries.reshape(-1, size)
                valid = (np.abs(scaled) < LARGEST).all(1)
                x = np.floor(scaled[valid]).astype("<i8") + SHIFT
                if len(x):
                    kept = pa.array([ids.take(rows.filter(pa.array(valid))).to_pylist()], pa.list_(ids.type))
                    yield pa.RecordBatch.from_arrays([kept, pa.array([size], pa.int32()), pa.array([x.tobytes()], pa.binary())], ["ids", "size", "x"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return embeddings.select("vec_id", "embedding").mapInArrow(convert, f"ids array<{kind}>, size int, x binary")


def totals(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> list:
    """The sum of `part(x)`, a flat array, over all blocks; added up by Spark, cell by cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + part(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, size))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["cell", "value"])

    of_task = "long" if kind.startswith("decimal") else kind
    cells = blocks.select("x").mapInArrow(add, f"cell int, value {of_task}")
    return [r.total for r in cells.groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("total")).orderBy("cell").collect()]


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of the matrix behind `product`.

    They are certified when each residual is at rounding level; a matrix whose rounding errors
    exceed the tolerance is done when its residuals, small already, no longer shrink. Zero
    eigenvalues are left out.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, 4 * count))))[0]
    before = np.inf
    while True:
        image = product(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(values[0], np.finfo(float).tiny)
        residual = np.linalg.norm(image - basis * values, axis=0)[:count].max() / largest
        if residual <= TOLERANCE or before / 2 < residual < 1e-9:
            found = np.flatnonzero(values[:count] > size * np.finfo(float).eps * largest)
            return values[found], basis[:, found]
        before = residual
        basis = np.linalg.qr(damped(product, basis, image, largest, max(values[-1], 1e-9 * largest)))[0]


def damped(product: Callable, basis: np.ndarray, image: np.ndarray, largest: float, edge: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times the basis: small on [0, edge], 1 at `largest`."""
    middle = half = edge / 2
    first = half / (largest - middle) if largest > edge else 1.0
    scale, last, current = first, basis, (image - middle * basis) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        last, current = current, (product(current) - middle * current) * (2 * following / half) - scale * following * last
        scale = following
    return current / np.linalg.norm(current, axis=0)


def whiten(embeddings: DataFrame, count: int = 8) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error.

    One row for each vector and leading component. Vectors that are null or empty, or hold
    null or non-finite entries, are left out, and so are vectors that differ in length from
    most others. n vectors remain. `deviation` is n² times the squared distance of a vector
    from the mean, exactly. Components without variance are left out, so equal vectors or an
    empty table give no rows. Repeated vectors and ids count once each.
    """
    blocks = stored(fixed_point(embeddings), "whitening-vectors")
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation string, whitened double, explained double, identity_error double"
    usual = blocks.groupBy("size").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return with_exact_deviation(embeddings.sparkSession.createDataFrame([], schema))
    size, n = usual
    blocks = blocks.where(F.col("size") == size)
    sums = [int(s) for s in totals(blocks, lambda x: x.sum(0), size, "decimal(38,0)")]
    base, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest / n

    def product(basis: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c.T @ (c @ basis)).ravel()

        return np.array(totals(blocks, part, size)).reshape(basis.shape) / n

    variance = totals(blocks, lambda x: np.array([np.square(centred(x)).sum()]), size)[0] / n
    values, vectors = leading_eigenpairs(product, size, count)
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(0), np.arange(len(values))] < 0, -1, 1)
    axes = vectors / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ axes
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    error = 0.0
    if len(values):
        found = np.array(totals(blocks, moments, size)) / n
        mean, squares = found[: len(values)], found[len(values) :].reshape(len(values), -1)
        error = float(np.abs(squares - np.outer(mean, mean) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column(0), batch.column(1)):
                x = np.frombuffer(block.as_buffer(), "<i8").reshape(-1, size)
                rows, each = len(x), len(values)
                exact = pa.array(deviations(x - base, rest, n), pa.string()).take(pa.array(np.repeat(np.arange(rows), each)))
                columns = [
                    ids.values.take(pa.array(np.repeat(np.arange(rows), each))),
                    pa.array(np.tile(np.arange(1, each + 1), rows), pa.int32()),
                    pa.array(np.full(rows * each, n)),
                    exact,
                    pa.array((centred(x) @ axes).ravel()),
                    pa.array(np.tile(values / variance, rows) if each else np.zeros(0)),
                    pa.array(np.full(rows * each, error)),
                ]
                names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return with_exact_deviation(blocks.select("ids", "x").mapInArrow(project, schema))


def with_exact_deviation(rows: DataFrame) -> DataFrame:
    return rows.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def deviations(y: np.ndarray, rest: np.ndarray, n: int) -> list[str]:
    """The sum of (n y - rest)² over each row's entries, in whole numbers of any size."""
    most = int(np.abs(y).max(initial=1))
    if y.shape[1] * most * max(most, n) >= 2**63:
        y, rest = y.astype(object), rest.astype(object)
    constant = sum(int(r) ** 2 for r in rest)
    return [str(n * n * int(a) - 2 * n * int(b) + constant) for a, b in zip((y * y).sum(1), (y * rest).sum(1))]
