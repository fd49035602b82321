"""Whitening of embeddings along their strongest principal components.

The covariance matrix is never built.  Jacobi-Davidson needs only its products
with a few directions, and each product is one pass over the vectors, summed
on the cluster.  The search space is as small as a few vectors, so everything
else happens on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.llm.common import written
from couponlens.llm.whole_vectors import blocks_in, matrix, narrow, whole_vectors

COMPONENTS = 4
#: Directions to start with beyond those wanted, and the widest search space before a restart.
SPARE, WIDEST = 4, 64
INNER_STEPS, INNER_SHARE = 4, 0.1
MOST_ROUNDS = 200
#: A residual this small against the largest eigenvalue is rounding; times the root of the width.
PRECISION = 32 * np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int = INNER_STEPS, share: float = INNER_SHARE) -> np.ndarray:
    """Solves a symmetric system for every column at once, until ``share`` of each residual is left."""
    tiny = np.finfo(float).tiny
    older, last, step = np.zeros_like(right), right, right
    size = first = np.linalg.norm(right, axis=0)
    size_before, left = np.ones_like(size), size
    cosine, sine, slope, carried = -np.ones_like(size), np.zeros_like(size), np.zeros_like(size), np.zeros_like(size)
    found, way, way_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        unit = step / np.maximum(size, tiny)
        step = product(unit) - size / size_before * older
        along = (unit * step).sum(0)
        step = step - along / np.maximum(size, tiny) * last
        older, last = last, step
        size_before, size = np.maximum(size, tiny), np.linalg.norm(step, axis=0)
        twice_before, before = carried, cosine * slope + sine * along
        turned = sine * slope - cosine * along
        carried, slope = sine * size, -cosine * size
        length = np.maximum(np.hypot(turned, size), tiny)
        cosine, sine = turned / length, size / length
        way_before, way = way, (unit - twice_before * way_before - before * way) / length
        found = found + cosine * left * way
        left = sine * left
        if (left <= share * first).all():
            break
    return found


def orthonormal(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors that span what ``directions`` add to ``basis``."""
    for _ in range(2):  # once more, since the first time leaves rounding
        directions = directions - basis @ (basis.T @ directions)
        sizes = np.linalg.norm(directions, axis=0)
        directions = directions[:, sizes > 0] / sizes[sizes > 0]
        directions, triangle = np.linalg.qr(directions)
        directions = directions[:, np.abs(np.diag(triangle)) > 1e-10]
    return directions


def strongest(product: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix and their unit eigenvectors (columns).

    Pairs whose residual is down to rounding are locked: they stay in the search
    space but get no more corrections.
    """
    draw = np.random.default_rng(7)
    basis = orthonormal(draw.normal(size=(width, min(width, wanted + SPARE))), np.zeros((width, 0)))
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        pairs = basis @ turns[:, :wanted]
        residuals = images @ turns[:, :wanted] - pairs * values[:wanted]
        unlocked = np.linalg.norm(residuals, axis=0) > PRECISION * np.sqrt(width) * abs(values[0])
        if not unlocked.any() or basis.shape[1] == width:
            return values[:wanted], pairs
        if basis.shape[1] + wanted > max(WIDEST, 3 * wanted):
            kept = turns[:, :wanted + SPARE]
            basis, images = basis @ kept, images @ kept

        def outside(directions: np.ndarray) -> np.ndarray:
            return directions - pairs @ (pairs.T @ directions)

        def corrected(directions: np.ndarray) -> np.ndarray:
            inner = outside(directions)
            return outside(product(inner) - inner * values[:wanted][unlocked])

        new = orthonormal(minres(corrected, outside(-residuals[:, unlocked])), basis)
        if not new.shape[1]:
            new = orthonormal(draw.normal(size=(width, 1)), basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise RuntimeError(f"eigenvectors did not settle in {MOST_ROUNDS} rounds")


def summed(blocks: DataFrame, width: int, total_of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum over all blocks of what ``total_of`` returns for each, as a flat list of fixed length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(total_of(x).ravel() for x in blocks_in(batches, width))
        if np.ndim(total):
            values = pa.array(total.tolist()) if kind == "double" else pa.array([str(v) for v in total])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], names=["at", "value"])

    parts = blocks.select("kind", "x").mapInArrow(run, f"at int, value {'double' if kind == 'double' else 'string'}")
    found = parts.groupBy("at").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()
    return [r.value for r in sorted(found)]


def distances(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Sum of (count * x - sum)^2 over each row, exactly; None where it is beyond a long."""
    most = count * max(abs(int(x.min(initial=0))), int(x.max(initial=0))) + max(map(abs, sums), default=0)
    exact = np.int64 if x.shape[1] * most ** 2 < 2 ** 63 else object
    found = ((count * x.astype(exact) - np.array(sums, exact)) ** 2).sum(1)
    return [int(v) if v < 2 ** 63 else None for v in found]


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every usable vector along the strongest principal components, scaled to unit variance.

    A component c of a vector counts as x = floor(256 * c).  The covariance is
    that of the distinct vectors x.  Columns, one row for each
    vector and component: the id, ``component`` from 1, ``n`` distinct vectors,
    ``deviation`` (the sum over dimensions of (n * x - sum)^2, null beyond a long), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``,
    the largest difference of the whitened covariance from the identity.

    Vectors that are null or hold null or non-finite components take no part;
    shorter ones are filled up with zeros.  Repeated rows and null ids are carried along.
    Components without variance have no rows, so equal vectors alone give none, nor does an empty table.
    """
    rows, width = whole_vectors(vectors, vector_col, id_col)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, data = narrow(matrix(batch.column(0), width))
            yield pa.RecordBatch.from_pydict({"kind": [kind], "x": [data], "rows": [batch.num_rows]})

    blocks = written(rows.select("x").distinct().mapInArrow(pack, "kind string, x binary, rows long"), "vectors")
    count = blocks.agg(F.sum("rows")).first()[0] or 0
    sums, scales, axes, explained, error = [0] * width, np.zeros(0), np.zeros((width, 0)), [], 0.0
    if count and width:
        sums = [int(s) for s in summed(blocks, width, lambda x: x.astype(object).sum(0) if x.dtype == np.int64 else
                                       x.sum(0, dtype=np.int64), "decimal(38,0)")]
        mean = np.array([s / count for s in sums])
        variance = summed(blocks, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / count
    if count and width and variance > 0:
        def product(directions: np.ndarray) -> np.ndarray:
            def total_of(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ directions)
            return np.array(summed(blocks, width, total_of)).reshape(directions.shape) / count

        values, axes = strongest(product, width, min(components, width))
        varied = values > width * np.finfo(float).eps * values[0]
        values, axes = values[varied], axes[:, varied]
        scales, explained = np.sqrt(values), (values / variance).tolist()

        def whitened_products(x: np.ndarray) -> np.ndarray:
            flat = (x - mean) @ axes / scales
            return flat.T @ flat
        found = np.array(summed(blocks, width, whitened_products)).reshape(len(values), -1) / count
        error = float(np.abs(found - np.eye(len(values))).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(scales) else ():
            x = matrix(batch.column(1), width)
            flat = (x - mean) @ axes / scales
            each = np.repeat(np.arange(len(x)), len(scales))
            every = len(each)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, len(scales) + 1, dtype=np.int32), len(x))),
                 pa.array([count] * every, pa.int64()), pa.array(distances(x, count, sums), pa.int64()).take(pa.array(each)),
                 pa.array(flat.ravel()), pa.array(explained * len(x)), pa.array([error] * every)],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    return rows.select(id_col, "x").mapInArrow(
        project, f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, "
                 "identity_error double")
