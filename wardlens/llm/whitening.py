"""Whitening of embeddings with principal components found by spectral division."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An entry c counts as the integer floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 1024, 100_000

SCHEMA = (
    "vec_id bigint, component int, n bigint, deviation decimal(38,0), "
    "whitened double, explained double, identity_error double"
)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QDWH: Halley's
    iteration with weights that follow a lower bound ``low`` of the singular values.

    For a symmetric matrix the factor has its eigenvectors, and the signs of its
    eigenvalues as eigenvalues.
    """
    size = len(a)
    x, low = a / np.linalg.norm(a), 1e-16
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - low**2) / (low**2 * root))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        change, x = np.linalg.norm(new - x), new
        if low > 0.999 and change < 1e-10:
            break
    return x


def principal_axes(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their
    unit eigenvectors as columns, by spectral divide and conquer.

    The polar factor of ``a`` less its mean eigenvalue gives the projector onto the
    space of the eigenvectors above the mean. An orthonormal basis of that space and
    of its complement splits the matrix into two smaller ones, and so on down to
    single components. Halves below the wanted components are left alone.
    """
    size, scale = len(a), np.linalg.norm(a)
    count = min(count, size)
    mean = np.trace(a) / max(size, 1)
    spread = a - mean * np.eye(size)
    width = np.linalg.norm(spread)
    if size <= 1 or width <= 4 * np.finfo(float).eps * scale:  # all eigenvalues are equal
        return np.diag(a)[:count].copy(), np.eye(size)[:, :count]
    for nudge in (0.0, 1e-3, -1e-3, 1e-2, -1e-2):  # away from an eigenvalue that is the mean
        upper = (polar_factor(spread - nudge * width / size * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(upper))
        if 0 < rank < size and np.linalg.norm(upper @ upper - upper) < 1e-8:
            break
    start = np.random.default_rng(size).standard_normal((size, rank))
    basis, _ = np.linalg.qr(upper @ start)
    basis, _ = np.linalg.qr(upper @ basis, mode="complete")
    values, vectors = [], []
    for part in (basis[:, :rank], basis[:, rank:]):
        wanted = count - sum(map(len, values))
        if wanted > 0:
            inner = part.T @ a @ part
            value, vector = principal_axes((inner + inner.T) / 2, wanted)
            values.append(value)
            vectors.append(part @ vector)
    return np.concatenate(values), np.hstack(vectors)


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors of a batch's usable rows, by vector length."""
    vectors = batch.column("embedding")
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = pa.array(np.flatnonzero(lengths == length))
        entries = vectors.take(rows).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
        finite = np.isfinite(entries).all(axis=1)  # NULL entries are NaN here
        yield batch.column("vec_id").take(rows).filter(pa.array(finite)), np.floor(STEPS * entries[finite]).astype(np.int64) + OFFSET


def _sums(vectors: DataFrame, kind: str, add: Callable[[np.ndarray], np.ndarray]) -> dict[tuple[int, int], int | float]:
    """``add`` of all integer matrices, summed per vector length and cell.

    Each task adds up its own rows first, so the shuffle carries one small row
    per cell and task, and the result has as many rows as ``add`` has cells.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _matrices(batch):
                part = add(x)
                totals[x.shape[1]] = totals[x.shape[1]] + part if x.shape[1] in totals else part
        for length, total in totals.items():
            cells = pa.array(np.arange(total.size), pa.int32())
            yield pa.record_batch([pa.array(np.full(total.size, length), pa.int32()), cells, pa.array(total.ravel())], ["length", "cell", "total"])

    parts = vectors.mapInArrow(partial, f"length int, cell int, total {kind}")
    return {(r[0], r[1]): r[2] for r in parts.groupBy("length", "cell").agg(F.sum("total")).collect()}


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Every vector of ``embeddings`` in whitened principal components.

    Entries count as integers (see ``STEPS``). A result row has ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (all vectors used),
    ``deviation`` (the squared distance of the vector from the mean times n
    squared, exact), ``whitened`` (the distance from the mean along the component in
    standard deviations), ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of all whitened rows is from the
    identity at most).

    Vectors that are NULL or empty, or hold NULL, NaN or infinite entries, are left
    out, and so are all whose length is not the most common one (of equally common
    ones the longest). Components without variance have NULL in ``whitened``, and
    in ``explained`` if there is no variance at all. NULL and repeated ids stay as they are;
    other columns are ignored. An empty table gives no rows.

    The sums and the covariance have as many entries as the vectors have
    dimensions, squared: only they pass through the driver.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    sums = _sums(vectors, "bigint", lambda x: np.append(x.sum(axis=0), len(x)))
    counts = {length: n for (length, cell), n in sums.items() if cell == length}
    if not any(counts.values()):
        return embeddings.sparkSession.createDataFrame([], SCHEMA)
    size = max(counts, key=lambda length: (counts[length], length))
    n, total = counts[size], np.array([sums[size, i] for i in range(size)])
    mean = np.array([int(s) / n for s in total])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean if x.shape[1] == size else np.zeros((0, 0))
        return centred.T @ centred

    cells = _sums(vectors, "double", products)
    covariance = np.array([cells[size, i] for i in range(size * size)]).reshape(size, size) / n
    variances, axes = principal_axes(covariance, components)
    found = len(variances)
    varies = variances > size * np.finfo(float).eps * variances[0]
    scaled = axes[:, varies] / np.sqrt(variances[varies])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        rows = (x - mean) @ scaled if x.shape[1] == size else np.zeros((0, 0))
        return np.append(rows.T @ rows, rows.sum(axis=0))

    error = None
    if varies.any():
        kept = int(varies.sum())
        cells = _sums(vectors, "double", whitened_products)
        flat = np.array([cells[size, i] for i in range(kept * (kept + 1))]) / n
        centre = flat[kept * kept :]
        error = float(np.abs(flat[: kept * kept].reshape(kept, kept) - np.outer(centre, centre) - np.eye(kept)).max())
    explained = (variances / np.trace(covariance)).tolist() if varies.any() else [None] * found

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in _matrices(batch):
                if x.shape[1] != size:
                    continue
                high, low = np.divmod(n * x - total, 1 << 24)  # parts whose squares add up without overflow
                parts = zip(*[s.sum(axis=1).tolist() for s in (high * high, high * low, low * low)])
                deviations = pa.array([(a << 48) + (b << 25) + c for a, b, c in parts], pa.decimal128(38, 0))
                rows = pa.array(np.repeat(np.arange(len(x)), found))
                whitened = np.full((len(x), found), np.nan)
                whitened[:, varies] = (x - mean) @ scaled
                columns = [
                    ids.take(rows),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), n)),
                    deviations.take(rows),
                    pa.array(whitened.ravel(), from_pandas=True),
                    pa.array(explained * len(x), pa.float64()),
                    pa.array([error] * len(rows), pa.float64()),
                ]
                yield pa.record_batch(columns, [field.split()[0] for field in SCHEMA.split(", ")])

    return vectors.mapInArrow(project, SCHEMA)
