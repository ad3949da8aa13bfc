"""Whitening of embeddings on their leading principal components.

The components are eigenvectors of the covariance matrix, which is never built.
A block of directions Q is sent to the tasks, which return the sums of
``(x - mean) (x - mean)ᵀ Q`` over their vectors.  A Chebyshev polynomial of the
covariance, evaluated by its recurrence over such passes, damps the part of the
spectrum below the block; orthonormalising the result and solving the small
projected problem (Rayleigh-Ritz) gives the next block.  It ends when the
residuals certify the wanted directions.

The interval to damp reaches from a lower bound of the spectrum, taken from a
few Lanczos steps, to the block's smallest value.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.llm.vectors import in_blocks, matrix, packed, unpacked, whole_vectors
from mrrkit.sources.sinks import cut_lineage, remove_folder, shared_folder

COMPONENTS, SCALE = 4, 256
#: Directions beyond the wanted ones, which speed up convergence.
GUARDS = 20
LANCZOS_STEPS = 10
#: Residuals, relative to the largest eigenvalue, at which a direction is certified.
TOLERANCE = 1e-14
#: How much more a filter may raise the strongest direction than the weakest of the block.
AMPLIFICATION = 1e10

FIELDS = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"

Apply = Callable[[np.ndarray], np.ndarray]


class Covariance:
    """The covariance of stored blocks of vectors, applied to directions by passes over the blocks."""

    def __init__(self, blocks: DataFrame, width: int):
        self.blocks, self.width = blocks, width
        self.groups = math.isqrt(blocks.rdd.getNumPartitions() - 1) + 1 if blocks.rdd.getNumPartitions() else 1
        count, *sums = self._total(lambda x: np.array([len(x), *x.sum(0)], np.int64), "long")
        self.count, self.sums = int(count), np.array(sums, np.int64)
        self.mean = self.sums / max(self.count, 1)

    def _total(self, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """Sum what ``part`` makes of each block: in its task, then in a few tasks, then here."""
        width = self.width

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for rows, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    value = part(unpacked(data, rows, width))
                    total = value if total is None else total + value
            yield from one(total)

        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [matrix_of(batch.column(0)).sum(0) for batch in batches if batch.num_rows]
            yield from one(np.sum(found, 0) if found else None)

        def matrix_of(arrays: pa.Array) -> np.ndarray:
            return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)

        def one(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

        schema = f"total array<{kind}>"
        rows = self.blocks.mapInArrow(parts, schema).repartition(self.groups).mapInArrow(merged, schema).collect()
        return np.sum([row["total"] for row in rows], 0)

    def apply(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times each column."""
        mean = self.mean

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)

        return self._total(part, "double").reshape(directions.shape) / self.count

    def trace(self) -> float:
        mean = self.mean
        return float(self._total(lambda x: np.array([((x - mean) ** 2).sum()]), "double")[0]) / self.count


def spectrum_floor(apply: Apply, width: int, rng: np.random.Generator) -> float:
    """A lower bound of the eigenvalues: the smallest one seen by Lanczos, less its error."""
    vector = rng.standard_normal(width)
    basis, diagonal, off = [vector / np.linalg.norm(vector)], [], []
    for _ in range(min(LANCZOS_STEPS, width)):
        image = apply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ image)
        for _ in range(2):
            image = image - np.array(basis).T @ (np.array(basis) @ image)
        off.append(np.linalg.norm(image))
        if off[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(image / off[-1])
    steps = np.diag(diagonal) + np.diag(off[: len(diagonal) - 1], 1) + np.diag(off[: len(diagonal) - 1], -1)
    return max(0.0, float(np.linalg.eigvalsh(steps)[0] - off[-1]))


def leading_eigenvectors(apply: Apply, width: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors, of a positive semidefinite matrix.

    The result ends when every wanted residual is within TOLERANCE of the largest
    eigenvalue, or has stopped falling, which is where rounding ends it.
    """
    rng = np.random.default_rng(seed)
    size = min(width, wanted + GUARDS)
    low = spectrum_floor(apply, width, rng) if size < width else 0.0
    block = np.linalg.qr(rng.standard_normal((width, size)))[0]
    best, stalled = np.inf, 0
    while True:
        image = apply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = max(values[0], 0.0)
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        stalled = stalled + 1 if residual > best / 2 else 0
        best = min(best, residual)
        # Early rounds may stall before the wanted directions are in the block.
        if size == width or residual <= TOLERANCE * top or (stalled > 1 and residual <= 1e-10 * top):
            return values[:wanted], block[:, :wanted]
        high = max(values[-1], low + 1e-6 * top)
        middle, half = (high + low) / 2, (high - low) / 2
        growth = math.acosh(max((top - middle) / half, 1 + 1e-6))
        degree = min(max(2, int(math.log(AMPLIFICATION) / growth)), 50)
        before, now = block, (image - middle * block) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (apply(now) - middle * now) / half - before
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def _deviation(x: np.ndarray, count: int, sums: np.ndarray) -> list[int]:
    """Each vector's squared distance from the mean times the squared count, exactly."""
    reach = count * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max(initial=0))
    kind = np.int64 if reach**2 * x.shape[1] < 2.0**62 else object
    return ((x.astype(kind) * count - sums.astype(kind)) ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their leading principal components, scaled to unit variance.

    ``vectors`` has (vec_id, x) from :func:`~mrrkit.llm.vectors.whole_vectors`.  Each distinct
    vector counts once for the mean and the covariance.  Returns one row per input row and component:
    vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (the squared distance
    from the mean, times n squared), whitened, explained (the component's share of the variance) and
    identity_error (how far the whitened vectors' covariance is from the identity).

    If vectors differ in width, those of the commonest one are taken (the larger one of two as common).
    Directions without variance are no components, so equal vectors or a single one give no rows.
    """
    spark = vectors.sparkSession
    fields = T.StructType([vectors.schema["vec_id"], *T.StructType.fromDDL(FIELDS)])
    widths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return spark.createDataFrame([], fields)
    width = widths["width"]
    vectors = vectors.where(F.size("x") == width)

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            data = pa.array([packed(matrix(batch.column(0)))])
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int32()), data], ["rows", "vectors"])

    folder = f"{shared_folder(spark)}/mrrkit_cuts/whitening-{uuid.uuid4().hex}"
    fit = cut_lineage(vectors.select("x").distinct().mapInArrow(blocks_of, "rows int, vectors binary"), folder)
    covariance = Covariance(fit, width)
    values, axes = leading_eigenvectors(covariance.apply, width, min(components, width))
    kept = values > 1e-12 * max(values[0], 0.0)
    if values[0] <= 0 or not kept.any():
        remove_folder(spark, folder)
        return spark.createDataFrame([], fields)
    values, axes = values[kept], axes[:, kept]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance.apply(scaled) - np.eye(len(values))).max())
    explained = values / covariance.trace()
    remove_folder(spark, folder)
    count, sums, mean = covariance.count, covariance.sums, covariance.mean

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            at = np.repeat(np.arange(len(x)), number)
            deviation = pa.array(_deviation(x, count, sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(at), count)), deviation.take(pa.array(at)), pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(at), error)),
            ], fields.names)

    return vectors.mapInArrow(rows, fields)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their four leading components; a deviation beyond 64 bits is null."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), SCALE)
    return whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
