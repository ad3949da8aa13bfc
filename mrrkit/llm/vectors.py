"""Vectors as whole numbers, and blocks of them that tasks work on as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.texts import column

#: Vectors in a block: one row of a table of blocks.
BLOCK_VECTORS = 8192


def whole_vectors(
    vectors: DataFrame, scale: int, width: int | None = None, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(vec_id, x) with ``x = floor(scale * component)``, an array of longs.

    Rows whose vector is null or empty, holds a null, NaN or infinite component, or has
    another number of components than ``width`` (if given) are left out.  Repeated
    rows and rows without an id stay.
    """
    value = column(vector).cast("array<double>")
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    fits = F.size(value) > 0 if width is None else F.size(value) == width
    return vectors.where(F.coalesce(finite & fits, F.lit(False))).select(
        column(vec_id).alias("vec_id"), F.transform(value, lambda c: F.floor(c * scale)).alias("x")
    )


def matrix(arrays: pa.Array) -> np.ndarray:
    """A column of equally long arrays of longs as a matrix."""
    return arrays.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(arrays), -1)


def packed(x: np.ndarray) -> bytes:
    """A matrix of whole numbers in the fewest bytes that hold each of them."""
    low, high = x.min(initial=0), x.max(initial=0)
    kind = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return np.ascontiguousarray(x, kind).tobytes()


def unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    kind = {2: np.int16, 4: np.int32, 8: np.int64}[len(data) // (rows * width)]
    return np.frombuffer(data, kind).reshape(rows, width).astype(np.int64)


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather a task's rows into batches of BLOCK_VECTORS; only the last one is smaller."""
    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, BLOCK_VECTORS - rows)
            batch = batch.slice(part.num_rows)
            held.append(part)
            rows += part.num_rows
            if rows == BLOCK_VECTORS:
                yield pa.concat_batches(held)
                held, rows = [], 0
    if held:
        yield pa.concat_batches(held)
