"""Running a Python function over whole texts, inside Spark tasks.

:func:`map_texts` streams Arrow batches through a function that sees the
texts as UTF-8 bytes.  A batch is worked on in slices of bounded size, so a
run of very long documents never multiplies in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that are worked on at once; one longer text is a slice of its own.
SLICE_BYTES = 8 << 20
#: Holds the text while a function runs; no input column may have this name.
_TEXT = "_text_bytes"

TextWork = Callable[..., list[list]]


def column(name: str) -> Column:
    """The column of exactly this name, also when the name holds dots."""
    return F.col(f"`{name}`")


def slices(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(offset, length) of consecutive rows with about SLICE_BYTES of text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield start, row - start
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield start, batch.num_rows - start


def map_texts(
    df: DataFrame, text: str, make: Callable[[], TextWork], fields: str, keep_text: bool = False,
    beside: tuple[str, ...] = (),
) -> DataFrame:
    """Add the columns ``fields`` (a DDL string) computed from the column ``text``.

    ``make`` is called once in each task and returns a function from a list of
    texts (bytes, or None for a null) to one list of values for each field.  Columns
    named in ``beside`` are given to it as further lists, and not kept.
    Rows keep their other columns, and the text itself if ``keep_text``; an input
    column with a new field's name is replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new.fields} | {c.lower() for c in beside}
    taken |= set() if keep_text else {text.lower()}
    kept = [column(c) for c in df.columns if c.lower() not in taken]
    given = [column(c).alias(f"{_TEXT}_{i}") for i, c in enumerate(beside)]
    source = df.select(*kept, *given, column(text).cast("string").cast("binary").alias(_TEXT))
    types = to_arrow_schema(new).types
    width = len(kept)
    names = [*source.columns[:width], *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for offset, length in slices(batch, batch.column(batch.num_columns - 1)):
                part = batch.slice(offset, length)
                values = work(part.columns[-1].to_pylist(), *(c.to_pylist() for c in part.columns[width : -1]))
                arrays = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *arrays], names)

    return source.mapInArrow(run, StructType([*source.schema.fields[:width], *new.fields]))


def fold(doc_id: str, folds: int) -> Column:
    """A row's fold, 0 to ``folds - 1``: the CRC-32 of its id as text; fold 0 without an id."""
    return F.crc32(F.coalesce(column(doc_id).cast("string"), F.lit("")).cast("binary")) % folds
