"""Run a vectorised function over the texts of a table, in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Texts are handed on in slices of about this many bytes, so that a worker's memory is set by
# the longest text and not by Spark's rows per Arrow batch.
SLICE_BYTES = 2_000_000

TextFunction = Callable[[pa.Array], Sequence[pa.Array]]


def runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """(offset, length) of consecutive runs of rows whose sizes add up to about ``most``."""
    groups = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    yield from zip(starts.tolist(), np.diff(starts, append=len(sizes)).tolist(), strict=True)


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(offset, length) of consecutive runs of rows that hold about SLICE_BYTES together."""
    yield from runs(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64), SLICE_BYTES)


def map_texts(
    df: DataFrame, text: str, keep: Sequence[str], fields: Sequence[StructField], start: Callable[[], TextFunction]
) -> DataFrame:
    """The ``keep`` columns of every row plus the columns that a function makes of its text.

    ``start`` runs once per task and returns the function, which takes an Arrow array of texts
    (null: empty text) and returns one Arrow array per field. Columns of ``df`` that are not in
    ``keep`` are not read, so their names cannot clash. Rows are neither dropped nor merged.
    """
    source = df.select(
        *(F.col(f"`{name}`") for name in keep), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text")
    )
    schema = StructType([*(source.schema[name] for name in keep), *fields])
    names = schema.fieldNames()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = batch.column(len(keep))
            for offset, length in slices(texts):
                kept = [batch.column(i).slice(offset, length) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *work(texts.slice(offset, length))], names=names)

    return source.mapInArrow(run, schema)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset of each text in it (one more than texts)."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow array of lists that cuts ``values`` into runs of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
