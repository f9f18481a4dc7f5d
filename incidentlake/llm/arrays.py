"""Numpy views of Arrow text columns and batch-wise maps over documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column end to end, and where each row begins (n + 1 offsets).  Nulls are empty."""
    column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a string column end to end (uint32), and where each row begins (n + 1 offsets)."""
    data, offsets = text_offsets(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) == len(data):
        return codes, offsets
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return codes, before[offsets]


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row that each element between ``offsets`` belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slices(batch: pa.RecordBatch, text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; a longer text is a run of its own."""
    _, offsets = text_offsets(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def pieces(text: str, size: int) -> Iterator[str]:
    """Cut a text into pieces of at most ``size`` characters, behind the last space or line end of each if it has one."""
    start = 0
    while len(text) - start > size:
        end = max(text.rfind(" ", start, start + size), text.rfind("\n", start, start + size)) + 1
        end = end if end > start else start + size
        yield text[start:end]
        start = end
    yield text[start:]


def text_column(function: Callable[[pa.Array], pa.Array], kind: str, text: str = "text", max_bytes: int = 4 << 20) -> Column:
    """A column of type ``kind`` that ``function`` computes from slices of a text column; other columns stay with their rows."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_type(_parse_datatype_string(kind))

    @F.arrow_udf(kind)
    def run(values: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([values], ["text"])
        parts = [pa.array(function(part.column(0)), target) for part in slices(batch, "text", max_bytes)]
        return pa.concat_arrays(parts) if parts else pa.array([], target)

    return run(text)


def map_texts(docs: DataFrame, schema: str, function: Callable[[pa.RecordBatch], dict], text: str = "text",
              max_bytes: int = 4 << 20) -> DataFrame:
    """Apply ``function`` to slices of whole documents; it returns the columns named in ``schema``.

    Numpy temporaries stay proportional to ``max_bytes`` (or to the longest single text).
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, max_bytes):
                columns = function(part)
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c := columns[f.name], (pa.Array, pa.ChunkedArray)) else pa.array(c, f.type)
                     for f in target], schema=target)

    return docs.mapInArrow(run, schema)
