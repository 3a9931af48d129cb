"""Running Python code over the rows of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS = 512


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20, max_rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most ``max_rows`` rows and, but for single rows, ``max_bytes``."""
    for batch in batches:
        todo = [(at, min(max_rows, batch.num_rows - at)) for at in range(0, batch.num_rows, max_rows)][::-1]
        while todo:
            at, rows = todo.pop()
            piece = batch.slice(at, rows)
            if rows > 1 and piece.get_total_buffer_size() and piece.nbytes > max_bytes:
                todo += [(at + rows // 2, rows - rows // 2), (at, rows // 2)]
            else:
                yield piece


def map_columns(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str | StructType) -> DataFrame:
    """``work`` turns a piece of ``df`` into named lists or arrays, the columns of ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            found = work(piece)
            yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, test: Callable[[pa.RecordBatch], list[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``test`` is true, every column as it was."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            yield piece.filter(pa.array(test(piece), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def texts(piece: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a piece; a missing one is empty."""
    return [t or "" for t in piece.column(column).to_pylist()]
