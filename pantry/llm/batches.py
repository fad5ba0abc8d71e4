"""Small helpers to run vectorised functions over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows are handed to a function in pieces of about this many text bytes, to bound its memory.
PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about `limit` bytes of `column`, one row at least."""
    rows = batch.num_rows
    step = max(1, int(rows * limit / max(batch.column(column).nbytes, 1)))
    for at in range(0, rows, step):
        part = batch.slice(at, step)
        if part.num_rows > 1 and part.column(column).nbytes > 2 * limit:
            half = part.num_rows // 2
            yield from pieces(part.slice(0, half), column, limit)
            yield from pieces(part.slice(half), column, limit)
        else:
            yield part


def append_columns(df: DataFrame, columns: str,
                   function: Callable[[pa.Array], list[pa.Array]], text: str = "text",
                   keep_text: bool = True) -> DataFrame:
    """df with the `columns` (written as in SQL DDL) that `function` makes of each batch of its `text` column.

    An input column of the same name is replaced, as `withColumn` does. Without
    `keep_text` the texts themselves are not sent back.
    """
    fields = T.StructType.fromDDL(columns)
    kept = [c for c in df.columns if c not in fields.names and (keep_text or c != text)]
    types = {f.name: f for f in df.schema.fields}
    schema = T.StructType([types[c] for c in kept] + list(fields.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text):
                made = function(part.column(text))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, kept + fields.names)

    return df.mapInArrow(run, schema)


def about(df: DataFrame, rows: int, seed: int = 1) -> DataFrame:
    """A random part of df of about `rows` rows, however many partitions they come from; all if there are fewer.

    The same rows are drawn again from the same partitions.
    """
    share = rows / max(df.count(), 1)
    return df if share >= 1 else df.sample(share, seed)


def wrapped(df: DataFrame, text: str = "text") -> DataFrame:
    """df with all columns but its text in one struct `kept`, so that new columns cannot clash with them."""
    return df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns if c != text)).alias("kept"), text)


def unwrapped(columns: list[str], text: str = "text") -> list[Column]:
    """The columns that ``wrapped`` put away, in their old order, beside the text."""
    return [F.col(text) if c == text else F.col(f"kept.`{c}`") for c in columns]
