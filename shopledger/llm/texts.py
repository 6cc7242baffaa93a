"""Running a Python kernel over the texts of a table, batch by batch."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text given to a kernel at once; it bounds the memory of a task, not the result. A longer text comes alone.
BYTES_AT_ONCE = 2 << 20

# Lower-cases A-Z and blanks every other ASCII character but letters and digits.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

Kernel = Callable[[list[bytes]], Sequence[pa.Array]]


def letter_words(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(LETTERS).split()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or that name with underscores behind it if a column of ``df`` has it already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, text: int, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows that hold about ``size`` bytes in column number ``text``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype="i8")
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def annotate(df: DataFrame, column: str, fields: str, start: Callable[[], Kernel], text: str = "text",
             at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """Add ``column``, a struct of ``fields`` that a kernel computes from each row's text.

    ``start`` runs once in every task and returns the kernel. The kernel gets a
    list of UTF-8 texts (empty for null) and returns one Arrow array per field.
    All other columns pass through, whatever their names.
    """
    kind = T.StructType.fromDDL(fields)
    names, at = [f.name for f in kind.fields], df.columns.index(text)
    schema = T.StructType([*df.schema.fields, T.StructField(column, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = start()
        for batch in batches:
            for part in slices(batch, at, at_once):
                values = kernel([t or b"" for t in part.column(at).cast(pa.binary()).to_pylist()])
                result = pa.StructArray.from_arrays([pa.array(v) if isinstance(v, list) else v for v in values], names)
                yield pa.RecordBatch.from_arrays([*part.columns, result], [*batch.schema.names, column])

    return df.mapInArrow(run, schema)


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and place of a path or address as Spark gives it, which may have one slash behind ``file:``."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def whole_text(text: str) -> F.Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))
