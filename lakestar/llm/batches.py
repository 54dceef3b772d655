"""Per-text Python work as extra columns of a DataFrame.

Spark deals the rows out and hands each task Arrow batches; a task turns a few megabytes of
text at a time into Python strings, so memory does not depend on how long texts are together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

#: Turns texts (None for null) into one list of values for each added column.
TextFunction = Callable[[list], dict]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a piece take about ``limit`` bytes, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(lengths, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def add_text_columns(df: DataFrame, text: str, added: str, start: Callable[[], TextFunction]) -> DataFrame:
    """``df`` with columns computed from its text column.

    ``added`` names and types the new columns as a schema string; a column that has one of
    these names already, in small or capital letters, is replaced.  ``start`` runs once in every task and returns the
    function that does the work.
    """
    new = StructType.fromDDL(added)
    replaced = {name.lower() for name in new.names}
    fields = [f for f in df.schema.fields if f.name.lower() not in replaced]
    types = {f.name: to_arrow_type(f.dataType) for f in new.fields}
    kept = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, text) if batch.num_rows else ():
                values = work(part.column(text).to_pylist())
                arrays = [part.column(name) for name in kept]
                arrays += [pa.array(values[name], type=kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *types])

    return df.mapInArrow(run, StructType([*fields, *new.fields]))
