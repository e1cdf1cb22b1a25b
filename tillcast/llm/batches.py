"""Run NumPy and Arrow code over a DataFrame in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

BATCH_BYTES = 2**22
CHUNK_BYTES = 2**21
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Assumed per-row overhead excluding text, which bounds the rows per chunk when texts are short.
_ROW_BYTES = 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the user has already configured one.

    Evaluation is lazy, so the setting is left on the session. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into evenly sized slices, each no larger than ``max_size`` plus one row."""
    if not batch.num_rows:
        return
    end_offsets = np.cumsum(row_sizes, dtype=np.int64)
    split_points = np.linspace(0, end_offsets[-1], end_offsets[-1] // max_size + 2)[
        1:-1
    ]
    for start, end in pairwise(
        np.unique([0, *np.searchsorted(end_offsets, split_points), batch.num_rows])
    ):
        yield batch.slice(start, end - start)


def map_arrow_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: pa.Schema,
    text_col: str | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Apply ``func`` to chunks of ``df``. It must return a dict of columns matching ``schema``.

    Chunks are sized by the byte length of ``text_col``, which keeps task memory low even for long
    texts. They shrink further when each input row can produce ``fan_out`` output rows.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = np.full(batch.num_rows, _ROW_BYTES * fan_out)
            if text_col is not None:
                row_sizes += pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
            for chunk in split_batch(batch, row_sizes, CHUNK_BYTES):
                yield pa.RecordBatch.from_pydict(func(chunk), schema)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays of the same dtype to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)
