"""Helpers for applying vectorised functions to size-limited slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwatch.functions.sql import quoted

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def map_slices(
    df: DataFrame, size_col: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return the resulting rows. Oversized values are never split."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, size_col):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def append_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str] | None,
) -> DataFrame:
    """Select the ``keep`` columns (all if ``None``) and append those that ``func`` computes from ``input_col``.

    ``func`` must return one row per input row. New columns replace passthrough columns of the same name.
    """
    new_fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(new_fields)
    passthrough = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in new_fields.names
    ]
    selected = list(dict.fromkeys([*passthrough, input_col]))
    input_df = with_positional_names(df.select(*map(quoted, selected)))
    output_schema = StructType([*input_df.schema[: len(passthrough)], *new_fields])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, selected.index(input_col)):
            computed = pa.record_batch(
                list(func(batch.column(selected.index(input_col)))), schema=arrow_schema
            )
            yield pa.record_batch(
                [*batch.columns[: len(passthrough)], *computed.columns],
                names=output_schema.names,
            )

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough, *new_fields.names
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group and return the resulting rows. The caller must limit the group size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), spark_schema
    )


def pack_passthrough_columns(names: Sequence[str]) -> Column:
    """Pack the caller's columns into a ``kept`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct(*map(quoted, names)).alias("kept")


def unpack_passthrough_columns(
    df: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Select the columns packed by ``pack_passthrough_columns``, followed by ``results``.

    Result columns replace passthrough columns of the same name.
    """
    names = [
        name for name in df.schema["kept"].dataType.names if name.lower() not in results
    ]
    passthrough = [F.col("kept")[name].alias(name) for name in names]
    return df.select(
        *passthrough, *(column.alias(name) for name, column in results.items())
    )


def with_positional_names(df: DataFrame, *input_cols: str) -> DataFrame:
    """Rename all columns except ``input_cols`` by position, so that new columns cannot overwrite them."""
    return df.toDF(
        *(
            name if name in input_cols else f"column_{index}"
            for index, name in enumerate(df.columns)
        )
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at a few slices, unless already configured. Called by jobs, not operators.

    By default, Spark can put an entire input split of text in one batch and hold several copies of it off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * SLICE_BYTES)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size_col: str | int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(size_col)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // SLICE_BYTES
        )
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. All ``keys`` arrays must have the same length."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` between ``offsets`` into a binary value, which Spark transfers as opaque bytes."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def group_structs_by_row(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build structs from ``fields`` and group them into ``n_rows`` lists by the row indices in ``rows``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields)).take(
        np.argsort(rows, kind="stable")
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=n_rows)), structs
    )
