"""Helpers for running vectorized code in Spark tasks on size-bounded slices of text."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heftbook.llm.arrays import counts_to_offsets, find_runs
from heftbook.llm.columns import with_struct_fields

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Intermediate arrays are tens of times larger than the input text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of roughly `slice_bytes` of text. Individual texts are never split."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in `schema`, cast to its types."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def make_text_udf(
    func: Callable[..., Columns], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, plus any additional columns, to a struct of `schema`.

    `func` receives a slice of each input column and returns one value per row for each output field.
    """
    output_schema = arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                to_record_batch(result, output_schema).to_struct_array()
                for result in results
            ]
        )

    return F.arrow_udf(process_batch, StructType.fromDDL(schema))


def annotate(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *input_cols: str,
    slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `func` to `input_cols` via `make_text_udf` and add the output fields to `df` as columns."""
    # Mark the UDF nondeterministic, or Spark would inline and re-evaluate it in each downstream filter on its result.
    return with_struct_fields(
        df, make_text_udf(func, schema, slice_bytes).asNondeterministic()(*input_cols)
    )


def apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `applyInArrow` with any callable, wrapped so Spark does not mistake a method's `self` for the group key."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(apply, schema)


def apply_per_cogroup(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Like `apply_per_group`, but for two DataFrames cogrouped by key."""
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def pack_by_shard(shard_ids: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return one row per destination `shard`, with each column's values collected into a list.

    Shuffling lists takes a fraction of the time and space of shuffling one row per value.
    """
    order = np.argsort(shard_ids, kind="stable")
    starts, counts = find_runs(shard_ids[order])
    offsets = counts_to_offsets(counts)
    lists = {
        name: pa.ListArray.from_arrays(offsets, pa.array(values).take(order))
        for name, values in columns.items()
    }
    return pa.table({"shard": shard_ids[order[starts]].astype(np.int64), **lists})


def flatten_list_columns(table: pa.Table, *col_names: str) -> list[np.ndarray]:
    """Flatten each of the named numeric list columns into a NumPy array."""
    return [pc.list_flatten(table[name]).to_numpy() for name in col_names]
