"""Run numpy code over a DataFrame in Arrow batches, with bounded memory use."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanmart.llm.arrays import group_offsets

# Result columns by name: lists, numpy arrays or Arrow arrays of equal length.
Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Intermediate arrays are roughly a dozen times the size of the input text, so this slice size
# keeps them close to the size of the CPU cache.
SLICE_BYTES = 2**20
_GROUP_BATCH_BYTES = 3 * SLICE_BYTES


def slice_batches(
    batches: Iterable[pa.RecordBatch], size_col: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of one row plus at most `max_bytes` more bytes of `size_col`."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[size_col]).fill_null(0).to_numpy()
        )
        for start, end in pairwise(group_offsets(cumulative_bytes // max_bytes)):
            yield batch.slice(start, end - start)


def map_texts(
    func: Callable[..., Columns], schema: str, text: Column, *cols: Column
) -> Column:
    """Apply `func` to Arrow arrays of `text` and `cols`, returning a struct column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, inputs), "text"
        ):
            yield pa.RecordBatch.from_pydict(
                func(*batch.columns), arrow_schema
            ).to_struct_array()

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    return arrow_udf(run, spark_schema).asNondeterministic()(
        struct(text.alias("text"), *cols)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(run, spark_schema)


def map_slices(
    df: DataFrame, size_col: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to slices of the input, each bounded by the byte size of `size_col`."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, size_col)), schema
    )


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    order: Sequence[Column | str] = (),
    size_col: str | None = None,
) -> DataFrame:
    """Apply `func` to sorted batches that each contain many complete groups.

    Keys must be non-null integers, and the caller must ensure that group sizes are bounded.
    For wide rows, pass `size_col` to limit batches by the byte size of that column.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if size_col:
            batches = slice_batches(batches, size_col, _GROUP_BATCH_BYTES)
        return map(func, rebatch_by_group(batches, keys))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order), run, schema
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no group is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(*(combined[key].to_numpy() for key in keys))[
            -2
        ]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
