"""Helpers for running vectorized kernels inside Spark tasks, on slices of bounded size."""

import os
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.llm.arrays import lengths_to_offsets
from marketloom.llm.expressions import text_or_empty, with_struct_fields
from marketloom.session import is_local

# Slices are small enough for a kernel's temporary arrays to fit in the CPU cache.
SLICE_BYTES, SLICE_ROWS = 1 << 17, 96

# A kernel returns one column of values per field of its output schema.
Columns = Sequence[np.ndarray | pa.Array | list]


def add_text_kernel_columns(
    df: DataFrame,
    text_col: str,
    kernel: Callable[[list[str]], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed by ``kernel`` from a list of complete texts.

    Only the text column is sent to the Python workers, and there is no shuffle.
    """

    def apply_to_slices(texts: pa.Array) -> Iterator[Columns]:
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes):
            yield kernel(_decode_texts(texts[row_slice]))

    return annotate_from(
        df, text_or_empty(text_col).cast("binary"), apply_to_slices, schema
    )


def annotate_from(
    df: DataFrame,
    input_col: Column,
    kernel: Callable[[pa.Array], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, which ``kernel`` yields in chunks for each Arrow batch of ``input_col``."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in kernel(batch):
                yield _to_record_batch(columns, arrow_schema).to_struct_array()

    # Mark the UDF as nondeterministic, or Spark would evaluate it again for a filter on its result.
    return with_struct_fields(
        df,
        F.arrow_udf(apply_kernel, StructType.fromDDL(schema)).asNondeterministic()(
            input_col
        ),
    )


def map_texts(
    texts: DataFrame,
    kernel: Callable[[np.ndarray, list[str]], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``texts``, which has ``id`` and ``text`` columns, to any number of rows of ``schema``."""
    arrow_schema = _prepare_arrow_schema(texts.sparkSession, schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_bytes = batch.columns
            for row_slice in slice_by_size(
                pc.binary_length(text_bytes).to_numpy(), slice_bytes
            ):
                yield _to_record_batch(
                    kernel(
                        ids[row_slice].to_numpy(), _decode_texts(text_bytes[row_slice])
                    ),
                    arrow_schema,
                )

    return texts.select(
        "id", text_or_empty("text").cast("binary").alias("text")
    ).mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[list], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to the rows of each ``key``, passed as named tuples. The caller must bound the group size.

    Unlike ``applyInArrow``, this sends many groups per batch, which matters when most groups have only two rows.
    """
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)
    column_names = df.columns

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        record_type = namedtuple("Record", column_names)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield from map(
                    record_type,
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, SLICE_ROWS).columns
                    ),
                )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            row
            for _, group in groupby(iter_records(batches), attrgetter(key))
            for row in kernel(list(group))
        )
        while chunk := list(islice(output_rows, SLICE_ROWS)):
            yield _to_record_batch(
                [list(column) for column in zip(*chunk, strict=True)], arrow_schema
            )

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(apply_kernel, schema)
    )


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``max_size``. An oversized row gets its own slice.

    Each row counts as at least a minimum size, which also bounds the number of rows per slice.
    """
    offsets = lengths_to_offsets(np.maximum(sizes, SLICE_BYTES // SLICE_ROWS))
    start = 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """In local mode, extend the workers' ``PYTHONPATH`` so they import this package from the same path as the driver.

    On a cluster, install the package on the executors or pass it to ``spark-submit --py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    configure_worker_pythonpath(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode("utf-8", "replace") for text in texts.to_pylist()]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, type=field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
