"""Helpers for running NumPy code over a DataFrame in size-bounded batches, without a shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linekeeper.llm.columns import passthrough_columns

SLICE_BYTES = 1 << 20


def map_arrow_slices(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column],
    batch_fn: Callable[..., Sequence],
    result_ddl: str,
) -> DataFrame:
    """Apply ``batch_fn`` to ``inputs``, returning the ``keep`` columns and those in ``result_ddl``.

    ``batch_fn`` takes one Arrow array per input and returns one array or list per result column.
    Each call receives at most ``SLICE_BYTES``, or a single row, which bounds its memory use.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_cols = passthrough_columns(keep, result_schema.names)
    num_passthrough = len(passthrough_cols)
    output_schema = StructType([*df.select(*passthrough_cols).schema, *result_schema])
    output_names = output_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                values = map(
                    _as_array, batch_fn(*chunk.columns[num_passthrough:]), arrow_types
                )
                yield pa.record_batch(
                    [*chunk.columns[:num_passthrough], *values], names=output_names
                )

    selected_df = df.select(*passthrough_cols, *inputs)
    renamed_df = selected_df.toDF(
        *(f"column_{i}" for i in range(len(selected_df.columns)))
    )
    return renamed_df.mapInArrow(process_batches, output_schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets plus the final end offset."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint))
        yield from _split_batch(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch


def _as_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
