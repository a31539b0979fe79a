"""Helpers for applying Python functions to Arrow batches of text in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes of memory per byte of input text.
_SLICE_BYTES = 4 * 1024 * 1024


def slices(values: pa.Array) -> Iterator[slice]:
    """Split an array into consecutive row ranges that exceed ``_SLICE_BYTES`` by at most one row."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def sanitize_utf8(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(text, lit("")))


def compute_columns(
    rows: DataFrame,
    keep: Sequence[Column | str],
    input_cols: Sequence[Column],
    func: Callable[..., Sequence],
    output_ddl: str,
) -> DataFrame:
    """Return the ``keep`` columns followed by the computed columns declared in ``output_ddl``.

    ``func`` takes one Arrow array per input column and returns one array or list per output column.
    Batches are split by applying :func:`slices` to the first input column.
    """
    passthrough_schema = rows.select(*keep).schema
    computed_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_schema, *computed_schema])
    num_passthrough = len(passthrough_schema)
    names = schema.names
    computed_types = to_arrow_schema(computed_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch.column(num_passthrough)):
                columns = batch[row_slice].columns
                results = map(
                    pa.array, func(*columns[num_passthrough:]), computed_types
                )
                yield pa.RecordBatch.from_arrays(
                    [*columns[:num_passthrough], *results], names
                )

    aliased_inputs = [
        column.alias(f"_input_{i}") for i, column in enumerate(input_cols)
    ]
    return rows.select(*keep, *aliased_inputs).mapInArrow(process_batches, schema)
