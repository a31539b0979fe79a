"""Discover the paths and value types in a column of schemaless JSON."""

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_validate_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT = "$"

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}


def path_counts(df: DataFrame, group_col: str, json_col: str) -> DataFrame:
    """Count the ``documents`` in each group that contain each ``path`` and ``json_type`` pair.

    Paths have the form ``$.weather[].id``. Only strings that are exactly one JSON object are
    counted, and each of those has the root path ``$``.

    SQL cannot recurse into values of unknown depth, so the traversal runs in Python. Each batch
    is aggregated map-side, and only the partial counts are shuffled.
    """
    count_fields = StructType.fromDDL("path string, json_type string, documents bigint")
    schema = StructType([df.schema[group_col], *count_fields])
    arrow_schema = to_arrow_schema(schema)

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, json_strings = (values.to_pylist() for values in batch.columns)
            totals = Counter()
            for (key, paths), doc_count in Counter(
                zip(keys, map(typed_paths, json_strings))
            ).items():
                totals.update({(key, *entry): doc_count for entry in paths})
            records = [
                dict(zip(schema.names, (*entry, n))) for entry, n in totals.items()
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    counts_df = df.select(group_col, try_validate_utf8(json_col)).mapInArrow(
        count_paths, schema
    )
    return counts_df.groupBy(group_col, "path", "json_type").agg(
        F.sum("documents").alias("documents")
    )


def typed_paths(text: str | None) -> frozenset[tuple[str, str]]:
    """Return a JSON object's (path, type) pairs, including the root; empty for any other input."""
    try:
        document = json.loads(
            text or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return frozenset()
    paths = set()
    stack = [(ROOT, document)] if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        paths.add(
            (
                path.encode(errors="replace").decode(),
                _TYPE_NAMES.get(type(value), "null"),
            )
        )
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return frozenset(paths)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")
