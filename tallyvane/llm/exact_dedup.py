"""Exact document deduplication, ignoring whitespace.

Each task builds counting quotient filters over its documents. Only the filters are shuffled and
merged, and only documents whose fingerprint occurs more than once are compared byte for byte.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyvane.llm.documents import (
    WHITESPACE_PATTERN,
    fetch_texts,
    select_keyed_texts,
    join_to_groups,
    select_documents,
    members,
    save,
)
from tallyvane.llm.quotient_filter import FINGERPRINT_BITS, CountingQuotientFilter
from tallyvane.session import shuffle_partitions

# The fingerprint space is partitioned into regions with one filter each. This approximate limit
# lets a single task merge a region and keeps the false positive rate at about 0.05%.
_DOCUMENTS_PER_REGION = 2_000_000

# Rows a task buffers before flushing them to a new set of filters.
_BUILD_ROWS = 4_000_000

_FILTER_SCHEMA = pa.schema(
    {
        "region": pa.int64(),
        "remainder_bits": pa.int32(),
        "occupied": pa.binary(),
        "run_ends": pa.binary(),
        "remainders": pa.binary(),
        "counted": pa.binary(),
        "counters": pa.binary(),
    }
)


def exact_duplicate_groups(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Assign each document to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared and hashed with ASCII whitespace removed. Each group keeps the text with the
    most code points, breaking ties by smallest id. Lowering ``fingerprint_bits`` produces more
    candidates to compare but never changes the result.

    Null, empty and blank texts form one group. Rows with the same id and text all count towards
    ``group_size`` but are reported once, so every group has exactly one kept row.
    """
    return _find_duplicate_groups(docs, fingerprint_bits).select(
        "doc.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("doc") == col("keeper")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full row for each document kept by :func:`exact_duplicate_groups`."""
    canonical_docs = _find_duplicate_groups(docs, FINGERPRINT_BITS).where(
        col("doc") == col("keeper")
    )
    return select_documents(docs, save(canonical_docs.select("doc"), "kept-documents"))


def _find_duplicate_groups(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    if not 0 <= fingerprint_bits <= FINGERPRINT_BITS:
        raise ValueError(f"fingerprint_bits must be between 0 and {FINGERPRINT_BITS}.")
    texts = select_keyed_texts(docs)
    normalized_text = regexp_replace("text", f"{WHITESPACE_PATTERN}+", "")
    digests = save(texts.select("doc", _digest(normalized_text)), "digests")
    precedence = struct((-length("text")).alias("shortness"), "doc")
    # Grouping by the text itself compares it byte for byte. Each task shuffles one row per group.
    verified_groups = (
        fetch_texts(
            texts, _find_duplicate_candidates(digests, fingerprint_bits), "left_semi"
        )
        .groupBy(normalized_text.alias("body"))
        .agg(F.min(precedence)["doc"].alias("keeper"), members())
        .where(col("members") > 1)
        .select(
            _digest(col("body")),
            "keeper",
            "members",
            col("members").alias("group_size"),
        )
    )
    return join_to_groups(
        digests.distinct(), verified_groups, ["digest"], "left"
    ).select(
        "doc",
        "digest",
        coalesce("keeper", "doc").alias("keeper"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _digest(body: Column) -> Column:
    return unhex(sha2(body, 256)).alias("digest")


def _find_duplicate_candidates(digests: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Return the documents whose fingerprint occurs more than once in the merged filters."""
    min_regions = math.ceil(digests.count() / _DOCUMENTS_PER_REGION)
    num_regions = max(min_regions, shuffle_partitions(digests.sparkSession))
    digest_hash = xxhash64("digest")
    fingerprints = digests.select(
        pmod(shiftright(digest_hash, FINGERPRINT_BITS), num_regions).alias("region"),
        digest_hash.bitwiseAND((1 << fingerprint_bits) - 1).alias("fingerprint"),
        "doc",
    )
    duplicates = (
        fingerprints.drop("doc")
        .mapInArrow(_build_filters, from_arrow_schema(_FILTER_SCHEMA))
        .groupBy("region")
        .applyInArrow(
            _find_duplicate_fingerprints, "region long, fingerprint long, members long"
        )
    )
    return join_to_groups(
        fingerprints, duplicates, ["region", "fingerprint"], "left_semi"
    ).select("doc")


def _build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _BUILD_ROWS:
            yield _build_region_filters(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _build_region_filters(pa.Table.from_batches(buffer))


def _build_region_filters(rows: pa.Table) -> pa.RecordBatch:
    rows = rows.sort_by("region")
    regions, offsets = np.unique(rows["region"].to_numpy(), return_index=True)
    region_fingerprints = np.split(rows["fingerprint"].to_numpy(), offsets[1:])
    filters = [
        {"region": region, **CountingQuotientFilter.build(fingerprints)._asdict()}
        for region, fingerprints in zip(regions.tolist(), region_fingerprints)
    ]
    return pa.RecordBatch.from_pylist(filters, _FILTER_SCHEMA)


def _find_duplicate_fingerprints(filters: pa.Table) -> pa.Table:
    partial_filters = (
        CountingQuotientFilter(**row)
        for row in filters.drop_columns("region").to_pylist()
    )
    fingerprints, counts = CountingQuotientFilter.merge(partial_filters).entries()
    duplicates = fingerprints[counts > 1]
    region = np.full(len(duplicates), filters["region"][0].as_py(), np.int64)
    return pa.table(
        {"region": region, "fingerprint": duplicates, "members": counts[counts > 1]}
    )
