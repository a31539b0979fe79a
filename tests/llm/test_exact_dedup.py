"""Tests for counting quotient filters and the exact deduplication built on them."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyvane.llm import documents, exact_dedup, jobs, sql
from tallyvane.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tallyvane.llm.quotient_filter import CountingQuotientFilter
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    numbered,
    generate_prose,
)

# Values near both ends of the range make runs collide and overflow past the last canonical slot.
FINGERPRINTS = st.lists(
    st.integers(0, 2**32 - 1) | st.integers(0, 20) | st.integers(2**32 - 20, 2**32 - 1)
)


def build(values: list[int]) -> CountingQuotientFilter:
    return CountingQuotientFilter.build(np.array(values, np.int64))


@given(FINGERPRINTS)
def test_filter_returns_sorted_fingerprints_with_counts(values):
    assert list(zip(*build(values).entries())) == sorted(Counter(values).items())


@given(st.lists(FINGERPRINTS, min_size=1, max_size=4))
def test_merging_filters_of_any_size_is_lossless(partitions):
    assert CountingQuotientFilter.merge(map(build, partitions)) == build(
        sum(partitions, [])
    )


def test_filter_is_smaller_than_raw_fingerprints():
    values = np.random.default_rng(0).integers(0, 2**32, 100_000)
    assert sum(map(len, CountingQuotientFilter.build(values)[1:])) < 3.2 * len(values)


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, sql.EXACT_DUPLICATE_GROUPS)


@pytest.mark.parametrize("bits", [32, 0])
def test_fingerprint_collisions_are_resolved_by_content(
    corpus, cluster_like, monkeypatch, bits
):
    monkeypatch.setattr(documents, "_PIECE_ROWS", 8)
    monkeypatch.setattr(documents, "_SIEVE_BITS", 128)
    monkeypatch.setattr(exact_dedup, "_BUILD_ROWS", 1)
    whitespace_variants = ["ab c", "a bc", "a\tb\nc", "abc", "ab c", "é é", "éé  "]
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *whitespace_variants,
            *["hot text"] * 60,
            *(generate_prose(n, 9) for n in range(60)),
        ]
    )
    groups = {}
    for doc_id, text in rows:
        content = b"".join((text or "").encode().split())
        groups.setdefault(content, []).append((-len(text or ""), doc_id))
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    ]
    assert_rows(exact_duplicate_groups(corpus(rows), bits), expected)


def test_handles_duplicate_rows_and_null_ids(corpus):
    docs_df = corpus([(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c")])
    assert_rows(
        exact_duplicate_groups(docs_df).drop("text_sha256"),
        [(1, 1, 3, True), (None, 1, 3, False), (1, 1, 1, True), (None, None, 1, True)],
    )
    expected = [(1, "a"), (1, "b"), (None, "c")]
    assert_rows(
        drop_exact_duplicates(docs_df),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected],
    )
