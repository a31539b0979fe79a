"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallyvane.llm import hamming, jobs
from tallyvane.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tallyvane.sources.tables import read_table
from tests.comparing import as_tuples, assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    find_connected_components,
    numbered,
    generate_prose,
    replace_random_words,
)


def compute_reference_simhash(text: str | None, width: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - width, 0) + 1) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_groups(
    hashes: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(hashes, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(list(hashes), edges)


@given(st.text("abAZÉé \t\n\x0b\x1c\x85 ", max_size=60), st.integers(1, 5))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text, width):
    assert simhash(text.encode(), width) % 2**64 == compute_reference_simhash(
        text, width
    )


def test_simhash_uses_every_shingle_of_long_text():
    text = generate_prose(1, 70_000)
    assert simhash(text.encode(), 4) % 2**64 == compute_reference_simhash(text)


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**6, 10**8, 10**11])
)
def test_close_fingerprints_share_blocking_key_at_any_corpus_size(flipped_bits, count):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(mask & difference == 0 for mask in hamming.block_masks(4, count))


def test_blocking_keys_widen_with_corpus_size_to_keep_buckets_small():
    for count in (10**5, 10**7, 10**9, 10**11):
        min_key_bits = min(
            (mask % 2**64).bit_count() for mask in hamming.block_masks(4, count)
        )
        assert count / 2**min_key_bits < 1000


def test_job_matches_pairwise_comparison(spark, small_dir):
    texts = as_tuples(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in texts}
    groups = compute_reference_groups(fingerprints, 4)
    assert len(set(groups.values())) < len(groups)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(jobs.near_duplicates(spark, small_dir), expected)


def test_handles_edge_case_texts_and_skewed_group(corpus):
    base = generate_prose(1, 400)
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *[base] * 20,
            *(replace_random_words(base, seed) for seed in range(20)),
        ]
    )
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in rows}
    groups = compute_reference_groups(fingerprints, 4)
    actual = as_tuples(near_duplicate_groups(corpus(rows)))
    assert sorted(
        (doc_id, fp % 2**64, group) for doc_id, fp, group in actual
    ) == sorted(
        (doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints
    )


def test_tiling_preserves_connectivity_and_limits_pair_count(frame, monkeypatch):
    monkeypatch.setattr(hamming, "_JOIN_TILE_ROWS", 40)
    monkeypatch.setattr(hamming, "_SCOUT_TILE_ROWS", 16)
    rng = random.Random(5)
    dense = {rng.getrandbits(10) for _ in range(500)}
    sparse = {1 << 62 | 0xFF << 40 | rng.getrandbits(22) for _ in range(300)}
    chain = {-1 << 4 * step for step in range(8)}
    values = sorted(dense | sparse | chain)
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    nodes_df = frame(list(fingerprints.items()), "node long, fingerprint long")
    pair_counts = []

    def count_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    expected = compute_reference_groups(fingerprints, 4)
    assert_rows(
        hamming.cluster_fingerprints(nodes_df, 4, count_pairs).drop("fingerprint"),
        expected.items(),
    )
    dense_edge_count = sum((a ^ b).bit_count() <= 4 for a, b in combinations(dense, 2))
    assert pair_counts[1] > 0 and sum(pair_counts) < dense_edge_count / 10
    connected = {
        fingerprints[n]
        for node, root in expected.items()
        if node != root
        for n in (node, root)
    }
    assert {
        row[0] for row in as_tuples(hamming.close_fingerprints(nodes_df, 4))
    } == connected


def test_large_group_avoids_quadratic_self_join(frame, monkeypatch):
    monkeypatch.setattr(hamming, "_JOIN_TILE_ROWS", 40)
    join_input_counts = []
    original_self_join = hamming._self_join

    def count_rows(cells_df, *args):
        join_input_counts.append(cells_df.count())
        return original_self_join(cells_df, *args)

    monkeypatch.setattr(hamming, "_self_join", count_rows)
    # Both share buckets with the group. The neighbour matches one member; the outlier matches none.
    neighbour, outlier = 0b1111 << 58, 0b11111 << 52
    values = [*range(4096), neighbour, outlier]
    nodes_df = frame(
        [(value, value) for value in values], "node long, fingerprint long"
    )

    matches = as_tuples(hamming.close_fingerprints(nodes_df, 4))
    assert {row[0] for row in matches} == set(values) - {outlier}
    group_sizes_df = hamming.cluster_fingerprints(nodes_df, 4).groupBy("group").count()
    assert_rows(group_sizes_df, [(0, 4097), (outlier, 1)])
    assert max(join_input_counts) < 1.2 * len(values) * len(
        hamming.block_masks(4, len(values))
    )


def test_keeps_one_row_per_group_and_preserves_columns(corpus):
    first = generate_prose(1, 2000)
    second = generate_prose(2, 80)
    third = generate_prose(3, 80)
    expected = [(5, replace_random_words(first, 0)), (9, second), (9, third)]
    deduplicated_df = drop_near_duplicates(
        corpus([(7, first), (None, first), (9, second), *expected])
    )
    assert_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


@pytest.mark.parametrize("settings", [{"shingle_words": 0}, {"max_distance": 64}])
def test_rejects_invalid_settings(corpus, settings):
    with pytest.raises(ValueError):
        near_duplicate_groups(corpus([(1, "a")]), **settings)
