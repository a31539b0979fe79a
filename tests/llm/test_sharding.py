"""Tests for minimax shard assignment against a dynamic programming reference."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyvane.llm import jobs, sharding
from tallyvane.sources.tables import read_table
from tests.comparing import as_tuples, assert_rows

INPUT_SCHEMA = "id long, k long, bytes long"


def shard(df, num_shards: int):
    sharded_df = sharding.assign_shards(
        df, col("k"), col("bytes"), col("id"), num_shards
    )
    return sharded_df.select("id", "k", "bytes", "shard", "slot")


def find_min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    offsets = best = np.array([0, *accumulate(sizes)])
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: n + 1], offsets[n] - offsets[: n + 1]).min()
            for n in range(len(offsets))
        ]
    return best[-1]


@pytest.mark.parametrize(
    "shards, hot_rows, fan_out_bits", [(8, 0, 2), (8, 400, 10), (37, 0, 3)]
)
def test_minimises_largest_shard_size(
    frame, monkeypatch, shards, hot_rows, fan_out_bits
):
    monkeypatch.setattr(sharding, "_FAN_OUT_BITS", fan_out_bits)
    monkeypatch.setattr(sharding, "_MARGIN_ROWS", 4)
    rng = random.Random(shards)
    keys = [
        -(2**63),
        2**63 - 1,
        *range(50),
        *(rng.getrandbits(64) - 2**63 for _ in range(600)),
    ]
    keys = [*keys, *rng.choices(keys, k=150), *[keys[99]] * hot_rows]
    rows = [(n, key, int(rng.lognormvariate(5, 1.2)) + 1) for n, key in enumerate(keys)]
    actual = sorted(
        as_tuples(shard(frame(rows, INPUT_SCHEMA), shards)), key=lambda row: row[3:]
    )

    assert [row[:3] for row in actual] == sorted(rows, key=lambda row: (row[1], row[0]))
    shard_sizes = Counter()
    group_sizes = Counter()
    shards_by_key = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for _, key, size, shard_id, slot in actual:
        shard_sizes[shard_id] += size
        group_sizes[key] += size
        shards_by_key[key].add(shard_id)
        slots_by_shard[shard_id].append(slot)
    assert max(shard_sizes.values()) == find_min_shard_capacity(
        list(group_sizes.values()), shards
    )
    assert sorted(shard_sizes) == list(range(shards))
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_key.values())
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_handles_nulls_duplicates_and_fewer_groups_than_shards(corpus):
    rows = [(1, None, 5), (2, 7, None), (3, 7, 4), (3, 7, 4), (None, 9, -3), (4, 9, 1)]
    assignments = [(0, 0), (1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]
    assert_rows(
        shard(corpus(rows, INPUT_SCHEMA), 5),
        [row + assignment for row, assignment in zip(rows, assignments)],
    )


def test_handles_single_shard_with_zero_size_rows(frame):
    rows = [(1, 1, 0), (2, 2, 0)]
    assert_rows(shard(frame(rows, INPUT_SCHEMA), 1), [(1, 1, 0, 0, 0), (2, 2, 0, 0, 1)])


def test_job_balances_bytes_and_colocates_duplicates(spark, sample_dir):
    texts = dict(
        as_tuples(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    sharded_df = jobs.balanced_shards(spark, sample_dir)
    assert sharded_df.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int>"
    )
    shard_sizes, shard_by_text = Counter(), {}
    for doc_id, size, checksum, _, shard_id, _, _ in as_tuples(sharded_df):
        data = texts.pop(doc_id).encode()
        assert (size, checksum) == (len(data) + 1, zlib.crc32(data))
        assert shard_by_text.setdefault(data, shard_id) == shard_id
        shard_sizes[shard_id] += size
    assert not texts and sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.05 * shard_sizes.total() / 8
