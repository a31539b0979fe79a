"""Tests for data mixing: per-source targets, document repetition and ordering."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyvane.llm import jobs
from tallyvane.llm.documents import save
from tallyvane.llm.mixing import (
    Curriculum,
    mix_documents,
    plan_mix,
    texts_in_written_order,
)
from tallyvane.session import session_settings
from tests.comparing import as_tuples, assert_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_corpus(**doc_counts: int) -> list[tuple]:
    """Build the given number of 1-9 word documents per source; ``null`` becomes a null source."""
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    return [
        (n, "w " * (1 + n % 9), None if s == "null" else s)
        for n, s in enumerate(sources)
    ]


def compute_redistributed_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2.0 * sizes[name]
            del weights[name]


def test_targets_are_redistributed_and_met_with_whole_documents(corpus, cluster_like):
    rows = make_corpus(Z=5, a=300, b=60, c=100, é=40, null=70) + [
        (900, None, "d"),
        (901, " ", "a"),
    ]
    plan = plan_mix(corpus(rows, DOCUMENT_SCHEMA), jobs.CURRICULUM).collect()
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = compute_redistributed_targets(sizes)
    assert sum(target == 2 * sizes[name] for name, target in targets.items()) >= 3
    assert sorted(row.doc_id for row in plan) == [row[0] for row in rows]
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * len(row.positions) and len(row.positions) <= 2
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 4.5 for name, target in targets.items()
    )
    first_positions = [row.positions[0] if row.positions else 2 for row in plan]
    assert first_positions == sorted(first_positions)


def test_cumulative_word_counts_follow_schedules(frame):
    schedules = {"rise": [0, 4], "pause": [3, 0, 0, 3], "flat": [1]}
    docs_df = frame(
        make_corpus(rise=400, pause=400, flat=400, unnamed=20), DOCUMENT_SCHEMA
    )
    samples, targets = defaultdict(list), {}
    for row in plan_mix(
        docs_df, Curriculum(schedules, volume=1, max_epochs=2.5)
    ).collect():
        samples[row.source] += [(position, row.size) for position in row.positions]
        targets[row.source] = row.target
    assert targets["unnamed"] == 0 and not samples["unnamed"]
    assert targets["rise"] == pytest.approx(2 * targets["flat"])
    grid = (np.arange(30_000) + 0.5) / 30_000
    for name, knots in schedules.items():
        rates = np.interp(grid, np.linspace(0, 1, len(knots)), knots)
        for cutoff in np.linspace(0, 1, 21):
            expected = targets[name] * rates[grid < cutoff].sum() / rates.sum()
            assert (
                abs(
                    sum(size for pos, size in samples[name] if pos <= cutoff) - expected
                )
                <= 4.6
            )


def test_mix_order_matches_plan_regardless_of_partitioning(spark, corpus, cluster_like):
    docs_df = corpus(make_corpus(a=40, b=90, null=30), DOCUMENT_SCHEMA)
    plan = plan_mix(docs_df, jobs.CURRICULUM).collect()
    expected = [
        i for _, i in sorted((pos, row.doc_id) for row in plan for pos in row.positions)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed_df = mix_documents(docs_df.repartition(5), jobs.CURRICULUM)
        assert mixed_df.columns == docs_df.columns
        assert [row[0] for row in as_tuples(mixed_df)] == expected
        saved_df = save(mixed_df, "mix")
    assert len(saved_df.inputFiles()) == 3
    assert_rows(
        texts_in_written_order(saved_df).select("sequence", "doc_id"),
        enumerate(expected),
    )
    assert texts_in_written_order(docs_df).filter("sequence IS NULL").count() == 160


def test_duplicate_rows_count_separately_when_all_sources_are_exhausted(corpus):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c", None)]
    mixed_df = mix_documents(
        corpus(rows, DOCUMENT_SCHEMA), Curriculum([[1]], volume=9, max_epochs=2)
    )
    assert_rows(mixed_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows * 2])


@pytest.mark.parametrize(
    "settings", [([],), ([[]],), ([[1, -1]],), ([[1]], 0), ([[1]], 1, 0)]
)
def test_rejects_invalid_curricula(settings):
    with pytest.raises(ValueError):
        Curriculum(*settings)
