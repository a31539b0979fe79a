"""Test operators against brute-force results, using the code paths for large inputs."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, log2, spark_partition_id, when

from tallyvane.operators import distributions, keyed, ordering, reshaping, skew
from tallyvane.operators.components import find_connected_components
from tallyvane.operators.date_ranges import filter_overlapping, find_overlapping_pairs
from tallyvane.operators.json_fields import filter_by_json_key
from tallyvane.operators.json_paths import typed_paths
from tallyvane.operators.nearest import find_nearest_sites
from tallyvane.operators.outliers import remove_outliers_iteratively, zscore_anomalies
from tallyvane.operators.periods import split_by_period
from tallyvane.operators.profiling import profile_columns
from tallyvane.operators.sketches import frequent_items
from tests import brute_force
from tests.comparing import as_tuples, assert_rows

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table whose keys are one third 0, one third null and one third unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(6000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, skewed_facts, how):
    lookup_df = frame(
        [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (-1, "e")], "key int, label string"
    )
    salted_df = skew.lookup_join(skewed_facts, lookup_df, ["key"], how)
    assert_rows(salted_df, as_tuples(skewed_facts.join(lookup_df, "key", how)))


def test_salted_join_spreads_hot_keys_across_partitions(spark, skewed_facts):
    joined_df = skew.lookup_join(
        skewed_facts, spark.range(6000).toDF("key"), ["key"], "left"
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) < 6000 / 4


def test_full_outer_join_cannot_be_salted(skewed_facts):
    with pytest.raises(ValueError, match="cannot be salted"):
        skew.lookup_join(skewed_facts, skewed_facts, ["key"], "full")


def test_frequent_items_meet_error_bounds_when_sketch_overflows(spark):
    item = when(col("id") % 2 == 0, col("id")).otherwise(-floor(log2("id")))
    df = spark.range(200_000, numPartitions=300).select(item.alias("item"))
    exact = Counter(row[0] for row in as_tuples(df))
    approx = frequent_items(df, col("item"), min_share=0.02, tolerance=0.01).collect()
    assert {item for item, count in exact.items() if count >= 4000} <= {
        row.item for row in approx
    }
    for row in approx:
        assert exact[row.item] >= 2000 and abs(row.estimate - exact[row.item]) <= 2000


def test_deduplication_keeps_one_whole_row_per_key(frame):
    df = frame(
        [("a", 2, None), ("a", 1, "x"), (None, 5, "y")],
        "key string, at int, note string",
    )
    assert_rows(
        keyed.first_per_key(df, ["key"], ["at"]), [("a", 1, "x"), (None, 5, "y")]
    )
    assert_rows(
        keyed.latest_per_key(df, ["key"], ["at"]), [("a", 2, None), (None, 5, "y")]
    )


def test_upsert_writes_incoming_nulls_and_preserves_unlisted_columns(frame):
    schema = "key int, measure double, label string"
    target_df = frame([(1, 1.0, "old"), (2, 2.0, None)], schema)
    batch_df = frame([(2, None, "new"), (3, 3.0, "new")], schema)
    unmatched = [(1, 1.0, "old", "kept"), (3, 3.0, "new", "inserted")]
    updated_df = keyed.upsert(target_df, batch_df, ["key"], update=["measure"])
    assert_rows(updated_df, [*unmatched, (2, None, None, "updated")])
    assert_rows(
        keyed.upsert(target_df, batch_df, ["key"]),
        [*unmatched, (2, None, "new", "replaced")],
    )


def test_filter_new_rows_skips_existing_and_null_keys(frame):
    target_df = frame([(1,), (1,)], "key int")
    batch_df = frame([(1,), (2,), (None,)], "key int")
    assert_rows(keyed.filter_new_rows(target_df, batch_df, ["key"]), [(2,)])


def test_split_by_period_assigns_each_row_exactly_once(frame):
    days = [None, *(date(2025, 1, day) for day in (1, 2, 3, 4))]
    periods = split_by_period(
        frame([(day,) for day in days], "day date"), "day", [days[2], days[4]]
    )
    days_by_period = [[row.day for row in period_df.collect()] for period_df in periods]
    assert days_by_period == [days[:2], days[2:4], days[4:]]


def test_assigned_ids_are_consecutive_in_sort_order(frame, draw):
    values = draw.sample(range(10**6), 2000)
    df = frame([(value,) for value in values], "value int")
    numbered_df = ordering.assign_ids(df, ["value"], "id", start=2**40)
    assert_rows(numbered_df, enumerate(sorted(values), start=2**40))


def test_salted_sort_spreads_duplicates_across_partitions(skewed_facts):
    sorted_df = ordering.sort_with_salt(skewed_facts.fillna(0), "key")
    rows = as_tuples(sorted_df.select("*", spark_partition_id()))
    assert rows == sorted(rows)
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 6000 / 4


def test_rank_descending_matches_brute_force(frame, draw):
    rows = [(draw.choice("aab"), draw.randrange(200)) for _ in range(600)]
    expected = [
        (*row, 1 + sum(g == row[0] and s > row[1] for g, s in rows)) for row in rows
    ]
    scores_df = frame([*rows, ("a", None)], "team string, score int")
    assert_rows(
        ordering.rank_descending(scores_df, ["team"], "score", "rank"), expected
    )


def test_box_stats_match_numpy_including_null_group(frame, draw):
    groups = {
        "wide": [draw.gauss(0, 1) ** 3 for _ in range(402)],
        None: [1.0, 2.0],
        "one": [5.0],
    }
    expected = []
    for name, values in groups.items():
        q1, median, q3 = map(float, np.quantile(values, [0.25, 0.5, 0.75]))
        inliers = [
            v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)
        ]
        n_outliers = len(values) - len(inliers)
        expected.append(
            (name, len(values), q1, median, q3, min(inliers), max(inliers), n_outliers)
        )
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    stats_df = distributions.box_stats(
        frame(rows, "name string, value double"), ["name"], "value"
    )
    assert_rows(stats_df, expected)


def test_quantiles_are_exact_when_most_slices_are_pruned(frame, draw, monkeypatch):
    monkeypatch.setattr(ordering, "_SLICE_SIZE_LOG2", 1)
    groups = {
        size: [float(draw.randrange(size)) for _ in range(size)]
        for size in range(1, 60)
    }
    df = frame(
        [(size, v) for size in groups for v in groups[size]], "size int, value double"
    )
    counts_df = ordering.cumulative_counts(
        df, ["size"], "value", around=distributions.QUARTILES
    )
    assert counts_df.count() < df.distinct().count() / 2
    quartiles = [
        distributions.linear_quantile("value", q) for q in distributions.QUARTILES
    ]
    expected = [
        (size, *np.quantile(groups[size], [0.25, 0.5, 0.75]).tolist())
        for size in groups
    ]
    assert_rows(counts_df.groupBy("size").agg(*quartiles), expected)


def test_histogram_bins_boundary_values_exactly(frame):
    amounts_df = frame(
        [(Decimal(n) / 10,) for n in (0, 1, 2, 3)], "amount decimal(18,2)"
    )
    expected = [(1, 0.0, 0.1, 1), (2, 0.1, 0.2, 1), (3, 0.2, 0.3, 2)]
    assert_rows(distributions.histogram(amounts_df, "amount", bins=3), expected)


@pytest.mark.parametrize(
    ("value", "data_type"), [(2, "int"), (2.0, "double"), (Decimal(2), "decimal")]
)
def test_constant_column_has_histogram_but_no_density_curve(frame, value, data_type):
    df = frame([(value,), (value,), (None,)], f"value {data_type}")
    assert_rows(
        distributions.histogram(df, "value", 2), [(1, 1.5, 2.0, 0), (2, 2.0, 2.5, 2)]
    )
    assert distributions.density_curve(df, "value").isEmpty()


def test_profile_handles_special_column_names_and_non_numeric_types(frame):
    df = frame(
        [([1], date(2025, 1, 2)), (None, None)], "`a.b` array<int>, `born on` date"
    )
    profile_df = profile_columns(df).select(
        "column_name", "null_count", "q50", "max_text"
    )
    assert_rows(
        profile_df, [("a.b", 1, None, None), ("born on", 1, None, "2025-01-02")]
    )


def test_groups_without_variance_have_no_anomalies(frame):
    df = frame(
        [("one", 1.0), *[("stuck", 0.1)] * 9, ("none", None)],
        "key string, value double",
    )
    assert zscore_anomalies(df, ["key"], "value", threshold=0).isEmpty()


@pytest.mark.parametrize("partitions", [1, 7])
def test_outlier_removal_is_independent_of_partitioning(frame, draw, partitions):
    rows = [
        *(("spiky", draw.gauss(20, 1)) for _ in range(300)),
        *(("spiky", 20 + (-6.0) ** power) for power in range(1, 6)),
        *[("stuck", 0.1)] * 30,
        ("stuck", 50.0),
        ("single", 3.0),
        ("unmeasured", None),
        (None, 1.0),
    ]
    df = frame(rows, "key string, value double")
    stats_df = remove_outliers_iteratively(df.repartition(partitions), ["key"], "value")
    assert_rows(stats_df, brute_force.peel(rows))


def test_outlier_removal_keeps_values_at_exactly_three_sigma(frame):
    means = [round(20 + tenths / 10, 1) for tenths in range(20)]
    rows = [
        (mean, round(mean + offset, 1))
        for mean in means
        for offset in [*[0] * 17, -1.5, 1.5]
    ]
    stats_df = remove_outliers_iteratively(
        frame(rows, "key double, value double").repartition(5), ["key"], "value"
    )
    assert_rows(stats_df, [(mean, 19, 0, 0, mean, 0.5) for mean in means])


def test_nearest_sites_match_brute_force(frame, draw):
    def random_points(count, lat, lon, spread):
        offsets = [(draw.uniform(-1, 1), draw.uniform(-2, 2)) for _ in range(count)]
        return [(lat + dlat * spread, lon + dlon * spread) for dlat, dlon in offsets]

    def haversine_km(point1, point2):
        (lat1, lon1), (lat2, lon2) = np.radians(point1), np.radians(point2)
        lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon1 - lon2) / 2) ** 2
        return float(
            2 * 6371 * np.arcsin(np.sqrt(np.sin((lat1 - lat2) / 2) ** 2 + lon_term))
        )

    edge_cases = [
        (90.0, 10.0),
        (90.0, -170.0),
        (5.0, 180.0),
        (5.0, -180.0),
        (-40.0, 179.9),
    ]
    ties = [(0.0, -31.0), (0.0, -29.0), (1e-300, 0.0), (2e-300, 0.0)]
    sites = [
        *random_points(150, 20, 75, 3),
        *random_points(40, 20, 75, 1e-6),
        *edge_cases,
        *ties,
    ]
    points = [
        *random_points(80, 0, 0, 90),
        *random_points(40, 20, 75, 1e-5),
        *sites[140:],
    ]
    points += [(-40.0, -179.9), (0.0, -30.0)]
    expected = []
    for point in points:
        min_distance = min(haversine_km(point, site) for site in sites)
        site = min(
            site for site in sites if haversine_km(point, site) <= min_distance + 1e-6
        )
        expected.append((*point, *site, haversine_km(point, site)))
    schema = "lat double, lon double"
    nearest_df = find_nearest_sites(frame(points * 2, schema), frame(sites * 2, schema))
    assert_rows(nearest_df.orderBy("lat", "lon"), sorted(expected), in_order=True)


def test_filter_by_json_key_preserves_precision_and_allows_any_key(frame):
    cases = {
        '{"k":6,"_checksum":"abc","_checksum_":[1]}': "6",
        '{"k": 1e400}': "1e400",
        '{"a\\"1":2,"k":-0.12345678901234567890123}': "-0.12345678901234567890123",
        '{"k": [1.10, {"a": "7", "b": 1E-400}, true]}': '[1.10,{"a":"7","b":1E-400},true]',
        '{"k":"5 \\"km\\" \\u00e9"}': '5 "km" é',
        '{"k":null}': None,
    }
    unmatched = [
        '{"k":01}',
        '{"k":1} 2',
        '{"a":{"k":1}}',
        '[{"k":1}]',
        '{"K":1}',
        "{k:1}",
        None,
    ]
    df = frame([(text,) for text in [*cases, *unmatched]], "text string")
    assert_rows(filter_by_json_key(df, "text", "k", "value"), cases.items())
    assert_rows(
        filter_by_json_key(df, "text", "_checksum", "value").select("value"), [("abc",)]
    )


def test_json_paths_are_found_at_any_depth_in_objects_only():
    paths = typed_paths('{"a": [[1], "2", {"b": null}], "a[]": "x", "\\u0041": true}')
    assert paths == {
        ("$", "object"),
        ("$.A", "boolean"),
        ("$.a", "array"),
        *(("$.a[]", json_type) for json_type in ("array", "string", "object")),
        ("$.a[][]", "number"),
        ("$.a[].b", "null"),
    }
    assert not any(
        map(typed_paths, [None, "", "[{}]", '{"a": NaN}', "{} {}", '{"a": 1,}'])
    )


def test_connected_components_handle_long_chains_and_hubs(frame, draw):
    ids = draw.sample(range(-500, 500), 300)
    chain = [(ids[n], f"mail{n // 2}", f"phone{(n + 1) // 2}") for n in range(150)]
    hub = [(row_id, "hub", None) for row_id in ids[150:296]]
    singletons = [(ids[296], "x", None), (ids[297], None, "x"), (ids[298], None, None)]
    rows = [*chain, *hub, *singletons]
    people_df = frame(rows, "id bigint, mail string, phone string")
    components_df = find_connected_components(
        people_df, "id", [col("mail"), col("phone")]
    )
    assert_rows(components_df, brute_force.find_linked_groups(rows))


def test_date_range_overlaps_match_brute_force(frame, draw):
    rows = []
    for row_id in range(250):
        start = date(1970, 1, 1) + timedelta(days=draw.randrange(-700, 700))
        days = draw.choice([None, -2, 0, 1, 2, 8, 9, 64, 65, 512, 513])
        rows.append(
            (
                row_id,
                row_id % 2,
                start,
                None if days is None else start + timedelta(days),
            )
        )
    ranges_df = frame(rows, "id int, key int, from_date date, to_date date")
    expected = []
    for a, b in combinations(rows, 2):
        start = max(a[2], b[2])
        end = min(a[3] or date.max, b[3] or date.max)
        if a[1] == b[1] and start < end:
            expected.append((a[1], a[0], b[0], start, None if end == date.max else end))
    assert_rows(find_overlapping_pairs(ranges_df, ["key"], "id"), expected)

    query_date = rows[0][2]
    overlapping = [row for row in rows if row[2] <= query_date < (row[3] or date.max)]
    assert_rows(
        filter_overlapping(ranges_df, query_date, query_date + timedelta(1)),
        overlapping,
    )
    assert filter_overlapping(ranges_df, query_date, query_date).isEmpty()


@pytest.mark.parametrize("year", [2024, 1999])
def test_pivot_rejects_duplicate_cells_even_in_unselected_columns(frame, year):
    df = frame([(1, year, 5), (1, year, 5)], "month int, year int, total int")
    with pytest.raises(PySparkException, match="holds a cell twice"):
        reshaping.pivot_values(df, "month", "year", "total", {2024: "y2024"}).collect()


def test_long_range_is_expanded_without_gaps(frame):
    df = frame([(-5, 9000), (3, 3)], "first bigint, last bigint")
    expanded_df = reshaping.expand_range(df, col("first"), col("last"), "step").select(
        "step"
    )
    assert_rows(expanded_df, [(step,) for step in [*range(-5, 9001), 3]])
