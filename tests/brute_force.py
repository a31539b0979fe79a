"""Brute-force Python reference implementations of operators that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from statistics import fmean, stdev


def group_values_by_key(pairs: Iterable[tuple]) -> dict:
    grouped = defaultdict(list)
    for key, value in pairs:
        if key is not None and value is not None:
            grouped[key].append(value)
    return grouped


def compute_summary_stats(column: list) -> tuple:
    """Return non-null and null counts, mean, stddev, five-number summary, non-numeric min/max."""
    values = sorted(value for value in column if value is not None)
    numeric_stats = [None] * 7
    string_bounds = [None] * 2
    if values and isinstance(values[0], int | float):
        ranks = [int((len(values) - 1) * q + 0.5) for q in (0, 0.25, 0.5, 0.75, 1)]
        numeric_stats = [
            fmean(values),
            stdev(values),
            *(float(values[rank]) for rank in ranks),
        ]
    elif values:
        string_bounds = [
            str(value).removesuffix("+00:00") for value in (values[0], values[-1])
        ]
    return (len(values), len(column) - len(values), *numeric_stats, *string_bounds)


def peel(pairs: Iterable[tuple], threshold: float = 3.0) -> list[tuple]:
    """Iteratively remove outliers per key from (key, value) pairs using sigma clipping.

    Returns (key, inlier count, outlier count, passes, mean, std) for each key.
    """
    results = []
    for key, values in group_values_by_key(pairs).items():
        remaining, passes = values, 0
        while len(set(remaining)) > 1:
            mean, max_deviation = fmean(remaining), threshold * stdev(remaining)
            inliers = [
                value for value in remaining if abs(value - mean) <= max_deviation
            ]
            if len(inliers) == len(remaining):
                break
            remaining, passes = inliers, passes + 1
        std = stdev(remaining) if len(remaining) > 1 else None
        results.append(
            (
                key,
                len(remaining),
                len(values) - len(remaining),
                passes,
                fmean(remaining),
                std,
            )
        )
    return results


def find_linked_groups(rows: list[tuple]) -> list[tuple]:
    """Find connected components among (id, *link values) rows that share a value in any column.

    Returns (id, minimum ID in the component, component size) for each row.
    """
    links = {row[0]: {pair for pair in enumerate(row[1:]) if pair[1]} for row in rows}
    ids_by_link = group_values_by_key(
        (link, row_id) for row_id, row_links in links.items() for link in row_links
    )
    root_by_id = {}
    for root in sorted(links):
        stack = [root]
        while stack:
            row_id = stack.pop()
            if row_id not in root_by_id:
                root_by_id[row_id] = root
                stack += [
                    neighbor for link in links[row_id] for neighbor in ids_by_link[link]
                ]
    sizes = Counter(root_by_id.values())
    return [(row_id, root, sizes[root]) for row_id, root in root_by_id.items()]
