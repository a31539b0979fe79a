"""Validate primary key, not-null, unique and foreign key constraints on file-based tables.

Each check returns the violating rows aggregated by id, as ``row_id`` and ``row_count``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyvane.operators.keyed import all_not_null
from tallyvane.operators.skew import fits_broadcast, summary_join
from tallyvane.session import run_concurrently


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. ``foreign_keys`` maps a column to the table it references by id."""

    row_id: str
    primary_key: bool = False
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


def find_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> DataFrame:
    """Check all constraints and return ``table_name``, ``rule``, ``row_id`` and ``row_count``."""
    checks = {
        (name, rule): check
        for name in constraints
        for rule, check in _build_checks(name, tables, constraints)
    }
    spark = next(iter(tables.values())).sparkSession
    reports = [
        violations.select(lit(name).alias("table_name"), lit(rule).alias("rule"), "*")
        for (name, rule), violations in zip(
            checks, run_concurrently(spark, *checks.values())
        )
    ]
    return reduce(DataFrame.unionByName, reports)


def repeated_ids(rows: DataFrame, row_id: str) -> DataFrame:
    """Find rows with duplicate ids."""
    return _count_by_id(rows, row_id).filter(col("row_count") > 1)


def missing_values(rows: DataFrame, row_id: str, column: str) -> DataFrame:
    """Find rows where ``column`` is null."""
    return _count_by_id(rows.filter(col(column).isNull()), row_id)


def clashing_keys(rows: DataFrame, row_id: str, keys: Sequence[str]) -> DataFrame:
    """Find rows whose ``keys`` are all non-null and match those of a row with a different id."""
    duplicate_keys = (
        rows.groupBy(*keys)
        .agg((F.min(row_id) < F.max(row_id)).alias("_clash"))
        .filter("_clash")
        .select(*keys)
    )
    violations = summary_join(
        rows.select(row_id, *keys), duplicate_keys, keys, "left_semi"
    )
    return _count_by_id(violations, row_id)


def orphans(
    rows: DataFrame, row_id: str, column: str, parent: DataFrame, parent_id: str
) -> DataFrame:
    """Find rows whose non-null foreign key ``column`` has no matching id in ``parent``.

    A parent too large to broadcast is joined to the distinct foreign keys instead of to every row.
    """
    children = rows.select(row_id, col(column).alias("_parent")).filter(
        all_not_null(["_parent"])
    )
    parent_keys = parent.select(col(parent_id).alias("_parent"))
    if fits_broadcast(parent_keys):
        return _count_by_id(children.join(parent_keys, "_parent", "left_anti"), row_id)
    unmatched_keys = (
        children.select("_parent")
        .distinct()
        .join(parent_keys.distinct(), "_parent", "left_anti")
    )
    return _count_by_id(
        summary_join(children, unmatched_keys, ["_parent"], "left_semi"), row_id
    )


def _build_checks(
    name: str, tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> Iterator[tuple[str, Callable[[], DataFrame]]]:
    rows = tables[name]
    table_constraints = constraints[name]
    row_id = constraints[name].row_id
    if table_constraints.primary_key:
        yield "primary_key", partial(repeated_ids, rows, row_id)
    for column in table_constraints.not_null:
        yield f"not_null:{column}", partial(missing_values, rows, row_id, column)
    if table_constraints.unique:
        yield "unique", partial(clashing_keys, rows, row_id, table_constraints.unique)
    for column, parent in table_constraints.foreign_keys.items():
        check = partial(
            orphans, rows, row_id, column, tables[parent], constraints[parent].row_id
        )
        yield f"foreign_key:{column}", check


def _count_by_id(rows: DataFrame, row_id: str) -> DataFrame:
    return rows.groupBy(col(row_id).alias("row_id")).agg(count("*").alias("row_count"))
