"""Define data quality checks and run any number of them in at most two Spark queries.

Nulls fail only `not_null`. Each check counts failing rows, except `unique`, which counts duplicated
values.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from larder.operators.counting import union_by_name
from larder.operators.literals import literal_array, literal_dataframe
from larder.session import run_in_parallel

log = logging.getLogger(__name__)

LABEL_SCHEMA = "table_name string, column_name string, check_name string"
RESULT_SCHEMA = (
    f"{LABEL_SCHEMA}, failures bigint, passed boolean, "
    "test_name string, severity string, status string"
)

# A failing ERROR check fails the run; a failing WARN check is only reported.
ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    With a SQL `condition`, a row fails if the condition is false. Otherwise, each value must exist
    in `parent_column` of the `parent` table or, if there is no parent, be unique. A condition on
    the whole row has no column. Reports use `title` if it is set.
    """

    table: str
    column: str | None
    name: str
    condition: str | None = None
    parent: str | None = None
    parent_column: str | None = None
    severity: str = ERROR
    title: str | None = None

    @property
    def label(self) -> dict[str, str | None]:
        """The columns that identify this check in reports."""
        return {
            "table_name": self.table,
            "column_name": self.column,
            "check_name": self.name,
        }

    def __str__(self) -> str:
        return self.title or f"{self.name}({self.table}.{self.column})"


def not_null(table: str, *columns: str) -> list[Check]:
    """Create a not-null check for each column."""
    return [
        Check(table, column, "not_null", f"`{column}` IS NOT NULL")
        for column in columns
    ]


def unique(table: str, *columns: str) -> list[Check]:
    """Create a uniqueness check for each column."""
    return [Check(table, column, "unique") for column in columns]


def accepted_values(
    table: str, column: str, values: Iterable[bool | int | str]
) -> Check:
    """Create a check that the column contains only `values`."""
    literals = ", ".join(map(_to_sql_literal, values))
    return Check(table, column, "accepted_values", f"`{column}` IN ({literals})")


def relationship(
    table: str, column: str, parent: str, field: str | None = None
) -> Check:
    """Create a referential integrity check against `field` (default: `column`) in `parent`."""
    return Check(
        table, column, "relationships", parent=parent, parent_column=field or column
    )


def expression_is_true(table: str, column: str, sql_suffix: str) -> Check:
    """Create a check whose condition is the column name followed by `sql_suffix`."""
    return Check(table, column, "expression_is_true", f"`{column}` {sql_suffix}")


class DataTestsFailed(Exception):
    """Raised when at least one error-severity check fails."""


@dataclass(frozen=True)
class CheckResults:
    """The failure count for each check that was run."""

    failures: Mapping[Check, int]

    @property
    def failed(self) -> list[Check]:
        """The error-severity checks with at least one failure."""
        return [check for check in self.failures if self.status(check) == ERROR]

    @property
    def warned(self) -> list[Check]:
        return [check for check in self.failures if self.status(check) == WARN]

    @property
    def passed(self) -> bool:
        return not self.failed

    def status(self, check: Check) -> str:
        return check.severity if self.failures[check] else "pass"

    def __str__(self) -> str:
        details = [f"; {check}: {self.failures[check]}" for check in self.failed]
        details += [
            f"; warning {check}: {self.failures[check]}" for check in self.warned
        ]
        return f"{len(self.failed)} of {len(self.failures)} data tests failed{''.join(details)}"

    def logged(self) -> CheckResults:
        log.log(
            logging.WARNING if any(self.failures.values()) else logging.INFO, "%s", self
        )
        return self

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise DataTestsFailed(str(self))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with its failure count and status."""
        rows = [
            {**check.label, "failures": count, "passed": not count}
            | {
                "test_name": str(check),
                "severity": check.severity,
                "status": self.status(check),
            }
            for check, count in self.failures.items()
        ]
        return literal_dataframe(spark, rows, RESULT_SCHEMA)


def run_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> CheckResults:
    """Run all `checks` without stopping on failure, and log a warning if any fails."""
    return CheckResults(count_failures(tables, checks)).logged()


def count_failures(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> dict[Check, int]:
    """Return the failure count for each check."""
    referenced = {
        name for check in checks for name in (check.table, check.parent) if name
    }
    if unknown := referenced - set(tables):
        raise ValueError(
            f"Unknown tables {sorted(unknown)}; choose from {sorted(tables)}."
        )
    spark = next(iter(tables.values())).sparkSession
    actions = [
        df.groupBy("check").sum("failures").collect
        for df in _find_violations(tables, checks)
    ]
    counts = dict(chain.from_iterable(run_in_parallel(spark, *actions)))
    return {check: counts.get(index, 0) for index, check in enumerate(checks)}


def find_failing_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and failing value (cast to string), with its row count."""
    label = literal_array([check.label for check in checks], LABEL_SCHEMA)[col("check")]
    labelled = union_by_name(_find_violations(tables, checks)).withColumn("test", label)
    return labelled.select("test.*", col("value").alias("offending_value"), "row_count")


def _find_violations(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> list[DataFrame]:
    """Return each failing `value` with its `check` index, `row_count` and `failures`.

    Row-level checks share one DataFrame; uniqueness and relationship checks share another.
    """
    row_checks = {index: check for index, check in enumerate(checks) if check.condition}
    key_checks = {
        index: check for index, check in enumerate(checks) if not check.condition
    }
    groups = [
        (_find_condition_violations, row_checks),
        (_find_duplicates_and_orphans, key_checks),
    ]
    return [find(tables, group) for find, group in groups if group]


def _find_condition_violations(
    tables: Mapping[str, DataFrame], checks: Mapping[int, Check]
) -> DataFrame:
    """Evaluate all conditions on a table in one scan, exploding only rows that fail any of them."""

    def evaluate_conditions(table: str) -> DataFrame:
        table_checks = {
            index: check for index, check in checks.items() if check.table == table
        }
        failing_rows = tables[table].filter(
            " OR ".join(f"NOT ({c.condition})" for c in table_checks.values())
        )
        probes = [
            (index, _cast_to_string(check.column), check.condition)
            for index, check in table_checks.items()
        ]
        return _explode_probes(failing_rows, probes, "check, value, holds")

    return (
        union_by_name(
            map(evaluate_conditions, sorted({check.table for check in checks.values()}))
        )
        .filter("NOT holds")
        .groupBy("check", "value")
        .agg(F.count("*").alias("row_count"), F.count("*").alias("failures"))
    )


def _find_duplicates_and_orphans(
    tables: Mapping[str, DataFrame], checks: Mapping[int, Check]
) -> DataFrame:
    """Find duplicate and orphaned keys with one scan per table and one pre-aggregated shuffle.

    Parent and child values are unioned and grouped rather than joined, which avoids skew from hot
    foreign keys. Integers are shuffled in the `number` column and all other values in `text`.
    """
    probes = defaultdict(list)
    for index, check in checks.items():
        sides = [(check.table, check.column, False)]
        if check.parent:
            sides.append((check.parent, check.parent_column, True))
        dtypes = {dict(tables[table].dtypes).get(column) for table, column, _ in sides}
        for table, column, is_parent in sides:
            number, text = (
                (f"`{column}`", None)
                if dtypes <= {"int", "bigint"}
                else ("NULL", column)
            )
            probes[table].append(
                (index, f"bigint({number})", _cast_to_string(text), is_parent)
            )

    is_unique_check = col("check").isin(
        [i for i, check in checks.items() if not check.parent]
    )
    failures = (
        when(is_unique_check, (col("row_count") > 1).cast("bigint"))
        .when(col("has_parent"), 0)
        .otherwise(col("row_count"))
    )
    columns = "check, number, text, is_parent"
    value = coalesce("text", col("number").cast("string")).alias("value")
    return (
        union_by_name(
            _explode_probes(tables[name], table_probes, columns)
            for name, table_probes in probes.items()
        )
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("check", "number", "text")
        .agg(F.count("*").alias("row_count"), bool_or("is_parent").alias("has_parent"))
        .select("check", value, "row_count", failures.alias("failures"))
        .filter("failures > 0")
    )


def _explode_probes(df: DataFrame, probes: Sequence[tuple], columns: str) -> DataFrame:
    """Unpivot each row into one row per probe, a tuple of SQL expressions matching `columns`."""
    stack_args = ", ".join(map(str, chain.from_iterable(probes)))
    return df.selectExpr(f"stack({len(probes)}, {stack_args}) AS ({columns})")


def _cast_to_string(column: str | None) -> str:
    return f"string(`{column}`)" if column else "string(NULL)"


def _to_sql_literal(value: bool | int | str) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
