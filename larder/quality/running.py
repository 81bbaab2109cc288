"""Incremental data quality checks that keep failure counts exact without rechecking history.

While tables are append-only, a nightly run changes the failure counts of the large tables only
through the keys it affects. Rows for those keys are checked before and after the change, and the
delta is applied to the stored totals. Finding them scans the history but does not shuffle it. After
any other change to a table, the vocabulary or a check, that check runs on the full tables. Checks
on all other tables always run in full.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from larder.models.staging import stage_raw_videos, build_views
from larder.operators.skew import join_skewed
from larder.plans.star_schema import DIMENSIONS, StarSchema
from larder.quality.checks import Check, CheckResults, count_failures
from larder.scratch import materialize
from larder.session import run_in_parallel
from larder.sources.table import Table

# History tables, each mapped to the key that identifies the rows affected by a nightly run.
HISTORY_KEYS = {"raw_videos": "video_id", "fact_mentions": "mention_key"}

# Views derived from the raw table independently for each video.
RAW_VIEWS = ("stage_videos", "food_mentions")


def build_totals_metadata(star: StarSchema, results: CheckResults) -> dict[str, Any]:
    """Return the JSON-serializable metadata a later run needs to resume from `results`."""
    tables = (*HISTORY_KEYS, *DIMENSIONS)
    return {
        "versions": {name: star.warehouse[name].version().number for name in tables},
        "failures": {
            _check_fingerprint(check, star): count
            for check, count in results.failures.items()
        },
    }


def run_incremental_checks(
    star: StarSchema,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    metadata: Mapping[str, Any] | None,
) -> CheckResults:
    """Return the same results as `run_checks`, reusing an earlier run's `build_totals_metadata`."""
    reusable = _get_reusable_totals(star, checks, metadata) if metadata else {}
    changed_dfs = _get_changed_rows(star, metadata["versions"]) if reusable else {}

    def scope_to(check: Check, state: str) -> Check:
        return replace(check, table=f"{check.table} {state}")

    delta_checks = [
        scope_to(check, state) for check in reusable for state in ("before", "after")
    ]
    full_checks = [check for check in checks if check not in reusable]
    counts = count_failures({**tables, **changed_dfs}, full_checks + delta_checks)
    for check, total in reusable.items():
        counts[check] = (
            total - counts[scope_to(check, "before")] + counts[scope_to(check, "after")]
        )
    return CheckResults({check: counts[check] for check in checks}).logged()


def _get_reusable_totals(
    star: StarSchema, checks: Sequence[Check], metadata: Mapping[str, Any]
) -> dict[Check, int]:
    """Return the stored totals of checks whose result cannot have changed for unaffected rows."""
    append_only_tables = {
        name
        for name, version in metadata["versions"].items()
        if star.warehouse[name].only_grew_since(version)
    }

    def is_reusable(check: Check, total: int | None) -> bool:
        source = "raw_videos" if check.table in RAW_VIEWS else check.table
        if (
            total is None
            or source not in HISTORY_KEYS
            or source not in append_only_tables
        ):
            return False
        if check.parent:
            # New parent rows could match previously orphaned rows.
            return check.parent in append_only_tables and total == 0
        if check.condition:
            # An arbitrary expression could depend on the current time or another table.
            return check.name != "expression_is_true"
        return check.column == HISTORY_KEYS[source]

    totals = {
        check: metadata["failures"].get(_check_fingerprint(check, star))
        for check in checks
    }
    return {
        check: total for check, total in totals.items() if is_reusable(check, total)
    }


def _get_changed_rows(
    star: StarSchema, versions: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Return the affected rows of each table and view, keyed by `NAME before` and `NAME after`."""
    read_tasks = [
        partial(_read_before_and_after, star.warehouse[name], key, versions[name])
        for name, key in HISTORY_KEYS.items()
    ]
    snapshot_pairs = run_in_parallel(star.warehouse.spark, *read_tasks)
    changed_dfs = {}
    for state, dfs in zip(("before", "after"), zip(*snapshot_pairs)):
        tables = dict(zip(HISTORY_KEYS, dfs))
        views = build_views(stage_raw_videos(tables["raw_videos"]), star.vocabulary)
        changed_dfs |= {f"{name} {state}": df for name, df in (tables | views).items()}
    return changed_dfs


def _read_before_and_after(
    table: Table, key: str, version: int
) -> tuple[DataFrame, DataFrame]:
    """Return the previous and current rows for keys with rows added since `version`."""
    added_df = table.read_added_since(version)
    key_struct = struct(key).alias("_touched")
    old_df = table.read_added_until(version)
    changed_keys_df = added_df.select(key_struct).distinct()
    before_df = join_skewed(
        old_df.select("*", key_struct), changed_keys_df, "_touched", "left_semi"
    )
    before_df = materialize(before_df.drop("_touched"), "touched")
    return before_df, before_df.unionByName(added_df)


def _check_fingerprint(check: Check, star: StarSchema) -> str:
    return sha256(repr((check, star.vocabulary)).encode()).hexdigest()[:16]
