"""Change detection for merges: determine which incoming rows to insert or update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when


def unseen(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `stored`, i.e. the rows a merge would insert.

    Uses an anti join, which can shuffle and spill. SQL's NOT IN would broadcast all of `stored`
    and return nothing if it contained a null key. Rows with a null key are always excluded.
    """
    return rows.filter(col(key).isNotNull()).join(stored.select(key), key, "left_anti")


def unseen_in_history(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in `history`, which is usually much larger.

    Expects a materialized batch with few rows per key. The history is first filtered to the
    batch's keys, so as long as the batch is under Spark's broadcast threshold, the history needs
    only a single-column scan and is never shuffled.
    """
    existing_keys = (
        history.select(key).distinct().join(batch.select(key), key, "left_semi")
    )
    return unseen(batch, existing_keys, key)


def changed_rows(
    incoming: DataFrame, stored: DataFrame, key: str, version_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the full rows to write when upserting `incoming`, which has one row per key.

    Includes new keys and keys with a changed value; an incoming null overwrites the stored value.
    Columns found only in `stored`, such as surrogate keys, are preserved and are null for new keys.
    If `version_cols` is set, a row is updated only when those columns sort after the stored row's.
    """
    compare_cols = version_cols or [name for name in incoming.columns if name != key]
    stored_only_cols = [name for name in stored.columns if name not in incoming.columns]

    def get_stored_column(name: str) -> Column:
        null_col = lit(None).cast(incoming.schema[name].dataType).alias(name)
        return col(name) if name in stored.columns else null_col

    before_df = stored.select(
        key,
        *stored_only_cols,
        struct(*map(get_stored_column, compare_cols)).alias("_before"),
    )
    old = col("_before")
    new = struct(*compare_cols)
    is_changed = old.isNull() | (new > old if version_cols else new != old)
    return (
        incoming.join(before_df, key, "left")
        .filter(is_changed)
        .select(*incoming.columns, *stored_only_cols)
    )


def with_merge_action(
    after_df: DataFrame, before_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Add `merge_action` and a `before` struct with each row's pre-merge state to a merged table.

    `merge_action` is inserted, updated or unchanged, based on `compare_cols`.
    """
    previous_state = before_df.select(key, struct(*before_df.columns).alias("before"))
    is_unchanged = struct(*compare_cols).eqNullSafe(
        struct(*[f"before.{name}" for name in compare_cols])
    )
    action = when(col(f"before.{key}").isNull(), "inserted").when(
        is_unchanged, "unchanged"
    )
    return after_df.join(previous_state, key, "left").withColumn(
        "merge_action", action.otherwise("updated")
    )
