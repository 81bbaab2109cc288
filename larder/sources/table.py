"""A versioned Parquet table with atomic writes.

Plain Parquet directories cannot be modified safely: an overwrite deletes before it writes, and a
failed append can leave partial output. Each write therefore goes to a new `commit=N` directory, and
only then is a manifest listing the table's directories published in `_versions`. Nothing is deleted
or rewritten in place, so readers of older versions are unaffected. Concurrent writers are not
supported.

Reads and writes are plain Spark Parquet jobs; this module only tracks the list of directories.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, desc, lit

from larder.operators.ranking import first_per_key
from larder.operators.skew import join_skewed
from larder.sources.folders import Folder

COMMIT = "commit"

# Column that preserves a row's original commit number when compaction moves it.
FIRST_COMMIT = "first_commit"

# Tombstone column: a row where it is true supersedes its key's row and is hidden from reads.
IS_DELETED = "is_deleted"

# Reads cost one anti join against the upserted keys; this many upsert commits trigger compaction.
UPSERTS_BEFORE_COMPACTION = 16


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, commit directories and writer metadata (`notes`).

    For each commit, `sizes` holds the row count and `maxima` the maximum of the tracked column as a
    string. The table has been append-only since version `intact_since`.
    """

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    commits: list[int] = field(default_factory=list)
    upserts: list[int] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    maxima: dict[str, str | None] = field(default_factory=dict)
    intact_since: int | None = None

    def without(self, commits: Sequence[int]) -> Version:
        retained = [commit for commit in self.commits if commit not in commits]
        return replace(
            self,
            commits=retained,
            upserts=[commit for commit in self.upserts if commit in retained],
            sizes={
                commit: size
                for commit, size in self.sizes.items()
                if int(commit) in retained
            },
            maxima={
                commit: value
                for commit, value in self.maxima.items()
                if int(commit) in retained
            },
        )

    def describes_all_rows(self) -> bool:
        """Return whether every commit has statistics and no rows can be superseded or deleted."""
        may_hide_rows = self.upserts or IS_DELETED in self.columns
        return not may_hide_rows and len(self.sizes) == len(self.commits)


class Table:
    """A versioned Parquet table.

    `key` is required for upserts, `layout` arranges rows before each write, and the maximum of the
    `tracked` column is recorded with each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        layout: Callable[[DataFrame], DataFrame] | None = None,
        tracked: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._layout = layout
        self._tracked = tracked
        self._folder = Folder(spark, path)
        self._newest = Version()

    def version(self) -> Version:
        """Return the current snapshot; its number is 0 until the first write is committed."""
        number = _find_last_present(
            self._newest.number, lambda n: self._folder.has(_version_file(n))
        )
        if number != self._newest.number:
            self._newest = self._load(number)
        return self._newest

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return _drop_internal_columns(self._current_rows(self.version().commits))

    def read_added_since(self, version: int) -> DataFrame:
        """Read the current rows written after `version`, or all rows for version 0."""
        last_commit = self._last_commit_of(version)
        new_commits = [
            commit for commit in self.version().commits if commit > last_commit
        ]
        return _drop_internal_columns(
            self._current_rows(new_commits).filter(col(COMMIT) > last_commit)
        )

    def read_added_until(self, version: int) -> DataFrame:
        """Read the current rows written up to `version`, the complement of `read_added_since`."""
        df = self._current_rows(self.version().commits)
        return _drop_internal_columns(
            df.filter(col(COMMIT) <= self._last_commit_of(version))
        )

    def read_for_merge(self, batch_df: DataFrame, column: str) -> DataFrame:
        """Read the current rows and tombstones that match `batch_df` on `column`.

        The column must be immutable for a given key. As long as the batch's values fit within
        Spark's broadcast threshold, the rest of the table is scanned but not shuffled.
        """
        stored_df = self._rows(self.version().commits)
        keys_df = batch_df.select(column).distinct()
        matched_df = join_skewed(stored_df, keys_df, column, "left_semi")
        return first_per_key(matched_df, self.key, [desc(COMMIT)]).drop(COMMIT)

    def only_grew_since(self, version: int) -> bool:
        """Return whether the table is known to have been append-only since `version`."""
        intact_since = self.version().intact_since
        return intact_since is not None and intact_since <= version

    def count(self) -> int:
        """Return the row count, from commit statistics unless rows may be superseded or deleted."""
        snapshot = self.version()
        return (
            sum(snapshot.sizes.values())
            if snapshot.describes_all_rows()
            else self.read().count()
        )

    def read_maximum(self) -> DataFrame:
        """Return one row with the tracked column's maximum, from commit statistics if possible."""
        snapshot, column = self.version(), self._tracked
        if not snapshot.describes_all_rows():
            return self.read().agg(F.max(column).alias(column))
        maxima = lit(list(snapshot.maxima.values())).cast(
            f"array<{snapshot.columns[column]}>"
        )
        return self.spark.range(0, 1, 1, 1).select(array_max(maxima).alias(column))

    def replace(self, df: DataFrame, **notes: Any) -> int:
        """Overwrite the table with `df`.

        Like every write, this returns the number of rows written and commits `notes` atomically
        with the data, so a job can record its progress without a second write that might fail.
        """
        return self._commit(df, Version(notes=self.version().notes), notes)

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append `df`. New columns are added to the schema; existing ones are never dropped."""
        return self._commit(df, self.version(), notes)

    def upsert(self, df: DataFrame, **notes: Any) -> int:
        """Upsert `df`, which must have one row per key, replacing stored rows with the same key.

        Only `df` is written, so the cost scales with the size of the change, not of the table.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert on.")
        row_count = self._commit(df, self.version(), notes, supersedes=self.exists())
        if len(self.version().upserts) >= UPSERTS_BEFORE_COMPACTION:
            self._fold_upserts()
        return row_count

    def compact(self) -> None:
        """Rewrite the current rows into a single commit directory, dropping superseded rows."""
        self._gather(self.version().commits, supersedes=False)

    def unused_folders(self) -> list[str]:
        """List directories of replaced or failed writes, deletable once no reader is using them."""
        active = set(self.version().commits)
        names = [
            f"{COMMIT}={n}" for n in range(1, max(active, default=0)) if n not in active
        ]
        return [f"{self.path}/{name}" for name in names if self._folder.has(name)]

    def _load(self, number: int) -> Version:
        return Version(**json.loads(self._folder.read_text(_version_file(number))))

    def _last_commit_of(self, version: int) -> int:
        return max(self._load(version).commits) if version else 0

    def _rows(self, commits: Sequence[int]) -> DataFrame:
        """Read only the given commit directories, so Spark plans joins using their size alone."""
        snapshot = self.version()
        if not snapshot.number:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        columns = {**snapshot.columns, FIRST_COMMIT: "int", COMMIT: "int"}
        return (
            self.spark.read.schema(
                ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
            )
            .option("basePath", self.path)
            .parquet(*[f"{self.path}/{COMMIT}={commit}" for commit in commits])
            .select(*snapshot.columns, coalesce(FIRST_COMMIT, COMMIT).alias(COMMIT))
        )

    def _current_rows(self, commits: Sequence[int]) -> DataFrame:
        df = self._rows(commits)
        upsert_commits = [
            commit for commit in self._newest.upserts if commit in commits
        ]
        if not upsert_commits:
            return df
        upserts_df = self._rows(upsert_commits).select(*self.key, COMMIT)
        same_key = [col(f"row.{name}") == col(f"later.{name}") for name in self.key]
        is_older = col(f"row.{COMMIT}") < col(f"later.{COMMIT}")
        return df.alias("row").join(
            upserts_df.alias("later"), [*same_key, is_older], "left_anti"
        )

    def _fold_upserts(self) -> None:
        """Compact recent upserts, stopping at one over twice the size of all later ones combined.

        This rewrites each row only O(log n) times and leaves the rest of the table untouched.
        """
        snapshot = self.version()
        sizes = [snapshot.sizes.get(str(commit), 0) for commit in snapshot.upserts]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._gather(snapshot.upserts[start:], supersedes=True)

    def _gather(self, commits: Sequence[int], supersedes: bool) -> None:
        df = self._current_rows(commits).withColumnRenamed(COMMIT, FIRST_COMMIT)
        self._commit(df, self.version().without(commits), {}, supersedes)

    def _commit(
        self,
        df: DataFrame,
        base: Version,
        notes: dict[str, Any],
        supersedes: bool = False,
    ) -> int:
        previous = self.version()
        columns = _merge_schema(base.columns, df.drop(FIRST_COMMIT))
        # Failed writes leave orphaned directories behind; their commit numbers are not reused.
        last_commit = max(previous.commits, default=0)
        commit = (
            _find_last_present(last_commit, lambda n: self._folder.has(f"{COMMIT}={n}"))
            + 1
        )
        row_count, max_value = self._write(df, f"{self.path}/{COMMIT}={commit}")
        if row_count or notes or columns != base.columns:
            number = previous.number + 1
            may_hide_rows = supersedes and row_count
            snapshot = Version(
                number=number,
                columns=columns,
                commits=[*base.commits, commit],
                upserts=[*base.upserts, commit] if may_hide_rows else base.upserts,
                notes={**base.notes, **notes},
                sizes={**base.sizes, str(commit): row_count},
                maxima={**base.maxima, str(commit): max_value},
                intact_since=number if may_hide_rows else base.intact_since or number,
            )
            self._folder.publish_text(
                _version_file(snapshot.number), json.dumps(asdict(snapshot))
            )
            self._newest = snapshot
        return row_count

    def _write(self, df: DataFrame, path: str) -> tuple[int, str | None]:
        observation = Observation()
        max_value = F.max(self._tracked or lit(None)).cast("string").alias("maximum")
        output_df = self._layout(df) if self._layout else df
        writer = output_df.observe(
            observation, F.count("*").alias("rows"), max_value
        ).write
        writer.partitionBy(*self._partition_by).parquet(path)
        metrics = observation.get
        return metrics["rows"], metrics["maximum"]


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    if IS_DELETED in df.columns:
        df = df.filter(~col(IS_DELETED).eqNullSafe(True))
    return df.drop(COMMIT, IS_DELETED)


def _version_file(number: int) -> str:
    return f"_versions/{number:08d}.json"


def _find_last_present(last_known: int, is_present: Callable[[int], bool]) -> int:
    """Find the last consecutive number present from `last_known`, using exponential search."""
    step = 1
    while step:
        if is_present(last_known + step):
            last_known, step = last_known + step, step * 2
        else:
            step //= 2
    return last_known


def _merge_schema(stored_schema: dict[str, str], df: DataFrame) -> dict[str, str]:
    columns = dict(stored_schema)
    for name, dtype in df.dtypes:
        if columns.setdefault(name, dtype) != dtype:
            raise TypeError(f"Column {name} is stored as {columns[name]}, not {dtype}.")
    return columns
