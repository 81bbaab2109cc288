"""Test versioned table storage and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from larder.scratch import (
    materialize,
    materialize_with_count,
    shared_dir,
    short_lived_scratch,
)
from larder.session import run_in_parallel
from larder.sources.folders import Folder
from larder.sources.table import UPSERTS_BEFORE_COMPACTION, Table
from tests.compare import collect_rows
from tests.rows import make_dataframe

KEY_VALUE_SCHEMA = "k bigint, v string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "pairs"), key=["k"])
    table.replace(make_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    return table


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, table.key)


def test_reading_nonexistent_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    assert table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [(3, "c")])) == 1
    assert (
        table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [(1, None), (4, "d")]))
        == 2
    )
    assert collect_rows(reopen_table(table).read()) == [
        (1, None),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]
    table.replace(table.read().filter("k > 3"))
    assert collect_rows(reopen_table(table).read()) == [(4, "d")]
    assert collect_rows(snapshot_df) == [(1, "a"), (2, "b")]


def test_schema_evolution_appends_new_columns_and_preserves_existing(spark, table):
    table.append(make_dataframe(spark, "extra double, k bigint", [(0.5, 3)]))
    assert table.read().columns == ["k", "v", "extra"]
    assert collect_rows(table.read()) == [
        (1, "a", None),
        (2, "b", None),
        (3, None, 0.5),
    ]


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(TypeError, match="stored as string"):
        table.append(make_dataframe(spark, "k bigint, v int", [(3, 3)]))


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_column = when(col("id") < 9, "x").otherwise(
        raise_error("broken on purpose")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        write(
            table,
            spark.range(0, 10, 1, 2).select(
                col("id").alias("k"), failing_column.alias("v")
            ),
        )
    assert collect_rows(reopen_table(table).read()) == [(1, "a"), (2, "b")]
    reopen_table(table).append(make_dataframe(spark, KEY_VALUE_SCHEMA, [(3, "c")]))
    assert collect_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_empty_write_does_not_create_version(spark, table):
    initial_version = table.version()
    assert (
        table.append(make_dataframe(spark, KEY_VALUE_SCHEMA))
        == table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA))
        == 0
    )
    assert table.version() == initial_version


def test_read_added_since_scans_only_newer_commits(spark, table):
    table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [(3, "c")]))
    added_df = table.read_added_since(1)
    assert collect_rows(added_df) == [(3, "c")]
    assert all("commit=2" in path for path in added_df.inputFiles())
    assert [table.read_added_since(version).count() for version in (0, 2)] == [3, 0]


def test_tombstones_are_hidden_from_reads_but_visible_to_merges(spark, table):
    table.upsert(
        make_dataframe(
            spark, f"{KEY_VALUE_SCHEMA}, is_deleted boolean", [(1, "gone", True)]
        )
    )
    for _ in range(2):
        assert collect_rows(table.read()) == [(2, "b")]
        batch_df = make_dataframe(spark, "k bigint", [(1,), (1,), (7,)])
        assert collect_rows(table.read_for_merge(batch_df, "k")) == [(1, "gone", True)]
        table.compact()


def test_auto_compaction_rewrites_only_small_upserts(spark, table):
    table.upsert(
        make_dataframe(spark, KEY_VALUE_SCHEMA, [(k, "large") for k in range(2, 100)])
    )
    for i in range(UPSERTS_BEFORE_COMPACTION - 1):
        table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [(i % 3, str(i))]), last=i)
    version = reopen_table(table).version()
    assert (version.commits, version.upserts, version.notes) == (
        [1, 2, 18],
        [2, 18],
        {"last": 14},
    )
    assert collect_rows(table.read())[:4] == [
        (0, "12"),
        (1, "13"),
        (2, "14"),
        (3, "large"),
    ]
    assert table.count() == 100
    assert collect_rows(table.read_added_since(16)) == [(2, "14")]
    assert table.unused_folders() == [f"{table.path}/commit={n}" for n in range(3, 18)]


def test_compaction_preserves_incremental_reads(spark, table):
    table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, [(3, "c")]))
    for _ in range(2):
        table.compact()
        assert len(table.version().commits) == 1 and table.count() == 3
        assert [
            collect_rows(table.read_added_since(version)) for version in (1, 2)
        ] == [[(3, "c")], []]
        assert collect_rows(table.read_added_until(1)) == [(1, "a"), (2, "b")]
        assert table.only_grew_since(1)
    table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "z")]))
    assert not table.only_grew_since(1)


def test_reading_large_table_after_small_upsert_avoids_shuffle(
    spark, table, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    table.replace(spark.range(100_000).selectExpr("id AS k", "md5(string(id)) AS v"))
    table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, [(1, "z")]))
    table.read().explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_publishing_existing_version_raises(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("version", "second")
    assert folder.read_text("version") == "first"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df, count = materialize_with_count(spark.range(5), "numbers")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert count == materialized_df.count() == 5
    assert all(path.startswith(checkpoint_uri) for path in materialized_df.inputFiles())


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark):
    retained_df = materialize(spark.range(1), "lasting")
    with short_lived_scratch(spark):
        steps = [lambda: materialize(spark.range(1), "passing").inputFiles()[0]] * 2
        files = run_in_parallel(spark, *steps)
        assert all(Folder(spark, file).exists() for file in files)
    assert (
        not any(Folder(spark, file).exists() for file in files)
        and retained_df.count() == 1
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(mock_spark)
