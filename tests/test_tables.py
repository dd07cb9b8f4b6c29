"""Tests for table commits, batch replays, compaction and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from histmart.model import LONG, STRING, struct_type
from histmart.runtime import BROADCAST_KEYS, SMALL_TABLE_BYTES
from histmart.sources import tables
from histmart.sources.scratch import scratch_scope, stage
from histmart.sources.tables import Batch, Table, to_tombstones, commit_in_order
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.conftest import setting

SCHEMA = struct_type(key=STRING, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(
        spark, list(values.items()), "key string, value bigint"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", SCHEMA, key=["key"])


def test_commit_upserts_and_batch_replay_is_idempotent(table, rows):
    assert table.read().isEmpty() and not table.exists()
    table.commit(rows(a=1, b=1), Batch("feed", 1))
    table.commit(rows(b=2, c=2), Batch("feed", 11))
    table.commit(rows(a=9), Batch("feed", 1))
    assert_same_rows(table.read(), rows(a=1, b=2, c=2))
    assert_same_rows(
        table.changes(Batch("feed", 11)).select("key", "batch_no"),
        [("b", 11), ("c", 11)],
    )


def test_keeps_highest_sequence_regardless_of_commit_order(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, key=["key"], sequence=["value"])
    table.commit(rows(a=5, b=None).union(rows(a=4)))
    table.commit(rows(a=3, b=1))
    assert_same_rows(table.read(), rows(a=5, b=1))


def test_failed_write_leaves_all_tables_uncommitted(spark, tmp_path, table, rows):
    other_table = Table(spark, f"{tmp_path}/other", SCHEMA)
    failing_df = spark.range(4).selectExpr(
        "'a' as key", "if(id = 3, raise_error('disk full'), id) as value"
    )
    with pytest.raises(PySparkException, match="disk full"):
        commit_in_order({table: rows(a=1), other_table: failing_df}, Batch("feed", 1))
    assert not table.exists() and not other_table.exists()


def test_compaction_preserves_rows_deletes_and_committed_batch_ids(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_PER_COMPACTION", 3)
    table.commit(rows(a=1, b=1), Batch("feed", 1))
    table.amend(
        rows(c=2).unionByName(to_tombstones(rows(a=None)), allowMissingColumns=True)
    )
    assert len(table.amendments()) == 1 and not table.superseded()
    table.commit(rows(b=3))
    assert len(table.superseded()) == 3
    table.commit(rows(a=1, b=1), Batch("feed", 1))
    assert_same_rows(table.read(), rows(b=3, c=2))


def test_purge_retains_directories_from_previous_runs(spark, table, rows):
    table.commit(rows(a=1))
    reopened_table = Table(spark, table.path, SCHEMA, key=["key"])
    reopened_table.commit(rows(b=2))
    reopened_table.compact()
    previous_run_dir, current_run_dir = reopened_table.superseded()
    assert reopened_table.purge() == [previous_run_dir]
    assert Path(previous_run_dir).exists() and not Path(current_run_dir).exists()


def test_large_table_key_filter_requires_broadcast_or_shuffle_opt_in(
    spark, table, rows
):
    table.commit(rows(a=1, b=2, c=3))
    keys_df = rows(a=0, b=0).select("key")
    with setting(spark, SMALL_TABLE_BYTES, 0):
        assert_same_rows(table.read(near=keys_df), rows(a=1, b=2))
        with setting(spark, BROADCAST_KEYS, 1):
            assert_same_rows(table.read(near=keys_df), rows(a=1, b=2, c=3))
            assert_same_rows(
                table.read(near=keys_df, worth_a_shuffle=True), rows(a=1, b=2)
            )


def test_commit_deduplicates_by_key_and_large_base_is_read_without_shuffle(
    spark, tmp_path, rows, capsys
):
    table = Table(spark, str(tmp_path), SCHEMA, key=["key"], sequence=["value"])
    table.rewrite(rows(a=5, b=5, c=5, d=5))
    table.commit(
        rows(a=6, b=4)
        .union(rows(a=7))
        .unionByName(to_tombstones(rows(c=6)), allowMissingColumns=True)
    )
    assert table.log().count() == 7
    with setting(spark, SMALL_TABLE_BYTES, 0):
        merged_df = table.read()
    merged_df.explain()
    base_plan = capsys.readouterr().out.partition("FileScan")[0]
    assert "LeftAnti" in base_plan and "Exchange" not in base_plan
    assert_same_rows(merged_df, rows(a=7, b=5, d=5))


def test_max_surrogate_key_does_not_require_table_scan(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, str(tmp_path), SCHEMA, surrogate_key="value")
    for batch_df in (rows(a=8), rows(), rows(b=3)):
        table.commit(batch_df)
    monkeypatch.delattr(Table, "_greatest_key_in")
    assert Table(spark, table.path, SCHEMA, surrogate_key="value").greatest_key() == 8


def test_staged_data_stays_in_checkpoint_dir_until_scope_exits(spark, rows):
    outer_scope_df = stage(rows(a=1))
    with scratch_scope(spark):
        staged_path = Path(stage(rows(a=1)).inputFiles()[0].removeprefix("file://"))
        assert staged_path.exists() and staged_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not staged_path.exists() and outer_scope_df.count() == 1
