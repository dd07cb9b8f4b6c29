"""Tests for corrections to a loaded warehouse: history repairs, snapshot withdrawals and erasure requests."""

from pathlib import Path

import pytest

from histmart.jobs import privacy
from histmart.jobs.history import backfill, repair_intervals, merge_late_observations
from histmart.jobs.withdrawal import withdraw_snapshots
from histmart.plans import sightings
from histmart.plans.star import join_dimensions
from histmart.sources.files import FileSystem
from histmart.streaming import bronze
from histmart.streaming.bronze import landing_to_bronze
from histmart.streaming.etl import propagate_repairs, landing_to_star
from histmart.streaming.job import StreamJob
from histmart.warehouse import Warehouse
from tests.building import (
    OPEN_END,
    make_creature_json,
    day,
    run_with_restarts,
    make_df,
    land,
    fail_once_per_write,
    read_parquet_as_text,
)
from tests.comparing import assert_same_rows


def facts(warehouse: Warehouse, *columns: str):
    return join_dimensions(*warehouse.star.read()).select(
        *columns or ("name", "valid_from", "valid_to", "weight")
    )


def make_sightings(spark, *lines: tuple[int, str]):
    rows = [("old.json", day(day_number), body) for day_number, body in lines]
    return sightings.from_lines(
        make_df(spark, rows, "file_path string, stamp_time timestamp_ntz, body string")
    )


def test_late_data_repair_propagates_to_star_schema_across_restarts(
    spark, landing, warehouse, monkeypatch
):
    land(
        landing,
        day(2),
        make_creature_json(1, "mossling"),
        make_creature_json(2, "steady"),
    )
    land(landing, day(5), make_creature_json(1, "mossling", weight=200))
    landing_to_star(landing, warehouse).run()
    original_keys = set(facts(warehouse, "name", "identity_id", "picture_id").collect())
    late_record = make_creature_json(
        1, "mossling", weight=150, types=[{"type": {"name": "ember"}}]
    )
    merge_late_observations(
        warehouse.attributes,
        make_sightings(
            spark, (3, late_record), (4, make_creature_json(1, "mossling", weight=200))
        ),
    )
    (repair_commit,) = warehouse.attributes.versions.amendments()
    changes_df = warehouse.attributes.versions.changes(
        repair_commit, with_deletions=True
    ).select("valid_from", "change_kind")
    assert_same_rows(
        changes_df,
        [
            (day(2), "update"),
            (day(3), "insert"),
            (day(4), "insert"),
            (day(5), "delete"),
        ],
    )

    fail_once_per_write(monkeypatch)
    assert run_with_restarts(lambda: propagate_repairs(warehouse), warehouse) >= 4
    intervals = [(day(2), day(3), 100), (day(3), day(4), 150), (day(4), OPEN_END, 200)]
    assert_same_rows(
        facts(warehouse),
        [("Steady", day(2), OPEN_END, 100), *(("Mossling", *row) for row in intervals)],
    )
    assert (
        set(facts(warehouse, "name", "identity_id", "picture_id").collect())
        == original_keys
    )
    assert warehouse.silver_attributes.read().count() == 4


def test_interval_repair_propagates_to_star_schema_without_other_changes(
    landing, warehouse, tmp_path
):
    for day_number in (1, 2, 3):
        land(
            landing,
            day(day_number),
            make_creature_json(1, "mossling", weight=100 * day_number),
            make_creature_json(2, "steady"),
        )
    landing_to_star(landing, warehouse).run()
    original_keys = set(facts(warehouse, "name", "identity_id", "type_id").collect())
    versions = warehouse.attributes.versions

    repair_intervals(
        warehouse.attributes,
        versions.changes().replace(200, 100, "weight"),
        f"{tmp_path}/gone",
    )
    changes_df = versions.changes(*versions.amendments(), with_deletions=True).select(
        "valid_from", "change_kind"
    )
    assert_same_rows(changes_df, [(day(1), "update"), (day(2), "delete")])
    propagate_repairs(warehouse)
    intervals = [(day(1), day(3), 100), (day(3), OPEN_END, 300)]
    assert_same_rows(
        facts(warehouse),
        [("Steady", day(1), OPEN_END, 100), *(("Mossling", *row) for row in intervals)],
    )
    assert (
        set(facts(warehouse, "name", "identity_id", "type_id").collect())
        == original_keys
    )


def test_withdrawn_snapshot_is_rolled_back_and_never_reloaded(
    spark, landing, warehouse, monkeypatch
):
    etl = landing_to_star(landing, warehouse)
    land(
        landing,
        day(1),
        make_creature_json(1, "mossling"),
        make_creature_json(2, "steady"),
    )
    land(
        landing,
        day(3),
        make_creature_json(1, "wrong", weight=300),
        make_creature_json(3, "phantom"),
    )
    etl.run()
    # The first record is late and the second changes no attribute, both only because of the bad snapshot.
    land(landing, day(2), make_creature_json(1, "mossling", weight=200))
    land(landing, day(4), make_creature_json(1, "mossling", weight=300))
    etl.run()
    original_keys = set(facts(warehouse, "name", "identity_id").collect())

    with monkeypatch.context() as patch:
        fail_once_per_write(patch)
        run_with_restarts(
            lambda: withdraw_snapshots(
                landing, Warehouse(spark, warehouse.root), day(3).date()
            ),
            warehouse,
        )
    commit_dirs = set(Path(warehouse.root).rglob("commit=*"))
    withdraw_snapshots(landing, warehouse, day(3).date())
    assert set(Path(warehouse.root).rglob("commit=*")) == commit_dirs
    land(landing, day(3.5), make_creature_json(2, "wrong"))
    etl.run()

    intervals = [(day(1), day(2), 100), (day(2), day(4), 200), (day(4), OPEN_END, 300)]
    assert_same_rows(
        facts(warehouse),
        [("Steady", day(1), OPEN_END, 100), *(("Mossling", *row) for row in intervals)],
    )
    dimension_rows = (
        warehouse.star.identities.read().select("name", "identity_id").collect()
    )
    assert (
        set(dimension_rows) < original_keys
        and len(dimension_rows) == warehouse.silver_identities.read().count() == 2
    )


def test_withdrawal_preserves_backfilled_versions_and_masking(
    spark, landing, warehouse
):
    backfill(
        warehouse.attributes,
        make_sightings(
            spark,
            (0, make_creature_json(1, "mossling", weight=1)),
            (1, make_creature_json(1, "mossling")),
        ),
    )
    land(landing, day(0.5), make_creature_json(1, "mossling"))
    land(landing, day(2), make_creature_json(1, "mosslord", weight=2))
    land(landing, day(3), make_creature_json(1, "mosslord"))
    landing_to_bronze(landing, warehouse).run()
    privacy.mask_all_identities(warehouse)

    withdraw_snapshots(landing, warehouse, day(2).date())
    assert_same_rows(
        warehouse.attributes.versions.read().select("valid_to", "weight"),
        [(day(1), 1), (OPEN_END, 100)],
    )
    names_df = warehouse.identities.versions.read().select("valid_from", "name")
    assert_same_rows(names_df, [(day(0.5), "CreatureName"), (day(3), "CreatureName")])
    with pytest.raises(ValueError, match="backfilled or repaired"):
        withdraw_snapshots(landing, warehouse, day(0).date())


def test_withdrawal_parses_other_days_once_and_keeps_raw_json_only_for_conflicts(
    landing, warehouse, monkeypatch
):
    conflicting_records = [
        make_creature_json(1, "mossling", weight=weight) for weight in (300, 200)
    ]
    land(landing, day(1), make_creature_json(1, "mossling"))
    land(landing, day(2), make_creature_json(1, "wrong", weight=1))
    land(landing, day(3), *conflicting_records)
    landing_to_bronze(landing, warehouse).run()
    original_parse = bronze.parse_lines
    original_merge = bronze.merge_history
    parsed_timestamps = []
    precedence_values = set()

    def parse_spy(lines_df, *args, **kwargs):
        parsed_timestamps.extend(row.stamp_time for row in lines_df.collect())
        return original_parse(lines_df, *args, **kwargs)

    def merge_spy(history, df, *args):
        precedence_values.update(row.precedence for row in df.collect())
        original_merge(history, df, *args)

    monkeypatch.setattr(bronze, "parse_lines", parse_spy)
    monkeypatch.setattr(bronze, "merge_history", merge_spy)
    monkeypatch.setattr(sightings, "small_table_bytes", lambda spark: 0)
    withdraw_snapshots(landing, warehouse, day(2).date())
    assert sorted(parsed_timestamps) == [day(1), day(3), day(3)]
    assert precedence_values == {None, *conflicting_records}
    versions_df = warehouse.attributes.versions.read().select(
        "valid_from", "valid_to", "weight"
    )
    assert_same_rows(versions_df, [(day(1), day(3), 100), (day(3), OPEN_END, 300)])


def test_erased_identity_stays_masked_in_all_reads_after_new_loads(
    spark, landing, warehouse, tmp_path, monkeypatch
):
    for i, name in ((1, "forgetme"), (2, "forgetme again")):
        land(
            landing,
            day(i),
            make_creature_json(1, name, weight=i),
            make_creature_json(2, "keepme"),
            make_creature_json(None, name),
        )
        land(landing, day(i), *[make_creature_json(3, "forgetme unseen")] * (i - 1))
        landing_to_star(landing, Warehouse(spark, warehouse.root)).run()
        if i == 1:
            requests_df = make_df(
                spark, [(10, 1), (11, 3)], "request_id bigint, id bigint"
            )
            dirs_to_purge = privacy.process_erasure_requests(
                Warehouse(spark, warehouse.root), requests_df
            )

    reopened, visible_rows = Warehouse(spark, warehouse.root), []
    pii_tables = (
        *reopened.identities.own_tables().values(),
        reopened.silver_identities,
        reopened.star.identities,
    )
    for i, table in enumerate([*pii_tables, reopened.unusable_lines]):
        visible_rows += (
            table.read().collect() + table.log().collect() + table.changes().collect()
        )
        StreamJob(
            table.stream(),
            f"{tmp_path}/replay{i}",
            lambda batch_df, _: visible_rows.extend(batch_df.collect()),
        ).run()
    assert "forgetme" not in str(visible_rows).lower() and "keepme" in str(visible_rows)
    assert_same_rows(
        facts(reopened, "name", "weight"),
        [("Creaturename", 1), ("Creaturename", 2), ("Keepme", 100)],
    )

    dirs_with_pii = {
        str(commit_dir)
        for commit_dir in Path(reopened.root).rglob("commit=*")
        if "forgetme" in read_parquet_as_text(commit_dir).lower()
    }
    assert dirs_with_pii and dirs_with_pii <= set(dirs_to_purge)
    receipts_df = privacy.read_erasure_receipts(reopened).select(
        "request_id", "is_pending", "folders"
    )
    assert_same_rows(
        receipts_df,
        [(request_id, True, sorted(dirs_to_purge)) for request_id in (10, 11)],
    )
    monkeypatch.setattr(
        FileSystem, "exists", lambda fs, path: path not in dirs_to_purge
    )
    assert privacy.read_erasure_receipts(reopened).filter("is_pending").isEmpty()
