"""End-to-end ETL tests on handwritten snapshots, covering each layer's output and failure recovery."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from histmart.functions.times import utc_now
from histmart.jobs import privacy
from histmart.jobs.history import backfill, merge_late_observations
from histmart.jobs.star import rebuild_from_bronze
from histmart.plans import sightings
from histmart.plans.star import join_dimensions
from histmart.plans.star_checks import dangling_facts, find_integrity_violations
from histmart.runtime import SMALL_TABLE_BYTES
from histmart.sources.documents import DECLARED_SCHEMA
from histmart.sources.tables import Table
from histmart.streaming.bronze import BronzeOptions, landing_to_bronze
from histmart.streaming.etl import landing_to_star
from histmart.warehouse import Warehouse
from tests.building import (
    OPEN_END,
    make_creature_json,
    day,
    make_df,
    identifier,
    land,
    read_parquet_as_text,
)
from tests.comparing import assert_same_rows
from tests.conftest import setting


def facts(warehouse: Warehouse):
    return join_dimensions(*warehouse.star.read()).select(
        "name", "valid_from", "valid_to", "weight"
    )


def list_commits(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("commit=*"))


def test_failure_before_each_table_write_causes_no_data_loss_or_duplicates(
    spark, landing, warehouse, monkeypatch
):
    land(
        landing,
        day(1),
        make_creature_json(1, "mossling"),
        make_creature_json(2, "bog WISP"),
        make_creature_json(3, "unlisted", games=("gold",)),
    )
    landing_to_star(landing, warehouse).run()
    initial_keys = set(
        warehouse.star.identities.read().select("name", "identity_id").collect()
    )

    original_publish = Table._publish
    failed_paths = []

    def fail_once_per_table(table: Table, *args: str) -> None:
        if table.path not in failed_paths:
            failed_paths.append(table.path)
            raise OSError("power cut")
        original_publish(table, *args)

    monkeypatch.setattr(Table, "_publish", fail_once_per_table)
    ember_fields = {
        "types": [{"type": {"name": "ember"}}],
        "sprites": {"front_default": "ember.png"},
    }
    updated_lines = (
        make_creature_json(1, "mosslord", weight=200, **ember_fields),
        make_creature_json(2, "bog WISP"),
        make_creature_json(4, "typeless", types=[]),
    )
    land(landing, day(2), *updated_lines, "a torn line")
    for _ in range(20):
        try:
            landing_to_star(landing, Warehouse(spark, warehouse.root)).run()
            break
        except StreamingQueryException as exc:
            assert "power cut" in str(exc)
            assert dangling_facts(*warehouse.star.read()).isEmpty()

    assert {table.path for table in warehouse.tables().values()} <= set(failed_paths)
    expected = [("Mossling", day(1), day(2), 100), ("Mosslord", day(2), OPEN_END, 200)]
    assert_same_rows(facts(warehouse), [*expected, ("Bog Wisp", day(1), OPEN_END, 100)])
    assert [table.read().count() for table in warehouse.tables().values()] == [
        5,
        5,
        4,
        5,
        5,
        3,
        2,
        3,
    ]
    assert_same_rows(
        warehouse.star.unresolved.read().select("identifier", "reason"),
        [(identifier(4), "no_type")],
    )
    assert warehouse.unusable_lines.read().count() == 1
    assert initial_keys < set(
        warehouse.star.identities.read().select("name", "identity_id").collect()
    )

    commits_before_rerun = list_commits(warehouse)
    landing_to_star(landing, warehouse).run()
    assert list_commits(warehouse) == commits_before_rerun


def test_bronze_records_reason_for_each_rejected_line(landing, warehouse):
    job = landing_to_bronze(landing, warehouse)
    conflicting_lines = (
        make_creature_json(1, "mossling", weight=1),
        make_creature_json(1, "mossling", weight=2),
        make_creature_json(1, "mossling", weight=2),
    )
    land(
        landing,
        day(5),
        *conflicting_lines,
        make_creature_json(None, "keyless"),
        '{"id": 2, "na',
    )
    land(landing, day(5), make_creature_json(3, "odd", species="bogfolk", x=1))
    land(landing, "latest", make_creature_json(4, "undated"))
    land(landing, day(5), make_creature_json(5, "unfinished"), suffix=".json.tmp")
    job.run()
    land(landing, day(4), make_creature_json(1, "mossling", weight=3))
    land(
        landing,
        day(6),
        make_creature_json(1, "mossling", weight=2, habitat="no change"),
    )
    job.run()

    assert_same_rows(
        warehouse.unusable_lines.read().select("reason"),
        [("no_id",), ("not_json",), ("bad_stamp",)],
    )
    assert_same_rows(
        warehouse.attributes.quarantine.read().select("reason", "weight"),
        [("conflict", 1), ("late", 3)],
    )
    attributes_df = warehouse.attributes.versions.read().select(
        "identifier", "valid_from", "weight", "rescued_data"
    )
    assert_same_rows(
        attributes_df,
        [(identifier(1), day(5), 2, None), (identifier(3), day(5), 100, '{"x":1}')],
    )
    rescued_json = (
        warehouse.identities.versions.read().filter("id = 3").first().rescued_identity
    )
    assert json.loads(rescued_json) == {"species": "bogfolk"}
    shareable_text = read_parquet_as_text(
        f"{warehouse.root}/bronze"
    ) + read_parquet_as_text(f"{warehouse.root}/quarantine")
    assert "mossling" not in shareable_text and "bogfolk" not in shareable_text


def test_backlog_history_is_independent_of_file_arrival_order(landing, warehouse):
    for day_number, weight in ((1, 1), (3, 3), (3, 4), (2, 2)):
        land(landing, day(day_number), make_creature_json(1, "mossling", weight=weight))
    landing_to_bronze(landing, warehouse).run()
    versions_df = warehouse.attributes.versions.read().select("valid_from", "weight")
    assert_same_rows(versions_df, [(day(1), 1), (day(2), 2), (day(3), 4)])


def test_merge_skips_history_scan_and_timestamps_only_opened_or_closed_versions(
    landing, warehouse, monkeypatch
):
    job = landing_to_bronze(landing, warehouse)
    history = warehouse.attributes.versions
    land(
        landing,
        day(1),
        make_creature_json(1, "mossling", weight=1),
        make_creature_json(2, "steady", weight=9),
    )
    land(landing, day(2), make_creature_json(1, "mossling", weight=2))
    job.run()
    original_read_folders = Table._read_folders
    scanned_folders = []
    second_run_start = utc_now()
    land(
        landing,
        day(3),
        make_creature_json(1, "mossling", weight=3),
        make_creature_json(2, "steady", weight=9),
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "_read_folders",
            lambda table, paths: scanned_folders.extend(paths)
            or original_read_folders(table, paths),
        )
        job.run()
    assert scanned_folders and all("_heads/" in folder for folder in scanned_folders)
    modified_flags = [
        (row.weight, row.modified_at > second_run_start)
        for row in history.read().collect()
    ]
    assert_same_rows(modified_flags, [(1, False), (2, True), (3, True), (9, False)])


def test_large_batch_keeps_precedence_only_for_duplicate_keys(spark):
    schema = "identifier string, valid_from timestamp_ntz, precedence string"
    df = make_df(
        spark, [("a", day(1), "x"), ("a", day(1), "y"), ("a", day(2), "z")], schema
    )
    with setting(spark, SMALL_TABLE_BYTES, 0):
        assert_same_rows(
            sightings.prune_unused_precedence(df).select("precedence"),
            [("x",), ("y",), (None,)],
        )


def test_nested_rescue_excludes_pii_from_attribute_history(landing, warehouse):
    land(
        landing,
        day(1),
        make_creature_json(
            1,
            "mossling",
            species={"nickname": "mossy"},
            sprites={"front_shiny": "s.png"},
        ),
    )
    landing_to_bronze(landing, warehouse, BronzeOptions(rescue_nested=True)).run()
    assert (
        warehouse.attributes.versions.read().first().rescued_data
        == '{"/sprites/front_shiny":"s.png"}'
    )
    assert (
        warehouse.identities.versions.read().first().rescued_identity
        == '{"/species/nickname":"mossy"}'
    )


def test_schema_evolution_stores_and_compares_new_nested_fields(
    spark, landing, warehouse
):
    def load(
        day_number: int, options: BronzeOptions = BronzeOptions(), **fields: object
    ) -> None:
        land(landing, day(day_number), make_creature_json(1, "mossling", **fields))
        landing_to_star(landing, Warehouse(spark, warehouse.root), options).run()

    load(
        1,
        BronzeOptions(evolve_from=DECLARED_SCHEMA),
        moves=[{"name": "hum", "notes": {}}],
    )
    load(
        2,
        moves=[{"name": "hum", "notes": {}}],
        habitat="bog",
        species={"name": "moss", "rank": 1},
    )
    load(
        3,
        BronzeOptions(pseudonymise=True),
        moves=[{"name": "hum", "Name": 7, "notes": {"a b": True}}],
        habitat=5,
    )

    reopened_warehouse = Warehouse(spark, warehouse.root)
    expected_moves = [
        (day(1), [("hum", None, (None,), None)], None),
        (day(3), [("hum", None, (True,), 7)], '{"habitat":5}'),
    ]
    assert_same_rows(
        reopened_warehouse.attributes.versions.read().select(
            "valid_from", "moves", "rescued_data"
        ),
        expected_moves,
    )
    evolved_df = reopened_warehouse.evolved_lines.read().select(
        "schema_version", "added_habitat", "misfit_keys"
    )
    assert_same_rows(
        evolved_df, [(1, None, []), (2, "bog", []), (3, None, ["habitat"])]
    )
    assert_same_rows(
        reopened_warehouse.identities.versions.read().select("name", "species.rank"),
        [("CreatureName", None)] * 2,
    )
    assert (
        reopened_warehouse.schemas.count() == 4
        and facts(reopened_warehouse).count() == 2
    )


def test_masking_propagates_to_star_schema_and_is_irreversible(landing, warehouse):
    def run(pseudonymise: bool) -> dict:
        landing_to_star(landing, warehouse, BronzeOptions(pseudonymise)).run()
        return dict(
            warehouse.star.identities.read().select("identity_id", "name").collect()
        )

    land(
        landing,
        day(1),
        make_creature_json(1, "mossling"),
        make_creature_json(2, "absent"),
    )
    land(landing, day(2), make_creature_json(1, "mosslord"))
    unmasked_names = run(pseudonymise=False)
    land(
        landing,
        day(3),
        make_creature_json(1, "secretname", forms="secretform"),
        make_creature_json(None, "secretstray"),
    )
    masked_names = run(pseudonymise=True)
    assert masked_names == {
        key: name if name == "Absent" else "Creaturename"
        for key, name in unmasked_names.items()
    }
    assert "secret" not in read_parquet_as_text(warehouse.root).lower()

    land(landing, day(4), make_creature_json(1, "mosslord"))
    assert [
        name for _, name in run(pseudonymise=False).items() - masked_names.items()
    ] == ["Mosslord"]
    assert_same_rows(
        facts(warehouse),
        [(name, day(1), OPEN_END, 100) for name in ("Creaturename", "Absent")],
    )


def test_etl_resumes_after_backfill_and_repair(spark, landing, warehouse):
    def sighted(**weights: int):
        lines = [
            (
                "old.json",
                day(int(day_key[3:])),
                make_creature_json(1, "mossling", weight=weight),
            )
            for day_key, weight in weights.items()
        ]
        return sightings.from_lines(
            make_df(
                spark, lines, "file_path string, stamp_time timestamp_ntz, body string"
            )
        )

    for history in (warehouse.attributes, warehouse.identities):
        backfill(history, sighted(day1=100, day5=200))
    with pytest.raises(ValueError, match="has versions already"):
        backfill(warehouse.attributes, sighted(day0=1))
    # A late observation backdates the change, so the day 5 version is merged into the day 3 version.
    merge_late_observations(warehouse.attributes, sighted(day3=200))
    rebuild_from_bronze(warehouse)

    land(landing, day(4), make_creature_json(1, "mossling", weight=300))
    landing_to_star(landing, Warehouse(spark, warehouse.root)).run()
    expected_periods = [
        (day(1), day(3), 100),
        (day(3), day(4), 200),
        (day(4), OPEN_END, 300),
    ]
    assert_same_rows(
        facts(warehouse), [("Mossling", *period) for period in expected_periods]
    )
    assert find_integrity_violations(*warehouse.star.read()).isEmpty()


def test_erasure_and_masking_remove_plaintext_pii_from_all_files(
    spark, landing, warehouse
):
    land(
        landing,
        day(1),
        make_creature_json(1, "forgetme"),
        make_creature_json(1, "forgetme too"),
        make_creature_json(2, "keepme"),
    )
    land(
        landing,
        "latest",
        make_creature_json(1, "forgetme"),
        make_creature_json(2, "keepme"),
        '{"name": "forgetme", "i',
    )
    landing_to_star(landing, warehouse, BronzeOptions(salt="pepper")).run()

    requests_df = make_df(
        spark, [(10, 1), (11, 1), (12, 99), (13, None)], "request_id bigint, id bigint"
    )
    for _ in range(2):
        assert (
            privacy.process_erasure_requests(warehouse, requests_df, salt="pepper")
            == []
        )
        completed_receipts_df = (
            privacy.read_erasure_receipts(warehouse)
            .filter("not is_pending")
            .drop("folders", "is_pending")
        )
        assert_same_rows(
            completed_receipts_df, [(10, 1, 1), (11, 1, 1), (12, 0, 0), (13, 0, 0)]
        )
    stored_text = read_parquet_as_text(warehouse.root).lower()
    assert "forgetme" not in stored_text and "keepme" in stored_text
    assert_same_rows(facts(warehouse).select("name"), [("Creaturename",), ("Keepme",)])

    assert privacy.mask_all_identities(warehouse) == []
    assert "keepme" not in read_parquet_as_text(warehouse.root).lower()
    assert_same_rows(facts(warehouse).select("name"), [("Creaturename",)] * 2)
