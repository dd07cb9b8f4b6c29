"""Tests for the data that batch jobs write to disk in addition to the rows they return."""

from pathlib import Path

from histmart.jobs import history as history_jobs
from histmart.jobs import privacy
from histmart.jobs import star as star_jobs
from histmart.plans import exposure
from histmart.plans.history import find_alias_groups
from histmart.plans.silver import flatten_attributes
from histmart.runtime import create_local_df
from histmart.sources.dataset import SCHEMAS
from tests.building import (
    OPEN_END,
    day,
    run_with_restarts,
    make_df,
    identifier,
    fail_once_per_write,
    read_parquet_as_text,
)
from tests.comparing import assert_same_rows
from tests.test_feeds import feed

FACT_SCHEMA = "identifier string, valid_from timestamp_ntz, identity_id long, type_id long, picture_id long"
MEMBER_SCHEMA = "identity_id long, identifier string, valid_from timestamp_ntz, valid_to timestamp_ntz, name string"


def make_snapshots_df(spark, *rows: dict):
    schema = SCHEMAS["creature_snapshots"]
    defaults = {"batch_no": 1, "stamp": str(day(1)), "id": 1, "name": "hushhush"}
    records = [
        defaults | {"arrival_id": arrival_id} | row
        for arrival_id, row in enumerate(rows)
    ]
    return create_local_df(
        spark, [[row.get(column) for column in schema.names] for row in records], schema
    )


def test_split_restricts_pii_columns_and_quarantines_invalid_rows(spark, tmp_path):
    snapshots_df = make_snapshots_df(
        spark, {"weight": 5}, {"id": None}, {"stamp": "latest"}
    )
    history_jobs.split_personal_data(
        snapshots_df, f"{tmp_path}/shared", f"{tmp_path}/restricted"
    )
    output_dirs = "shared/attributes", "restricted/identities", "restricted/quarantine"
    attributes_df, identities_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{directory}") for directory in output_dirs
    )
    link_columns = ["arrival_id", "identifier", "valid_from", "valid_to", "is_current"]
    assert set(attributes_df.columns) & set(identities_df.columns) == {
        *link_columns,
        "modified_at",
    }
    assert set(identities_df.columns) - set(attributes_df.columns) == {
        "id",
        "name",
        "species",
        "forms",
    }
    assert_same_rows(
        attributes_df.select(*link_columns, "weight"),
        [(0, identifier(1), day(1), OPEN_END, True, 5)],
    )
    assert_same_rows(
        quarantine_df.select("arrival_id", "reason"), [(1, "no_id"), (2, "bad_stamp")]
    )


def test_interval_repair_writes_history_and_dropped_rows(spark, warehouse, tmp_path):
    rows = [
        {"valid_from": day(n), "weight": weight}
        for n, weight in ((1, 5), (2, 5), (3, 6))
    ] + [{"identifier": None}]
    history_jobs.repair_intervals(
        warehouse.attributes, feed(spark, "attribute", *rows), f"{tmp_path}/gone"
    )
    versions_df = warehouse.attributes.versions.read().select(
        "valid_from", "valid_to", "is_current", "weight"
    )
    assert_same_rows(
        versions_df, [(day(1), day(3), False, 5), (day(3), OPEN_END, True, 6)]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/gone"), [("a", day(2))])
    assert_same_rows(
        warehouse.attributes.quarantine.read().select("reason"), [("no_key",)]
    )


def test_repair_from_stale_feed_does_not_restore_erased_identities(
    spark, warehouse, tmp_path
):
    warehouse.erased.commit(spark.sql("select 'a' as identifier"))
    stale_feed_df = feed(
        spark,
        "identity",
        {"name": "forgetme"},
        {"name": "forgetme", "valid_from": None},
        {"identifier": "b"},
    )
    history_jobs.repair_intervals(
        warehouse.identities, stale_feed_df, f"{tmp_path}/gone"
    )
    assert_same_rows(
        warehouse.identities.versions.read().select("identifier"), [("b",)]
    )
    assert warehouse.identities.quarantine.read().isEmpty()


def test_rekey_writes_both_histories_and_restricts_key_map_and_unmatched_rows(
    spark, warehouse
):
    attributes_df = feed(spark, "attribute", {"weight": 5}, {"identifier": "orphan"})
    privacy.rekey_histories(
        attributes_df, feed(spark, "identity", {"id": 7}), "pepper", warehouse
    )
    salted_identifier = identifier(7, "pepper")
    rekey_dir = f"{warehouse.root}/restricted/rekey"
    assert_same_rows(
        warehouse.attributes.versions.read().select("identifier", "weight"),
        [(salted_identifier, 5)],
    )
    assert_same_rows(
        warehouse.identities.versions.read().select("identifier", "id"),
        [(salted_identifier, 7)],
    )
    assert_same_rows(
        spark.read.parquet(f"{rekey_dir}/key_map"),
        [("a", salted_identifier, 1, 1), ("orphan", None, 1, 0)],
    )
    assert_same_rows(
        spark.read.parquet(f"{rekey_dir}/left_attribute").select("identifier"),
        [("orphan",)],
    )


def test_rekeyed_facts_and_unresolved_versions_are_written(spark, warehouse):
    star = warehouse.star
    star.facts.rewrite(
        make_df(spark, [("a", day(2), 1, 1, 1), ("b", day(2), 9, 1, 1)], FACT_SCHEMA)
    )
    star.identities.rewrite(
        make_df(
            spark,
            [(1, "a", day(1), day(2), "Old"), (2, "a", day(2), OPEN_END, "New")],
            MEMBER_SCHEMA,
        )
    )
    star_jobs.rekey_facts(star, star.identities.read())
    assert_same_rows(
        star.facts.read().select("identifier", "identity_id"), [("a", 2), ("b", 9)]
    )
    star_jobs.lookup_dimension_keys(
        star, flatten_attributes(feed(spark, "attribute", {})), star.read()
    )
    assert_same_rows(
        star.unresolved.read().select("identifier", "reason"),
        [("a", "no_type,no_picture")],
    )


def test_dimension_deduplication_preserves_referential_integrity_across_failures(
    spark, warehouse, monkeypatch
):
    star = warehouse.star
    star.facts.rewrite(make_df(spark, [("a", day(1), 1, 9, 8)], FACT_SCHEMA))
    star.identities.rewrite(
        make_df(spark, [(1, "a", day(1), OPEN_END, "Mossling")], MEMBER_SCHEMA)
    )
    star.types.rewrite(
        make_df(spark, [(9, "moss"), (4, "moss")], "type_id long, type1 string")
    )
    star.pictures.rewrite(
        make_df(
            spark,
            [(8, "plain.png"), (3, "plain.png")],
            "picture_id long, picture string",
        )
    )
    fail_once_per_write(monkeypatch)
    assert (
        run_with_restarts(lambda: star_jobs.deduplicate_dimensions(star), warehouse)
        >= 2
    )
    assert_same_rows(star.facts.read().select("type_id", "picture_id"), [(4, 3)])
    assert (star.types.read().count(), star.pictures.read().count()) == (1, 1)


def test_finds_identity_leaks_above_name_count_threshold(spark):
    identity_rows = [
        {"valid_from": day(n), "name": f"alias{n:0{n % 3 + 3}d}x"}
        for n in range(2 * exposure.NAME_COUNT_THRESHOLD)
    ]
    attribute_rows = [
        {"valid_from": day(n), "rescued_data": text}
        for n, text in enumerate(["see alias0100x.", "alias0100"])
    ]
    leaks_df = exposure.find_identity_leaks(
        feed(spark, "attribute", *attribute_rows),
        feed(spark, "identity", *identity_rows),
    )
    assert_same_rows(leaks_df, [("a", day(0), "rescued_data", False, True)])


def test_jobs_leave_no_personal_data_in_scratch_space(spark, warehouse, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    conflicting_df = make_snapshots_df(spark, {}, {"weight": 1})
    identities_df = feed(
        spark, "identity", {"name": "hushhush"}, {"identifier": "b", "name": "hushhush"}
    )
    assert (
        history_jobs.backfill_histories(warehouse, conflicting_df)[1].first().name
        == "hushhush"
    )
    assert (
        history_jobs.validate_snapshots(
            conflicting_df, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
        ).count()
        == 2
    )
    assert find_alias_groups(identities_df).count() == 2
    assert (
        exposure.find_identity_leaks(
            feed(spark, "attribute", {}), identities_df
        ).count()
        == 0
    )
    assert not any(
        "hushhush" in read_parquet_as_text(directory)
        for directory in set(checkpoint_dir.iterdir()) - existing_dirs
    )
