"""Test the change feed consumers with late and out-of-order rows."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from histmart.jobs import star as star_jobs
from histmart.plans.silver import flatten_attributes, project_identities
from histmart.plans.star import join_dimensions
from histmart.runtime import create_local_df
from histmart.sources.dataset import SCHEMAS
from histmart.sources.tables import Batch, Table
from histmart.streaming import gold
from histmart.streaming.replay import TableReplay, run_replays
from histmart.warehouse import Warehouse
from tests.building import OPEN_END, day, make_df
from tests.comparing import assert_same_rows

DEFAULTS = {
    "change_id": 1,
    "batch_no": 1,
    "identifier": "a",
    "valid_from": day(1),
    "valid_to": OPEN_END,
    "is_current": True,
    "name": "mossling",
    "game_indices": [{"version": {"name": "red"}}],
    "types": [{"type": {"name": "moss"}}],
    "sprites": {"front_default": "plain.png"},
}


def feed(spark, name: str, *rows: dict):
    schema = SCHEMAS[f"{name}_feed"]
    return create_local_df(
        spark,
        [[(DEFAULTS | row).get(column) for column in schema.names] for row in rows],
        schema,
    )


def test_late_row_does_not_overwrite_newer_dimension_change(spark, warehouse):
    replay = TableReplay(
        feed(
            spark,
            "identity",
            {"change_id": 2, "name": "new"},
            {"batch_no": 2, "name": "old"},
        )
    )
    run_replays(
        gold.identities_to_gold(project_identities(replay.stream), warehouse), replay
    )
    assert_same_rows(warehouse.star.identities.read().select("name"), [("New",)])
    assert warehouse.star.identities.log().select("identity_id").distinct().count() == 1


def test_fact_is_updated_when_dimension_member_arrives_late_or_expires(
    spark, warehouse
):
    star = warehouse.star
    silver = warehouse.silver_attributes
    versions_df = flatten_attributes(
        feed(spark, "attribute", {"valid_from": day(5), "weight": 2**40, "height": 1})
    )
    silver.commit(versions_df)
    gold.load_types(star, versions_df, Batch.once())
    gold.load_pictures(star, versions_df, Batch.once())

    def apply_identity_change(**change: object) -> tuple[list, list]:
        identities_df = project_identities(feed(spark, "identity", change))
        gold.load_identities(star, identities_df, Batch.once())
        gold.load_facts(star, silver, identities_df, Batch.once())
        facts_df = join_dimensions(*star.read()).select(
            "name", "height", "weight", "bmi"
        )
        return facts_df.collect(), star.unresolved.read().select("reason").collect()

    assert apply_identity_change(change_id=1, name=None) == ([], [("no_identity",)])
    assert apply_identity_change(change_id=2) == ([("Mossling", 1, None, None)], [])
    assert apply_identity_change(change_id=3, valid_to=day(5)) == (
        [],
        [("no_identity",)],
    )


def test_facts_use_smallest_surrogate_keys_and_are_written_only_on_change(
    spark, any_task_size, warehouse
):
    star = warehouse.star
    star.types.rewrite(
        make_df(
            spark,
            [(9, "moss", None), (4, "moss", None)],
            "type_id long, type1 string, type2 string",
        )
    )
    star.pictures.rewrite(
        make_df(
            spark,
            [(8, "plain.png"), (3, "plain.png")],
            "picture_id long, picture string",
        )
    )
    gold.load_identities(
        star, project_identities(feed(spark, "identity", {})), Batch.once()
    )
    old = {"valid_to": day(2), "is_current": False}
    new = {"valid_from": day(2)}
    duplicate = old | {"batch_no": 2, "change_id": 2}
    closed = new | {"batch_no": 3, "change_id": 3, "valid_to": day(3)}
    replay = TableReplay(feed(spark, "attribute", old, new, duplicate, closed))
    run_replays(gold.attributes_to_gold(replay.stream, warehouse), replay)
    changes_df = star.facts.changes().select(
        "batch_no", "valid_from", "type_id", "picture_id"
    )
    assert_same_rows(
        changes_df, [(1, day(1), 4, 3), (1, day(2), 4, 3), (3, day(2), 4, 3)]
    )


def test_fact_is_not_lost_when_dimension_arrives_between_failure_and_restart(
    spark, warehouse, monkeypatch
):
    star = warehouse.star
    versions_df = flatten_attributes(feed(spark, "attribute", {}))
    warehouse.silver_attributes.commit(versions_df)
    gold.load_pictures(star, versions_df, Batch.once())
    gold.load_identities(
        star, project_identities(feed(spark, "identity", {})), Batch.once()
    )
    publish = Table._publish

    def publish_then_fail(table: Table, *args: str) -> None:
        publish(table, *args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "_publish", publish_then_fail)
        gold.facts_to_gold(warehouse).run()
    gold.load_types(star, versions_df, Batch.once())
    for _ in range(2):
        gold.facts_to_gold(warehouse).run()
    assert star.facts.read().count() == 1 and star.unresolved.read().isEmpty()


def test_failed_rebuild_preserves_existing_star_schema(spark, warehouse, monkeypatch):
    def rebuild(name: str) -> None:
        identities_df = project_identities(feed(spark, "identity", {"name": name}))
        star_jobs.rebuild_star(
            warehouse, flatten_attributes(feed(spark, "attribute", {})), identities_df
        )

    rebuild("first")
    monkeypatch.setattr(star_jobs, "dangling_facts", lambda facts, *dimensions: facts)
    with pytest.raises(RuntimeError, match="facts without a member"):
        rebuild("second")
    assert_same_rows(
        join_dimensions(*Warehouse(spark, warehouse.root).star.read()).select("name"),
        [("First",)],
    )
