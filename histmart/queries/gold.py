"""Gold layer queries: loading, rebuilding, validating and repairing the star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from histmart.jobs import star as star_jobs
from histmart.model import MEASURE_FIELDS, VERSION_KEY
from histmart.plans import star_checks
from histmart.plans.silver import flatten_attributes, project_identities
from histmart.plans.star import join_dimensions
from histmart.queries.common import (
    attribute_versions,
    identity_versions,
    create_warehouse,
    replay_attribute_feed,
    replay_identity_feed,
    read_stored_star,
    valid_to_text,
    version_columns,
)
from histmart.runtime import run_concurrently
from histmart.sources.dataset import read_table
from histmart.streaming import gold
from histmart.streaming.replay import run_replays
from histmart.warehouse import StarFrames, Warehouse


def _create_warehouse_from_star(stored: StarFrames) -> Warehouse:
    """Create a warehouse whose fact and dimension tables are copied from ``stored``."""
    warehouse = create_warehouse(stored.facts.sparkSession)
    star = warehouse.star
    tables = (star.facts, star.types, star.pictures, star.identities)
    run_concurrently(
        warehouse.spark,
        *(partial(table.rewrite, df) for table, df in zip(tables, stored)),
    )
    return warehouse


def _with_stored_id(
    dimension_df: DataFrame, stored: DataFrame, surrogate_key: str, join_keys: list[str]
) -> DataFrame:
    return dimension_df.join(
        stored.selectExpr(*join_keys, f"{surrogate_key} as stored_id"),
        join_keys,
        "left",
    )


def gold_dim_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the identity feed into the identity dimension, preserving existing surrogate keys."""
    stored = read_table(spark, data_dir, "dim_identity")
    warehouse = create_warehouse(spark)
    warehouse.star.identities.rewrite(stored)
    replay = replay_identity_feed(spark, data_dir)
    run_replays(
        gold.identities_to_gold(project_identities(replay.stream), warehouse), replay
    )
    return _with_stored_id(
        warehouse.star.identities.read(), stored, "identity_id", list(VERSION_KEY)
    ).select(
        *VERSION_KEY,
        "identity_id",
        "stored_id",
        "name",
        "id",
        valid_to_text(),
        "is_current",
    )


def gold_dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new type pairs from the attribute feed into the type dimension."""
    stored = read_table(spark, data_dir, "dim_type")
    warehouse = create_warehouse(spark)
    warehouse.star.types.rewrite(stored)
    replay = replay_attribute_feed(spark, data_dir)
    run_replays(
        gold.types_to_gold(flatten_attributes(replay.stream), warehouse), replay
    )
    dimension_df = _with_stored_id(
        warehouse.star.types.read(), stored, "type_id", ["type_id"]
    )
    return dimension_df.select("type_id", "stored_id", "type1", "type2")


def gold_dim_picture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new pictures from the attribute feed into the picture dimension."""
    stored = read_table(spark, data_dir, "dim_picture")
    warehouse = create_warehouse(spark)
    warehouse.star.pictures.rewrite(stored)
    replay = replay_attribute_feed(spark, data_dir)
    run_replays(
        gold.pictures_to_gold(flatten_attributes(replay.stream), warehouse), replay
    )
    dimension_df = _with_stored_id(
        warehouse.star.pictures.read(), stored, "picture_id", ["picture_id"]
    )
    return dimension_df.select("picture_id", "stored_id", "picture")


def gold_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into the stored star schema, and return the facts joined to their dimensions."""
    stored = read_stored_star(spark, data_dir)
    warehouse, identity_replay, attribute_replay = run_concurrently(
        spark,
        partial(_create_warehouse_from_star, stored),
        partial(replay_identity_feed, spark, data_dir),
        partial(replay_attribute_feed, spark, data_dir),
    )
    run_replays(
        gold.identities_to_gold(project_identities(identity_replay.stream), warehouse),
        identity_replay,
    )
    run_replays(
        gold.attributes_to_gold(
            attribute_replay.stream, warehouse, inherited=stored.facts
        ),
        attribute_replay,
    )
    return join_dimensions(*warehouse.star.read()).select(
        *version_columns(),
        *MEASURE_FIELDS,
        "type_id",
        "picture_id",
        "identity_id",
        "type1",
        "type2",
        "picture",
        "name",
        "identity_from",
    )


def star_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the entire star schema from the stored histories in one run."""
    warehouse = create_warehouse(spark)
    versions = flatten_attributes(attribute_versions(spark, data_dir))
    star_jobs.rebuild_star(
        warehouse, versions, project_identities(identity_versions(spark, data_dir))
    )
    return join_dimensions(*warehouse.star.read()).select(
        *VERSION_KEY,
        "is_current",
        "bmi",
        "type_id",
        "type1",
        "type2",
        "picture_id",
        "picture",
        "identity_id",
        "identity_from",
    )


def star_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each version's surrogate keys in the stored dimensions. Unresolved versions are saved separately."""
    stored = read_stored_star(spark, data_dir)
    versions = flatten_attributes(attribute_versions(spark, data_dir))
    lookup_results = star_jobs.lookup_dimension_keys(
        create_warehouse(spark).star, versions, stored
    )
    return lookup_results.selectExpr(
        *VERSION_KEY,
        "type_id",
        "picture_id",
        "identity_id",
        "reason is null as is_resolved",
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts with dangling foreign keys, identities from the wrong period or conflicting validity."""
    return star_checks.find_integrity_violations(*read_stored_star(spark, data_dir))


def star_fact_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey each stored fact to the identity dimension row in effect at the fact's ``valid_from``."""
    stored = read_stored_star(spark, data_dir)
    star = create_warehouse(spark).star
    star.facts.rewrite(stored.facts)
    rekey_results = star_jobs.rekey_facts(star, stored.identities)
    return rekey_results.select(
        *VERSION_KEY, "old_identity_id", "identity_id", "outcome", "name"
    )


def star_dimension_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the type and picture dimensions, and report how their facts were remapped."""
    return star_jobs.deduplicate_dimensions(
        _create_warehouse_from_star(read_stored_star(spark, data_dir)).star
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between the stored facts and the attribute history."""
    return star_checks.reconcile(
        attribute_versions(spark, data_dir),
        read_table(spark, data_dir, "fact_creature"),
    )
