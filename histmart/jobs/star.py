"""Batch jobs that rebuild the star schema, repair its foreign keys and deduplicate its dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.privacy import MASKED_ID
from histmart.model import VERSION_KEY
from histmart.operators.skew import lookup_join, with_group_aggregates
from histmart.plans.silver import flatten_attributes, project_identities
from histmart.plans.star import (
    NATURAL_KEYS,
    to_fact_rows,
    resolve_keys,
    with_identity_key,
)
from histmart.plans.star_checks import dangling_facts
from histmart.runtime import run_concurrently
from histmart.sources.scratch import keep, scratch_scope, stage
from histmart.sources.tables import Batch
from histmart.streaming import gold
from histmart.streaming.etl import propagate_repairs
from histmart.warehouse import Star, StarFrames, Warehouse


def rebuild_star(
    warehouse: Warehouse, versions: DataFrame, identities: DataFrame
) -> None:
    """Build a new star schema from all silver ``versions`` and ``identities``, validate it and swap it in."""
    draft = warehouse.draft_star()
    batch = Batch.once()
    with scratch_scope(warehouse.spark):
        versions = stage(versions)
        run_concurrently(
            warehouse.spark,
            partial(gold.load_types, draft, versions, batch),
            partial(gold.load_pictures, draft, versions, batch),
            partial(gold.load_identities, draft, identities, batch),
        )
        resolved = resolve_keys(
            versions, draft.types.read(), draft.pictures.read(), draft.identities.read()
        )
        run_concurrently(
            warehouse.spark,
            partial(
                draft.facts.rewrite, to_fact_rows(resolved.filter("reason is null"))
            ),
            partial(draft.unresolved.rewrite, resolved.filter("reason is not null")),
        )
    if not dangling_facts(*draft.read()).isEmpty():
        raise RuntimeError(
            f"the star drafted in {draft.path} has facts without a member"
        )
    warehouse.replace_star(draft)


def rebuild_from_bronze(warehouse: Warehouse) -> None:
    """Rebuild the silver layer and the star schema from the current bronze histories.

    Backfills and rewrites bypass the ETL, so run this after them. The streams must be
    stopped during the rebuild, and resume from their checkpoints afterwards.
    """
    # Propagate pending repairs first, or the ETL would apply them on top of the new star schema.
    propagate_repairs(warehouse)
    # A row with a null change_id is superseded by any later change.
    attributes, identities = (
        history.versions.read().withColumn("change_id", F.expr("bigint(null)"))
        for history in (warehouse.attributes, warehouse.identities)
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.silver_attributes.rewrite, flatten_attributes(attributes)),
        partial(warehouse.silver_identities.rewrite, project_identities(identities)),
    )
    # An erased creature has no identity history. Keep its masked dimension members to preserve its facts.
    silver_identities = warehouse.silver_identities.read()
    masked = warehouse.star.identities.read().filter(f"id = {MASKED_ID}")
    erased = masked.join(silver_identities, list(VERSION_KEY), "left_anti").drop(
        "identity_id"
    )
    rebuild_star(
        warehouse,
        warehouse.silver_attributes.read(),
        silver_identities.unionByName(erased),
    )


def lookup_dimension_keys(
    star: Star, versions: DataFrame, dimensions: StarFrames
) -> DataFrame:
    """Add surrogate keys from ``dimensions`` to silver ``versions``, recording unmatched rows in ``star.unresolved``."""
    with scratch_scope(star.spark):
        resolved = keep(
            resolve_keys(
                versions, dimensions.types, dimensions.pictures, dimensions.identities
            )
        )
    star.unresolved.commit(resolved.filter("reason is not null"))
    return resolved


def rekey_facts(star: Star, identities: DataFrame) -> DataFrame:
    """Rekey each fact to the member of ``identities`` that was valid at the fact's start time.

    Returns every fact with its old and new key and its ``outcome``: 'kept', 'rekeyed' or
    'unresolved' (no member was valid at that time, so the key is unchanged).
    """
    facts = star.facts.read().withColumnRenamed("identity_id", "old_identity_id")
    outcome = """case when identity_id is null then 'unresolved'
                      when identity_id = old_identity_id then 'kept' else 'rekeyed' end"""
    with scratch_scope(star.spark):
        classified = keep(
            with_identity_key(facts, identities).withColumn("outcome", F.expr(outcome))
        )
    star.facts.commit(classified.filter("outcome = 'rekeyed'"))
    report = lookup_join(
        classified, identities.select("identity_id", "name"), ["identity_id"]
    )
    return report.withColumn(
        "identity_id", F.coalesce("identity_id", "old_identity_id")
    )


def deduplicate_dimensions(star: Star) -> DataFrame:
    """Deduplicate the type and picture dimensions, keeping the smallest surrogate key, and rekey the facts.

    Facts are updated before any member is deleted, so an interruption leaves no dangling foreign key.
    Returns each original member with its survivor and its fact counts before and after.
    """
    facts_before = star.facts.read()
    dimensions = {"type": star.types, "picture": star.pictures}
    members = {
        name: with_group_aggregates(
            table.read(), NATURAL_KEYS[f"{name}_id"], survivor_id=F.min(f"{name}_id")
        )
        for name, table in dimensions.items()
    }

    facts = facts_before.withColumn("is_repointed", F.lit(False))
    for name, df in members.items():
        key_col = f"{name}_id"
        duplicates = df.filter(f"{key_col} != survivor_id").select(
            key_col, "survivor_id"
        )
        updated_columns = {
            key_col: F.coalesce("survivor_id", key_col),
            "is_repointed": F.expr("is_repointed or survivor_id is not null"),
        }
        facts = (
            lookup_join(facts, duplicates, [key_col])
            .withColumns(updated_columns)
            .drop("survivor_id")
        )
    star.facts.commit(facts.filter("is_repointed"))
    survivors = {
        table: members[name].filter(f"{name}_id = survivor_id")
        for name, table in dimensions.items()
    }
    run_concurrently(
        star.spark, *(partial(table.rewrite, df) for table, df in survivors.items())
    )

    join_keys = ["dimension_name", "member_id"]
    types, pictures = (
        df.selectExpr(
            f"'{name}' as dimension_name", f"{name}_id as member_id", "survivor_id"
        )
        for name, df in members.items()
    )
    report = types.union(pictures)
    for count_col, facts in (
        ("facts_before", facts_before),
        ("facts_after", star.facts.read()),
    ):
        refs = facts.selectExpr(
            "stack(2, 'type', type_id, 'picture', picture_id)"
        ).toDF(*join_keys)
        report = report.join(
            refs.groupBy(*join_keys).agg(F.count("*").alias(count_col)),
            join_keys,
            "left",
        ).fillna(0, [count_col])
    return report
