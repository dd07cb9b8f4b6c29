"""Gold: load silver rows into the dimensions and the fact table."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.functions.states import state_struct
from histmart.model import FACT_SCHEMA, MEASURE_FIELDS, UNRESOLVED_SCHEMA, VERSION_KEY
from histmart.operators.skew import lookup_join
from histmart.plans.silver import flatten_attributes
from histmart.plans.star import (
    to_fact_rows,
    build_identity_members,
    resolve_keys,
    build_new_members,
)
from histmart.runtime import cached, run_concurrently
from histmart.sources.tables import Batch, Table, commit_in_order
from histmart.streaming.job import StreamJob
from histmart.warehouse import Star, Warehouse

_SILVER_COLUMNS = (
    "valid_to",
    "is_current",
    "type1",
    "type2",
    "picture",
    *MEASURE_FIELDS,
)
_FACT_VALUE_COLUMNS = [name for name in FACT_SCHEMA.names if name not in VERSION_KEY]
_UNRESOLVED_VALUE_COLUMNS = [
    name for name in UNRESOLVED_SCHEMA.names if name not in VERSION_KEY
]


def load_types(star: Star, versions: DataFrame, batch: Batch) -> None:
    """Insert new type pairs from silver ``versions`` into the type dimension."""
    star.types.commit(
        build_new_members(
            star.types.read(), "type_id", versions, star.types.greatest_key()
        ),
        batch,
    )


def load_pictures(star: Star, versions: DataFrame, batch: Batch) -> None:
    """Insert new pictures from silver ``versions`` into the picture dimension."""
    existing_df = star.pictures.read(near=versions.select("picture"))
    star.pictures.commit(
        build_new_members(
            existing_df, "picture_id", versions, star.pictures.greatest_key()
        ),
        batch,
    )


def load_identities(star: Star, identities: DataFrame, batch: Batch) -> None:
    """Upsert silver ``identities`` into the identity dimension, preserving existing surrogate keys."""
    existing_df = star.identities.log(near=identities.select("identifier"))
    commit_in_order(
        {
            star.identities: build_identity_members(
                identities, existing_df, star.identities.greatest_key()
            )
        },
        batch,
    )


def load_facts(
    star: Star,
    silver: Table,
    changed_keys: DataFrame,
    batch: Batch,
    inherited: DataFrame | None = None,
    leaving: DataFrame | None = None,
) -> None:
    """Reconcile the fact table with ``silver`` and the current dimensions, writing only changed rows.

    ``changed_keys`` holds the (identifier, valid_from) of changed versions and identity members.
    A member affects every fact from its valid_from onwards, so each identifier's versions are
    re-resolved from its earliest change. A version with a missing dimension member goes to the
    unresolved table, and its fact is deleted or reverts to the pre-existing one in ``inherited``.
    The result is therefore independent of batch boundaries. Members in ``leaving`` are pending
    deletion and are excluded from the lookup, so that no fact references them.
    """
    if star.facts.has(batch):
        return
    identifiers = changed_keys.select("identifier")
    logs = {
        "version": _read_log_entries(silver, identifiers, _SILVER_COLUMNS),
        "fact": _read_log_entries(star.facts, identifiers, _FACT_VALUE_COLUMNS),
        "waiting": _read_log_entries(
            star.unresolved, identifiers, _UNRESOLVED_VALUE_COLUMNS
        ),
    }
    if inherited is not None:
        logs["inherited"] = inherited.select(
            *VERSION_KEY, F.struct(state_struct(_FACT_VALUE_COLUMNS).alias("state"))
        )
    # Union and aggregate to get every table's latest state for each affected version in a single shuffle.
    entries_df = _union_by_name(
        log_df.toDF(*VERSION_KEY, name) for name, log_df in logs.items()
    )
    earliest_changes = changed_keys.groupBy("identifier").agg(
        F.min("valid_from").alias("since")
    )
    affected_df = (
        lookup_join(entries_df, earliest_changes, ["identifier"], "inner")
        .filter("valid_from >= since")
        .groupBy(*VERSION_KEY)
        .agg(*(F.max(name).alias(name) for name in logs))
        .filter("version is not null")
        .select(
            *VERSION_KEY,
            "version.state.*",
            *(F.col(name)["state"].alias(name) for name in logs),
        )
        .withColumn("is_alive", F.col("version").isNotNull())
        .drop("version")
    )

    identity_dim = star.identities.read(near=identifiers, worth_a_shuffle=True)
    if leaving is not None:
        identity_dim = identity_dim.join(leaving, list(VERSION_KEY), "left_anti")
    picture_dim = star.pictures.read(near=affected_df.select("picture"))
    resolved_df = to_fact_rows(
        resolve_keys(affected_df, star.types.read(), picture_dim, identity_dim)
    )

    def compute_changes(stored_column: str, target_state: Column) -> DataFrame:
        changed_df = resolved_df.withColumn("wanted", target_state).filter(
            f"wanted is distinct from {stored_column}"
        )
        return changed_df.selectExpr(
            *VERSION_KEY,
            "wanted.*",
            "if(wanted is null, 'delete', null) as change_kind",
        )

    fact_state = F.when(
        F.expr("is_alive and reason is null"), state_struct(_FACT_VALUE_COLUMNS)
    )
    unresolved_state = F.when(
        F.expr("is_alive and reason is not null"),
        state_struct(_UNRESOLVED_VALUE_COLUMNS),
    )
    fact_changes = compute_changes(
        "fact",
        fact_state if inherited is None else fact_state.otherwise(F.col("inherited")),
    )
    # The dimensions may gain members before an interrupted batch is retried. If facts were committed
    # first, a version that resolves only on the retry would end up in neither table.
    commit_in_order(
        {
            star.unresolved: compute_changes("waiting", unresolved_state),
            star.facts: fact_changes,
        },
        batch,
    )


def _read_log_entries(
    table: Table, identifiers: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return the table's log as keys and sortable entry structs.

    The ``state`` of a key's maximum entry holds its current ``value_columns``, or null if it was deleted.
    """
    state = F.when(
        F.expr("change_kind is distinct from 'delete'"), state_struct(value_columns)
    ).alias("state")
    return table.log(near=identifiers).select(
        *VERSION_KEY, F.struct(*table.sequence, "commit", state)
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def types_to_gold(versions: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the job that loads the type dimension from a stream of silver attribute rows."""
    handler = partial(load_types, warehouse.star)
    return StreamJob(
        versions.select("type1", "type2"), warehouse.checkpoint("gold_types"), handler
    )


def pictures_to_gold(versions: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the job that loads the picture dimension from a stream of silver attribute rows."""
    handler = partial(load_pictures, warehouse.star)
    return StreamJob(
        versions.select("picture"), warehouse.checkpoint("gold_pictures"), handler
    )


def identities_to_gold(identities: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the job that loads the identity dimension from a stream of silver identity rows."""
    return StreamJob(
        identities,
        warehouse.checkpoint("gold_identities"),
        partial(load_identities, warehouse.star),
    )


def attributes_to_gold(
    changes_df: DataFrame, warehouse: Warehouse, inherited: DataFrame | None = None
) -> StreamJob:
    """Build the job that streams attribute changes into silver, the type and picture dimensions, and facts."""
    star = warehouse.star
    silver = warehouse.silver_attributes

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        silver.commit(batch_df, batch)
        versions = silver.changes(batch)
        run_concurrently(
            warehouse.spark,
            *(
                partial(loader, star, versions, batch)
                for loader in (load_types, load_pictures)
            ),
        )
        load_facts(star, silver, versions, batch, inherited)

    return StreamJob(
        flatten_attributes(changes_df),
        warehouse.checkpoint("gold_attributes"),
        process_batch,
    )


def facts_to_gold(warehouse: Warehouse) -> StreamJob:
    """Build the job that loads the fact table while other jobs load silver and the dimensions.

    It consumes the change feeds of all four tables. A version with a late-arriving dimension member
    is held in the unresolved table and retried when that dimension changes.
    """
    star = warehouse.star
    silver = warehouse.silver_attributes
    key_streams = [
        table.stream().select(*VERSION_KEY) for table in (silver, star.identities)
    ]
    # New types and pictures have no version key; they only trigger a retry of unresolved versions.
    trigger_streams = [
        table.stream().selectExpr("string(null) as identifier")
        for table in (star.types, star.pictures)
    ]
    changes_df = _union_by_name(key_streams + trigger_streams)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_retryable = (
            "type1 is not null and picture is not null and reason != 'no_identity'"
        )
        retry_keys = star.unresolved.read().filter(is_retryable).select(*VERSION_KEY)
        with cached(
            batch_df.filter("identifier is not null").unionByName(retry_keys)
        ) as changed_keys:
            load_facts(star, silver, changed_keys, batch)

    return StreamJob(changes_df, warehouse.checkpoint("gold_facts"), process_batch)
