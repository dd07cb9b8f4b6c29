"""Batch jobs to validate and split snapshots, and to backfill and repair history tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.states import state_struct
from histmart.functions.times import OPEN_END, query_timestamp
from histmart.model import (
    ATTRIBUTE_VALUE_FIELDS,
    IDENTITY_FIELDS,
    VERSION_FIELDS,
    VERSION_KEY,
)
from histmart.operators.skew import lookup_join
from histmart.operators.versions import build_versions
from histmart.plans import sightings as sighting_plans
from histmart.plans.feeds import HAS_KEY_SQL
from histmart.plans.snapshots import sort_out
from histmart.runtime import run_concurrently
from histmart.sources.scratch import keep, save, scratch_scope, stage
from histmart.sources.tables import Batch, commit_in_order
from histmart.streaming.bronze import filter_suppressed_sightings
from histmart.warehouse import History, Warehouse


def validate_snapshots(
    snapshots_df: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write 'ok' rows to ``clean_path`` and the rest to ``quarantine_path``, then read back their union."""
    with scratch_scope(snapshots_df.sparkSession):
        valid_df, invalid_df = sort_out(snapshots_df)
        writes = partial(save, valid_df, clean_path), partial(
            save, invalid_df, quarantine_path
        )
        return DataFrame.unionByName(
            *run_concurrently(snapshots_df.sparkSession, *writes)
        )


def split_personal_data(
    snapshots_df: DataFrame, shared_path: str, restricted_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write each valid row's attributes under ``shared_path`` and its personal data under ``restricted_path``.

    Invalid rows also contain personal data, so they are quarantined under ``restricted_path``. Returns the
    attributes and identities read back from storage. Join on ``arrival_id`` per row, or ``identifier`` across rows.
    """
    validity_columns = {
        "valid_to": F.expr(OPEN_END),
        "is_current": F.lit(True),
        "modified_at": query_timestamp(),
    }
    valid_df = sighting_plans.get_valid_sightings(snapshots_df).withColumns(
        validity_columns
    )
    common_columns = ["arrival_id", *VERSION_FIELDS, "modified_at"]
    invalid_df = sighting_plans.from_snapshots(snapshots_df).filter("flaw is not null")
    attributes_df, identities_df, _ = run_concurrently(
        snapshots_df.sparkSession,
        partial(
            save,
            valid_df.select(*common_columns, *ATTRIBUTE_VALUE_FIELDS).distinct(),
            f"{shared_path}/attributes",
        ),
        partial(
            save,
            valid_df.select(*common_columns, *IDENTITY_FIELDS).distinct(),
            f"{restricted_path}/identities",
        ),
        partial(
            save,
            invalid_df.selectExpr("flaw as reason", *snapshots_df.columns),
            f"{restricted_path}/quarantine",
        ),
    )
    return attributes_df, identities_df


def backfill(history: History, sightings: DataFrame) -> DataFrame:
    """Backfill an empty ``history`` from all ``sightings`` in one batch, regardless of arrival order.

    The versions are committed as a regular batch, so they appear in the change stream and the streaming
    merge resumes from them. Returns the versions with ``last_seen`` and ``run_length``.
    """
    if history.versions.exists():
        raise ValueError(f"{history.versions.path} has versions already")
    sightings = filter_suppressed_sightings(history, sightings)
    valid_df = sightings.filter("flaw is null").select(
        *VERSION_KEY, "precedence", *history.values
    )
    invalid_df = sightings.filter("flaw is not null").withColumnRenamed(
        "flaw", "reason"
    )
    with scratch_scope(sightings.sparkSession):
        versions_df = build_versions(valid_df, history.tracked)
        inserts_df = versions_df.withColumns(
            {"modified_at": query_timestamp(), "change_kind": F.lit("insert")}
        )
        writes = {
            history.quarantine: invalid_df.hint("rebalance"),
            history.versions: inserts_df,
            # Store current versions so the next merge need not sort and shuffle the full history to find them.
            history.heads: inserts_df.filter("is_current"),
        }
        metadata_df = versions_df.select(*VERSION_KEY, "last_seen", "run_length")
        return _written(
            history, metadata_df, partial(commit_in_order, writes, Batch.once())
        )


def backfill_histories(
    warehouse: Warehouse, snapshots_df: DataFrame, salt: str = ""
) -> list[DataFrame]:
    """Run :func:`backfill` concurrently for the attribute and identity histories from typed snapshot rows."""
    sightings = sighting_plans.from_snapshots(snapshots_df, salt)
    histories = warehouse.attributes, warehouse.identities
    return run_concurrently(
        warehouse.spark,
        *(partial(backfill, history, sightings) for history in histories),
    )


def repair_intervals(
    history: History, feed_df: DataFrame, removed_keys_path: str
) -> DataFrame:
    """Rebuild ``history`` from a corrupt change feed, merging consecutive equal versions and recomputing ``valid_to``.

    Removed version keys are written to ``removed_keys_path``. If the history already has versions, only the
    differences are written, as an amendment that propagates to silver and the star schema. Erased identities and
    withdrawn days are excluded regardless of the feed's age. Returns the repaired versions with their ``run_length``.
    """
    # The feed must include every tracked column, but rescued data columns are optional.
    missing_columns = {
        name: F.expr("string(null)")
        for name in history.values
        if name not in (*history.tracked, *feed_df.columns)
    }
    feed_df = filter_suppressed_sightings(history, feed_df.withColumns(missing_columns))
    keyed_df = feed_df.filter(HAS_KEY_SQL).selectExpr(
        *VERSION_KEY, "change_id as precedence", *history.values
    )
    missing_key_df = feed_df.filter(f"not ({HAS_KEY_SQL})").withColumns(
        {"reason": F.lit("no_key"), "source": F.expr("concat('change ', change_id)")}
    )
    with scratch_scope(feed_df.sparkSession):
        repaired_df = build_versions(keyed_df, history.tracked)
        if history.versions.exists():
            write_versions = partial(
                replace_versions, history, history.versions.read(), repaired_df
            )
        else:
            write_versions = partial(
                history.versions.rewrite,
                repaired_df.withColumn("modified_at", query_timestamp()),
            )
        return _written(
            history,
            repaired_df.select(*VERSION_KEY, "run_length"),
            partial(history.quarantine.commit, missing_key_df.hint("rebalance")),
            partial(
                save,
                keyed_df.select(*VERSION_KEY).subtract(
                    repaired_df.select(*VERSION_KEY)
                ),
                removed_keys_path,
            ),
            write_versions,
        )


def merge_late_observations(history: History, sightings: DataFrame) -> DataFrame:
    """Merge late-arriving ``sightings`` into ``history`` in event-time order.

    Only creatures with late sightings are updated, in a single amendment. Returns their new versions, with
    the ``origin`` of each: 'stored' or 'late'.
    """
    columns = [*VERSION_KEY, *history.values]
    versions_df = history.versions.read()
    with scratch_scope(sightings.sparkSession):
        latest_df = stage(
            versions_df.groupBy("identifier").agg(
                F.max("valid_from").alias("newest_from")
            )
        )
        # Most sightings are newer than the entire history, so filter them out before the join.
        candidates_df = filter_suppressed_sightings(history, sightings).filter(
            F.col("valid_from") <= latest_df.agg(F.max("newest_from")).scalar()
        )
        late_df = lookup_join(candidates_df, latest_df, ["identifier"], "inner").filter(
            "valid_from <= newest_from"
        )
        late_df = stage(late_df.selectExpr(*columns, "precedence", "'late' as origin"))
        stored_df = stage(
            lookup_join(
                versions_df,
                late_df.select("identifier").distinct(),
                ["identifier"],
                "left_semi",
            )
        )

        combined_df = stored_df.selectExpr(*columns, "'stored' as origin").unionByName(
            late_df, allowMissingColumns=True
        )
        combined_df = combined_df.withColumn(
            "precedence", F.expr("struct(origin = 'stored', precedence)")
        )
        merged_df = build_versions(combined_df, history.tracked)
        origins_df = merged_df.select(*VERSION_KEY, "origin")
        return _written(
            history,
            origins_df,
            partial(replace_versions, history, stored_df, merged_df),
        )


def replace_versions(
    history: History, stored: DataFrame, wanted: DataFrame, batch: Batch | None = None
) -> None:
    """Amend ``history`` by replacing the ``stored`` versions with the ``wanted`` versions.

    Only the differences are written. :func:`histmart.streaming.etl.propagate_repairs` applies them downstream.
    """
    state = state_struct(["valid_to", "is_current", *history.values])
    before_df = stored.select(*VERSION_KEY, state.alias("old"))
    after_df = wanted.select(*VERSION_KEY, state.alias("new"))
    change_kind_sql = "case when new is null then 'delete' when old is null then 'insert' else 'update' end as change_kind"
    diff_df = before_df.join(after_df, list(VERSION_KEY), "full").filter(
        "old is distinct from new"
    )
    changes_df = diff_df.selectExpr(*VERSION_KEY, "new.*", change_kind_sql)
    history.versions.amend(
        changes_df.withColumn("modified_at", query_timestamp()), batch
    )


def _written(
    history: History, metadata_df: DataFrame, *writes: Callable[[], object]
) -> DataFrame:
    """Run ``writes`` and return the stored versions joined to ``metadata_df``. Only the metadata stays in scratch."""
    metadata_df, *_ = run_concurrently(
        metadata_df.sparkSession, partial(keep, metadata_df), *writes
    )
    return history.versions.read().join(metadata_df, list(VERSION_KEY))
