"""Roll back a bad snapshot that has already been loaded into the warehouse."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.privacy import (
    MASKED_ID,
    MASKED_NAME,
    hash_identifier,
    masked_identity_columns,
)
from histmart.functions.times import OPEN_END
from histmart.jobs.history import replace_versions
from histmart.model import VERSION_KEY
from histmart.operators.skew import lookup_join
from histmart.plans.sightings import prune_unused_precedence
from histmart.runtime import cached, run_concurrently
from histmart.sources.documents import parse_creature_fields
from histmart.sources.landing import Landing
from histmart.sources.scratch import new_scoped_temp_path, scratch_scope, stage
from histmart.sources.tables import Batch
from histmart.streaming import bronze
from histmart.streaming.bronze import DEFAULT_OPTIONS, BronzeOptions
from histmart.streaming.etl import propagate_repairs
from histmart.warehouse import History, Warehouse


class _BatchGroup(NamedTuple):
    """Consecutive batches that can be merged as a single batch."""

    first: int
    last: int
    until: datetime
    is_masked: bool


def withdraw_snapshots(
    landing: Landing,
    warehouse: Warehouse,
    day: date,
    options: BronzeOptions = DEFAULT_OPTIONS,
) -> None:
    """Roll back the snapshots for ``day`` in every layer and exclude them from future runs.

    The remaining lines for the affected creatures are replayed in their original batches, and only
    the differences are written. Remaining dimension members keep their surrogate keys, and masking
    and erasure are preserved. An identity that was backfilled and later masked no longer matches any
    line, so the first subsequent line opens an additional masked version.

    ``options`` must match the ETL's options, and the ETL must be stopped between batches.
    The job is idempotent: rerunning it completes an interrupted withdrawal and is otherwise a no-op.
    """
    if warehouse.attributes.versions.exists() and not warehouse.loaded_files.exists():
        raise ValueError(f"{warehouse.root} has no record of the files in each batch")
    spark = warehouse.spark
    batch = Batch.amendment(f"withdrawal-{day}")
    pending_histories = [
        history
        for history in (warehouse.attributes, warehouse.identities)
        if not history.versions.has(batch)
    ]
    with scratch_scope(spark):
        if pending_histories:
            files_df = warehouse.loaded_files.read()
            lines_df = lookup_join(
                landing.read(),
                files_df.select("file_uri", "batch_no"),
                ["file_uri"],
                "inner",
            )
            is_withdrawn = F.to_date("stamp_time") == day
            withdrawn_keys_df = stage(
                _extract_version_keys(lines_df.filter(is_withdrawn), options.salt)
            )
            creatures = stage(withdrawn_keys_df.select("identifier").distinct())
            observations_df = _stage_observations(
                creatures,
                bronze.parse_lines(lines_df.filter(~is_withdrawn), warehouse, options),
            )
            landed_keys_df = withdrawn_keys_df.union(
                observations_df.select(*VERSION_KEY)
            )
            scratch_histories = run_concurrently(
                spark,
                *(
                    partial(_ScratchHistory, history, creatures, landed_keys_df, day)
                    for history in pending_histories
                ),
            )

            warehouse.withdrawn_days.commit(
                spark.range(1).select(F.lit(day).alias("day")), batch
            )
            batch_groups = _group_batches(files_df)
            run_concurrently(
                spark,
                *(
                    partial(
                        scratch.merge_and_apply,
                        observations_df,
                        batch_groups,
                        options,
                        batch,
                    )
                    for scratch in scratch_histories
                ),
            )
    propagate_repairs(warehouse)


def _extract_version_keys(lines_df: DataFrame, salt: str) -> DataFrame:
    """Return the identifier and valid_from of each valid line, parsing only the id field."""
    valid_df = parse_creature_fields(lines_df, "id").filter("id is not null")
    return valid_df.select(hash_identifier(F.col("id"), salt), "stamp_time").toDF(
        *VERSION_KEY
    )


def _stage_observations(creatures: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Stage the valid observations for ``creatures``, pruning precedence values not needed to break ties."""
    with cached(observations_df.filter("flaw is null").drop("file_uri")) as valid_df:
        # Materialize the cache so that its size statistics are accurate.
        valid_df.count()
        return stage(
            lookup_join(
                prune_unused_precedence(valid_df),
                creatures,
                ["identifier"],
                "left_semi",
            )
        )


def _group_batches(files_df: DataFrame) -> list[_BatchGroup]:
    """Group consecutive batches in load order.

    A batch with no late-arriving data is added to the previous group if their masking settings match.
    This does not affect the resulting versions.
    """
    batch_stats_df = files_df.groupBy("batch_no").agg(
        F.min("stamp_time"), F.max("stamp_time"), F.max("is_masked")
    )
    groups: list[_BatchGroup] = []
    for batch_no, min_time, max_time, is_masked in sorted(batch_stats_df.collect()):
        extends_group = (
            bool(groups)
            and groups[-1].until < min_time
            and groups[-1].is_masked == is_masked
        )
        groups.append(
            _BatchGroup(
                groups.pop().first if extends_group else batch_no,
                batch_no,
                max_time,
                is_masked,
            )
        )
    return groups


class _ScratchHistory:
    """A temporary copy of the given creatures' history, reset to before any of the landed keys were loaded."""

    def __init__(
        self,
        history: History,
        creatures: DataFrame,
        landed_keys_df: DataFrame,
        day: date,
    ):
        self._history = history
        self._stored = stage(
            lookup_join(
                history.versions.read(near=creatures),
                creatures,
                ["identifier"],
                "left_semi",
            )
        )
        self._copy = history.copy_at(new_scoped_temp_path(creatures.sparkSession))
        self._copy.versions.rewrite(self._not_from_landing(landed_keys_df))
        if (
            not self._copy.versions.read()
            .filter(F.to_date("valid_from") == day)
            .isEmpty()
        ):
            raise ValueError(
                f"{history.versions.path} was backfilled or repaired past the withdrawn day"
            )

    def merge_and_apply(
        self,
        observations_df: DataFrame,
        batch_groups: list[_BatchGroup],
        options: BronzeOptions,
        batch: Batch,
    ) -> None:
        """Replay the remaining observations into the copy, then update the stored history to match."""
        for group in batch_groups:
            group_df = observations_df.filter(
                F.col("batch_no").between(group.first, group.last)
            )
            bronze.merge_history(
                self._copy,
                group_df,
                Batch.once(),
                replace(options, pseudonymise=group.is_masked),
            )
        rebuilt_df = self._copy.versions.read()
        if self._history.side == "identity":
            rebuilt_df = _reapply_masking(rebuilt_df, self._stored)
        replace_versions(self._history, self._stored, rebuilt_df, batch)

    def _not_from_landing(self, landed_keys_df: DataFrame) -> DataFrame:
        """Return each creature's versions up to and including the last one from a backfill or repair.

        Backfilled and repaired versions are identified by having no match in ``landed_keys_df``.
        """
        landed_keys_df = landed_keys_df.selectExpr(
            *VERSION_KEY, "true as is_landed"
        ).distinct()
        bounds_df = (
            lookup_join(self._stored.select(*VERSION_KEY), landed_keys_df, VERSION_KEY)
            .groupBy("identifier")
            .agg(
                F.expr("max(if(is_landed, null, valid_from)) as kept_until"),
                F.max("valid_from").alias("newest_from"),
            )
        )
        joined_df = lookup_join(
            self._stored,
            stage(bounds_df.filter("kept_until is not null")),
            ["identifier"],
            "inner",
        )
        should_reopen = F.expr("valid_from = kept_until and kept_until < newest_from")
        valid_to = F.when(should_reopen, F.expr(OPEN_END)).otherwise(F.col("valid_to"))
        retained_df = joined_df.filter("valid_from <= kept_until")
        return retained_df.withColumns(
            {"valid_to": valid_to, "is_current": F.col("is_current") | should_reopen}
        )


def _reapply_masking(rebuilt_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Mask rebuilt versions in the periods masked in the stored history, so that no name is re-exposed."""
    masked_df = stored_df.filter(
        (F.col("id") == MASKED_ID) & (F.col("name") == MASKED_NAME)
    )
    cutoffs_df = masked_df.groupBy("identifier").agg(
        F.max("valid_to").alias("masked_until")
    )
    joined_df = lookup_join(rebuilt_df, cutoffs_df, ["identifier"])
    is_masked = F.expr("(valid_from < masked_until) is true")
    split_dfs = joined_df.filter(is_masked).withColumns(
        masked_identity_columns()
    ), joined_df.filter(~is_masked)
    return DataFrame.union(*(df.to(rebuilt_df.schema) for df in split_dfs))
