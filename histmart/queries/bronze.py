"""Bronze layer queries: merging snapshots into history tables, and related data quality checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from histmart.functions.creatures import move_count
from histmart.functions.times import stamp_time
from histmart.jobs import history as history_jobs
from histmart.plans import sightings, snapshots
from histmart.plans.feeds import get_latest_versions
from histmart.queries import common
from histmart.queries.common import union_with_labels, create_warehouse, version_columns
from histmart.runtime import run_concurrently
from histmart.sources.dataset import SCHEMAS, read_table
from histmart.sources.landing import extract_timestamp
from histmart.sources.scratch import new_temp_path
from histmart.sources.tables import Batch
from histmart.streaming.bronze import (
    DEFAULT_OPTIONS,
    BronzeOptions,
    landing_to_bronze,
    merge_history,
    snapshots_to_history,
)
from histmart.streaming.replay import run_replays
from histmart.warehouse import History, Warehouse


def _stream_snapshots(
    history: History,
    data_dir: str,
    initial_versions: DataFrame | None = None,
    options: BronzeOptions = DEFAULT_OPTIONS,
) -> None:
    """Merge the recorded snapshots into ``history``, seeding it with ``initial_versions`` if given."""
    spark = history.versions.spark
    required_columns = {"arrival_id", "stamp", "id", *history.values}
    columns = [
        name for name in SCHEMAS["creature_snapshots"].names if name in required_columns
    ]
    setup_tasks = [
        partial(common.replay_table, spark, data_dir, "creature_snapshots", *columns)
    ]
    if initial_versions is not None:
        setup_tasks.append(partial(history.versions.rewrite, initial_versions))
    replay, *_ = run_concurrently(spark, *setup_tasks)
    run_replays(
        snapshots_to_history(
            replay.stream, history, new_temp_path(spark, "checkpoint"), options
        ),
        replay,
    )


def bronze_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot stream into the stored attribute history, creating a version for each change."""
    history = create_warehouse(spark).attributes
    _stream_snapshots(history, data_dir, common.attribute_versions(spark, data_dir))
    return history.versions.read().select(
        *version_columns(),
        "base_experience",
        "height",
        "weight",
        "sort_order",
        move_count().alias("move_count"),
        "rescued_data",
    )


def bronze_identity_history(
    spark: SparkSession, data_dir: str, pseudonymise: bool = False
) -> DataFrame:
    """Merge the snapshot stream's personal data into the stored identity history."""
    history = create_warehouse(spark).identities
    _stream_snapshots(
        history,
        data_dir,
        common.identity_versions(spark, data_dir),
        BronzeOptions(pseudonymise),
    )
    return history.versions.read().select(
        *version_columns(), *common.identity_columns()
    )


def bronze_identity_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``bronze_identity_history`` with pseudonymisation, masking all versions of each streamed creature."""
    return bronze_identity_history(spark, data_dir, pseudonymise=True)


def _build_bronze_from_landing(spark: SparkSession, data_dir: str) -> Warehouse:
    replay = common.replay_landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_replays(landing_to_bronze(replay.landing, warehouse), replay)
    return warehouse


def bronze_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed JSON into empty attribute and identity history tables."""
    warehouse = _build_bronze_from_landing(spark, data_dir)
    versions = union_with_labels(
        "side",
        attribute=warehouse.attributes.versions.read(),
        identity=warehouse.identities.versions.read(),
    )
    return versions.select("side", *version_columns(), "name", "weight")


def bronze_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined lines by snapshot, side and reason, to trace errors to their source.

    A line that neither history can use has side 'both'.
    """
    warehouse = _build_bronze_from_landing(spark, data_dir)
    quarantined_df = union_with_labels(
        "side",
        both=warehouse.unusable_lines.read().select("file_path", "reason"),
        attribute=warehouse.attributes.quarantine.read().selectExpr(
            "source as file_path", "reason"
        ),
        identity=warehouse.identities.quarantine.read().selectExpr(
            "source as file_path", "reason"
        ),
    )
    by_snapshot = quarantined_df.groupBy(
        stamp_time(extract_timestamp("file_path")).alias("stamp_time"), "side", "reason"
    )
    return by_snapshot.count().withColumnRenamed("count", "line_count")


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of versions opened or closed by each batch of the snapshot stream."""
    history = create_warehouse(spark).attributes
    _stream_snapshots(history, data_dir)
    return history.versions.changes().select(
        "batch_no",
        "identifier",
        "valid_from",
        "change_kind",
        common.valid_to_text(),
        "is_current",
        "weight",
    )


def history_null_blind_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attribute history, ignoring transitions to or from null during change detection."""
    history = create_warehouse(spark).attributes
    observations = sightings.from_snapshots(
        read_table(spark, data_dir, "creature_snapshots")
    )
    merge_history(history, observations, Batch.once(), BronzeOptions(null_blind=True))
    return history.versions.read().select(
        *version_columns(), "base_experience", "height", "weight"
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both histories from all snapshots in one batch, so that no record is treated as late."""
    snapshots_df = read_table(spark, data_dir, "creature_snapshots")
    attributes, identities = history_jobs.backfill_histories(
        create_warehouse(spark), snapshots_df
    )
    versions = union_with_labels("side", attribute=attributes, identity=identities)
    return versions.withColumnRenamed("run_length", "sightings").select(
        "side", *version_columns(), "last_seen", "sightings", "name", "weight"
    )


def history_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview merging each creature's latest snapshot into the stored history. Nothing is written."""
    latest_versions = get_latest_versions(read_table(spark, data_dir, "attribute_feed"))
    return snapshots.preview_merge(
        read_table(spark, data_dir, "creature_snapshots"), latest_versions
    )


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each snapshot row to a clean table or to quarantine, and return its validation result."""
    snapshots_df = read_table(spark, data_dir, "creature_snapshots")
    output_dir = new_temp_path(spark, "validation")
    validation_results = history_jobs.validate_snapshots(
        snapshots_df, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )
    return validation_results.select(
        "arrival_id", "copies", "stamp_time", "verdict", "winner_id"
    )


def snapshot_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creatures that were added, removed or changed between month-end snapshots."""
    return snapshots.compute_monthly_diff(
        read_table(spark, data_dir, "creature_snapshots")
    )


def snapshot_vanished_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creatures that are current in the history but no longer appear in snapshots."""
    versions = common.attribute_versions(spark, data_dir)
    return snapshots.find_missing_creatures(
        versions, read_table(spark, data_dir, "creature_snapshots")
    )
