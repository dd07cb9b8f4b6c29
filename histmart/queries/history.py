"""Audits, repairs and temporal queries on the stored history tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from histmart.jobs.history import repair_intervals, merge_late_observations
from histmart.plans import history, sightings
from histmart.queries.common import (
    attribute_versions,
    identity_versions,
    union_with_labels,
    create_warehouse,
    valid_to_text,
    version_columns,
)
from histmart.sources.dataset import read_table
from histmart.sources.scratch import new_temp_path

QUARTERS_OF_2023 = tuple(datetime(2023, month, 1) for month in (1, 4, 7, 10))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creatures whose history has gaps, overlaps, invalid bounds, or zero or multiple current versions."""
    return union_with_labels(
        "side",
        attribute=history.find_integrity_violations(
            attribute_versions(spark, data_dir)
        ),
        identity=history.find_integrity_violations(identity_versions(spark, data_dir)),
    )


def history_interval_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the attribute history, merging consecutive identical versions and removing gaps and overlaps."""
    feed = read_table(spark, data_dir, "attribute_feed")
    repaired_df = repair_intervals(
        create_warehouse(spark).attributes, feed, new_temp_path(spark, "folded-away")
    )
    return repaired_df.withColumnRenamed("run_length", "folded_count").select(
        *version_columns(), "folded_count", "height", "weight"
    )


def history_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving snapshots into the attribute history, and return the affected creatures' versions."""
    attributes = create_warehouse(spark).attributes
    attributes.versions.rewrite(attribute_versions(spark, data_dir))
    merged_df = merge_late_observations(
        attributes,
        sightings.from_snapshots(read_table(spark, data_dir, "creature_snapshots")),
    )
    return merged_df.select(*version_columns(), "origin", "height", "weight")


def history_point_in_time(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = QUARTERS_OF_2023,
) -> DataFrame:
    """Return every creature's attributes and name as of each timestamp in ``as_of_times``."""
    return history.point_in_time(
        attribute_versions(spark, data_dir),
        identity_versions(spark, data_dir),
        as_of_times,
    )


def history_combined_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each combination of name and attributes."""
    timeline = history.build_combined_timeline(
        attribute_versions(spark, data_dir), identity_versions(spark, data_dir)
    )
    return timeline.withColumn("valid_to", valid_to_text())


def identity_asof_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join attribute versions to identities using inclusive interval bounds, exposing duplicate matches."""
    return history.find_closed_interval_matches(
        attribute_versions(spark, data_dir), identity_versions(spark, data_dir)
    )


def history_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked columns that changed in each new attribute version."""
    return history.find_column_changes(attribute_versions(spark, data_dir))


def history_move_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves that were added, removed or changed level between each creature's consecutive versions."""
    return history.find_move_changes(attribute_versions(spark, data_dir))


def history_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that revert to an earlier state, which indicates a flapping source."""
    return history.find_reverts(attribute_versions(spark, data_dir))


def identity_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identifiers transitively by shared names, to find creatures reissued under new IDs."""
    return history.find_alias_groups(identity_versions(spark, data_dir))
