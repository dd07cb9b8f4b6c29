"""Monitoring and profiling queries for the snapshot stream."""

from pyspark.sql import DataFrame, SparkSession

from histmart.plans import profiling
from histmart.queries.common import replay_table
from histmart.sources.dataset import read_table
from histmart.sources.scratch import new_temp_path
from histmart.streaming.monitors import (
    STATE_FIELDS,
    LandingLagMonitor,
    LatestStateMonitor,
)
from histmart.streaming.replay import run_replays


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state per creature from the snapshot stream. Late data never overwrites newer state."""
    replay = replay_table(
        spark,
        data_dir,
        "creature_snapshots",
        "arrival_id",
        "stamp",
        "id",
        *STATE_FIELDS
    )
    monitor = LatestStateMonitor(spark, new_temp_path(spark, "latest-state"))
    run_replays(monitor.job(replay.stream), replay)
    return monitor.table.read().drop("arrival_id")


def stream_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, missing-key counts and landing lag for the snapshot stream."""
    replay = replay_table(
        spark, data_dir, "creature_snapshots", "arrival_id", "stamp", "id", "landed_at"
    )
    monitor = LandingLagMonitor(spark, new_temp_path(spark, "landing-lag"))
    run_replays(monitor.job(replay.stream), replay)
    return monitor.table.read()


def approx_batch_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct creature, name and picture counts for sizing the history and dimension tables."""
    return profiling.estimate_batch_cardinality(
        read_table(spark, data_dir, "creature_snapshots")
    )


def approx_bmi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate body mass index quantiles per type for setting outlier thresholds."""
    return profiling.estimate_bmi_quantiles(
        read_table(spark, data_dir, "creature_snapshots")
    )


def approx_hot_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the creatures and pictures that are hot keys in the snapshot stream."""
    return profiling.find_hot_keys(read_table(spark, data_dir, "creature_snapshots"))
