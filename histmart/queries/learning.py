"""Models trained on each creature's latest snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession

from histmart.functions.creatures import type_name
from histmart.jobs.learning import (
    ExperienceModel,
    TypeModel,
    cluster_by_stats,
    assign_train_test_split,
)
from histmart.plans.sightings import get_latest_sightings
from histmart.sources.dataset import read_table
from histmart.sources.scratch import new_temp_path, stage


def _stage_latest_sightings(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return stage(
        get_latest_sightings(read_table(spark, data_dir, "creature_snapshots")).select(
            "id", *columns
        )
    )


def learned_experience_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict base experience from stats and size, including for creatures where it is missing."""
    df = assign_train_test_split(
        _stage_latest_sightings(
            spark, data_dir, "base_experience", "stats", "height", "weight"
        ),
        "base_experience",
    )
    model = ExperienceModel(spark, new_temp_path(spark, "experience-model"))
    model.train(df)
    return model.score(df).select("id", "subset", "base_experience", "predicted")


def learned_type_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary type from moves, since creatures without one are excluded from the star schema."""
    df = assign_train_test_split(
        _stage_latest_sightings(spark, data_dir, type_name(1).alias("type1"), "moves"),
        "type1",
    )
    model = TypeModel(spark, new_temp_path(spark, "type-model"))
    model.train(df)
    return model.score(df).select("id", "subset", "type1", "predicted")


def learned_stat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creatures into six groups by their stats, as an additional reporting dimension."""
    return cluster_by_stats(
        _stage_latest_sightings(spark, data_dir, "stats"),
        new_temp_path(spark, "stat-groups"),
    )
