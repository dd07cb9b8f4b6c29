"""Shared setup and output formatting helpers for the queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.functions.times import format_timestamp
from histmart.model import VERSION_FIELDS
from histmart.plans.feeds import deduplicate_versions
from histmart.sources.dataset import read_table
from histmart.sources.scratch import new_temp_path
from histmart.sources.service import RecordedService
from histmart.streaming.replay import LandingReplay, TableReplay
from histmart.warehouse import StarFrames, Warehouse


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_temp_path(spark, "warehouse"))


def attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_versions(read_table(spark, data_dir, "attribute_feed"))


def identity_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_versions(read_table(spark, data_dir, "identity_feed"))


def read_stored_star(spark: SparkSession, data_dir: str) -> StarFrames:
    table_names = ("fact_creature", "dim_type", "dim_picture", "dim_identity")
    return StarFrames(*(read_table(spark, data_dir, name) for name in table_names))


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    pages, responses = (
        read_table(spark, data_dir, name)
        for name in ("listing_pages", "detail_responses")
    )
    return RecordedService(pages, responses)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> TableReplay:
    """Replay the given columns of a recorded table, or all columns if none are given."""
    df = read_table(spark, data_dir, name)
    return TableReplay(df.select("batch_no", *columns) if columns else df)


def replay_attribute_feed(spark: SparkSession, data_dir: str) -> TableReplay:
    """Replay the attribute feed columns required by the silver layer."""
    attribute_columns = (
        "base_experience",
        "sort_order",
        "weight",
        "height",
        "types",
        "sprites",
        "game_indices",
    )
    return replay_table(
        spark,
        data_dir,
        "attribute_feed",
        "change_id",
        *VERSION_FIELDS,
        *attribute_columns
    )


def replay_identity_feed(spark: SparkSession, data_dir: str) -> TableReplay:
    """Replay the identity feed columns required by the silver layer."""
    return replay_table(
        spark, data_dir, "identity_feed", "change_id", *VERSION_FIELDS, "id", "name"
    )


def replay_landing(spark: SparkSession, data_dir: str) -> LandingReplay:
    return LandingReplay(read_table(spark, data_dir, "landing_lines"))


def valid_to_text() -> Column:
    return format_timestamp("valid_to").alias("valid_to")


def version_columns() -> list[Column | str]:
    """Return the leading columns shared by all results that list versions."""
    return ["identifier", "valid_from", valid_to_text(), "is_current"]


def identity_columns() -> list[Column | str]:
    """Return the flattened personal data columns of an identity version."""
    return [
        "id",
        "name",
        F.col("species.name").alias("species_name"),
        F.col("forms.name").alias("form_names"),
    ]


def union_with_labels(label_column: str, **parts: DataFrame) -> DataFrame:
    """Union ``parts`` by column name, prepending a ``label_column`` that holds each part's name."""
    union_df, *remaining_dfs = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in parts.items()
    )
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df
