"""Reporting queries over the stored star schema and history."""

from pyspark.sql import DataFrame, SparkSession

from histmart.plans import reports
from histmart.plans.feeds import get_latest_versions
from histmart.queries.common import read_stored_star
from histmart.sources.dataset import read_table
from histmart.sources.scratch import new_temp_path, save


def report_current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalised extract of current creatures for reporting tools."""
    return save(
        reports.build_current_catalogue(*read_stored_star(spark, data_dir)),
        new_temp_path(spark, "catalogue"),
    )


def report_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current creatures by type pair, with subtotals and a grand total."""
    star = read_stored_star(spark, data_dir)
    return reports.build_type_rollup(star.facts, star.types)


def report_top_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten current creatures by body mass index for each type."""
    star = read_stored_star(spark, data_dir)
    return reports.get_top_bmi_by_type(star.facts, star.types, star.identities)


def report_monthly_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report creature count and weight per type as of the start of each month."""
    star = read_stored_star(spark, data_dir)
    return reports.compute_monthly_population(star.facts, star.types)


def report_game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the creature count per game and the impact of changing the game filter."""
    return reports.compute_game_coverage(
        get_latest_versions(read_table(spark, data_dir, "attribute_feed"))
    )
