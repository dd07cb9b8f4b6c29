"""Reconstruct a history table from its change feed."""

from pyspark.sql import DataFrame

from histmart.model import VERSION_KEY
from histmart.operators.skew import latest_per_key

HAS_KEY_SQL = "identifier is not null and valid_from is not null"


def deduplicate_versions(feed: DataFrame) -> DataFrame:
    """Return the latest change record for each version."""
    return latest_per_key(feed.filter(HAS_KEY_SQL), VERSION_KEY, "change_id")


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return each identifier's stored version with the latest ``valid_from``, whether or not it is current."""
    return latest_per_key(
        feed.filter(HAS_KEY_SQL), ["identifier"], "valid_from", "change_id"
    )
