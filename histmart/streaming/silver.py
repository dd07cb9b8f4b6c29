"""Silver: upsert the bronze change feeds into flat tables."""

from pyspark.sql import DataFrame

from histmart.plans.silver import flatten_attributes, project_identities
from histmart.streaming.job import StreamJob
from histmart.warehouse import Warehouse


def attributes_to_silver(changes: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the streaming job that flattens attribute changes and upserts them into silver."""
    checkpoint = warehouse.checkpoint("silver_attributes")
    return StreamJob(
        flatten_attributes(changes), checkpoint, warehouse.silver_attributes.commit
    )


def identities_to_silver(changes: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the streaming job that projects identity changes and upserts them into silver."""
    checkpoint = warehouse.checkpoint("silver_identities")
    return StreamJob(
        project_identities(changes), checkpoint, warehouse.silver_identities.commit
    )
