"""Schemas and reader for the recorded input dataset, stored as one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from histmart import model
from histmart.model import INT, LONG, STRING, TIMESTAMP, struct_type

_FEED_FIELDS = {
    "change_id": LONG,
    "batch_no": INT,
    **model.VERSION_FIELDS,
    "modified_at": TIMESTAMP,
}

SCHEMAS = {
    "crawl_runs": struct_type(
        crawl_id=LONG, catalogue=STRING, run_at=TIMESTAMP, start_uri=STRING
    ),
    "listing_pages": struct_type(page_id=LONG, crawl_id=LONG, uri=STRING, body=STRING),
    "detail_responses": struct_type(
        response_id=LONG, crawl_id=LONG, url=STRING, status=INT, body=STRING
    ),
    "landing_lines": struct_type(
        line_id=LONG, batch_no=INT, file_path=STRING, modified_at=TIMESTAMP, body=STRING
    ),
    "creature_snapshots": struct_type(
        arrival_id=LONG,
        batch_no=INT,
        landed_at=TIMESTAMP,
        stamp=STRING,
        **model.IDENTITY_FIELDS,
        **model.ATTRIBUTE_VALUE_FIELDS,
    ),
    "attribute_feed": struct_type(**_FEED_FIELDS, **model.ATTRIBUTE_VALUE_FIELDS),
    "identity_feed": struct_type(**_FEED_FIELDS, **model.IDENTITY_FIELDS),
    "dim_type": model.DIM_TYPE_SCHEMA,
    "dim_picture": model.DIM_PICTURE_SCHEMA,
    "dim_identity": model.DIM_IDENTITY_SCHEMA,
    "fact_creature": model.FACT_SCHEMA,
    "erasure_requests": struct_type(request_id=LONG, id=LONG, requested_at=TIMESTAMP),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a recorded table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
