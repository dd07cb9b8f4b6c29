"""Landing zone queries: streaming reads, schema evolution and archiving."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.functions import creatures
from histmart.functions.times import time_literal
from histmart.jobs.archive import Archive
from histmart.jobs.landing import rescue_fields, rescue_nested_values
from histmart.model import STRING, struct_type, struct_array_type
from histmart.queries.common import replay_landing
from histmart.sources.dataset import read_table
from histmart.sources.documents import DECLARED_FIELDS
from histmart.sources.landing import prepare_landed_lines
from histmart.sources.scratch import new_temp_path
from histmart.streaming.evolution import EvolvingSchemaLoader
from histmart.streaming.intake import LandingLoader
from histmart.streaming.replay import run_replays

FIRST_START_TIME = datetime(2024, 7, 11)

# Schema drift from the source: two nested fields are missing, and two newer fields have the wrong type.
_DRIFTED_FIELDS = {
    "sprites": struct_type(front_default=STRING),
    "abilities": struct_array_type(name=STRING),
    "calls": struct_type(latest=STRING, seconds=STRING),
    "tags": struct_array_type(name=STRING),
}
DRIFTED_SCHEMA = struct_type(**DECLARED_FIELDS | _DRIFTED_FIELDS)


def landing_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into typed rows, each with its snapshot timestamp."""
    replay = replay_landing(spark, data_dir)
    loader = LandingLoader(replay.landing, new_temp_path(spark, "intake"))
    run_replays(loader.all_files(), replay)
    return loader.lines.read().select(
        "file_path",
        "stamp_time",
        "is_document",
        "id",
        "name",
        "height",
        "weight",
        "is_default",
        "sort_order",
        creatures.type_name(1).alias("type1"),
        creatures.picture().alias("picture"),
    )


def landing_new_files_only(
    spark: SparkSession, data_dir: str, started_at: datetime = FIRST_START_TIME
) -> DataFrame:
    """Summarise the files read by a stream that first starts at ``started_at`` and skips existing files."""
    replay = replay_landing(spark, data_dir)
    loader = LandingLoader(replay.landing, new_temp_path(spark, "intake"))
    run_replays(loader.new_files(started_at), replay)
    by_file = loader.lines.read().groupBy("file_path", "stamp_time")
    return by_file.agg(
        F.count("*").alias("line_count"),
        F.count_if("is_document").alias("document_count"),
        (F.col("stamp_time") < time_literal(started_at)).alias("is_old_snapshot"),
    )


def landing_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files with schema evolution, and report when each field first appeared."""
    replay = replay_landing(spark, data_dir)
    loader = EvolvingSchemaLoader(replay.landing, new_temp_path(spark, "intake"))
    run_replays(loader.job(), replay)
    recorded_batch_no = F.element_at(
        F.lit(replay.batch_numbers()).cast("array<int>"), F.col("first_batch")
    )
    return loader.field_report().withColumn("first_batch", recorded_batch_no)


def landing_rescued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undeclared or type-mismatched values, which are saved as rescued data alongside the typed documents."""
    lines = prepare_landed_lines(read_table(spark, data_dir, "landing_lines"))
    return rescue_fields(lines, new_temp_path(spark, "documents"))


def landing_nested_rescue(
    spark: SparkSession, data_dir: str, schema: StructType = DRIFTED_SCHEMA
) -> DataFrame:
    """Rescue values in arrays and structs that do not match ``schema``, saving them alongside the typed documents."""
    lines = prepare_landed_lines(read_table(spark, data_dir, "landing_lines"))
    return rescue_nested_values(lines, schema, new_temp_path(spark, "documents"))


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into a columnar archive, and return totals by snapshot date."""
    archive = Archive(spark, new_temp_path(spark, "archive"))
    archive.add(prepare_landed_lines(read_table(spark, data_dir, "landing_lines")))
    return archive.daily_totals()
