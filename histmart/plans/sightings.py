"""Normalise typed snapshot rows and raw landing lines into sightings, the input format for history merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.functions import json_values
from histmart.functions.privacy import hash_identifier
from histmart.functions.times import stamp_time
from histmart.model import IDENTITY_FIELDS, VERSION_KEY
from histmart.operators.skew import latest_per_key, lookup_join
from histmart.runtime import (
    get_max_broadcast_keys,
    estimate_size_bytes,
    small_table_bytes,
)
from histmart.sources.documents import DECLARED_SCHEMA, parse_creatures
from histmart.sources.scratch import stage


def _rejection_reason() -> Column:
    return F.expr(
        "case when id is null then 'no_id' when valid_from is null then 'bad_stamp' end"
    )


def _split_rescued(df: DataFrame, use_json_pointers: bool) -> DataFrame:
    """Split out rescued id, name, species and forms: they are personal data and must not be stored with attributes."""
    rescued = F.col("_rescued")
    pattern = "|".join(IDENTITY_FIELDS)
    keys = F.json_object_keys(rescued)
    pii_keys = F.filter(
        keys,
        lambda key: key.rlike(
            rf"\A/({pattern})(/|\z)" if use_json_pointers else rf"\A({pattern})\z"
        ),
    )

    def select_keys(subset: Column) -> Column:
        return F.when(
            F.array_size(pii_keys) > 0,
            json_values.members_to_json(json_values.extract_members(rescued, subset)),
        )

    non_pii_data = select_keys(F.array_except(keys, pii_keys)).otherwise(rescued)
    rescued_columns = {
        "rescued_data": non_pii_data,
        "rescued_identity": select_keys(pii_keys),
    }
    return (
        df.withColumnRenamed("rescued_data", "_rescued")
        .withColumns(rescued_columns)
        .drop("_rescued")
    )


def from_snapshots(snapshots: DataFrame, salt: str = "") -> DataFrame:
    """Add identifier, valid_from, precedence, source and ``flaw`` (the rejection reason, null for valid rows)."""
    keyed = snapshots.withColumns(
        {
            "identifier": hash_identifier(F.col("id"), salt),
            "valid_from": stamp_time(F.col("stamp")),
            "precedence": F.col("arrival_id"),
            "source": F.expr("concat('arrival ', arrival_id)"),
            "rescued_identity": F.expr("string(null)"),
        }
    )
    return keyed.withColumn("flaw", _rejection_reason())


def from_lines(
    lines: DataFrame,
    salt: str = "",
    schema: StructType = DECLARED_SCHEMA,
    rescue_nested: bool = False,
) -> DataFrame:
    """Parse landing lines into sightings. Lines are unordered, so the body that sorts last takes precedence."""
    keyed = _split_rescued(
        parse_creatures(lines, schema, rescue_nested), rescue_nested
    ).withColumns(
        {
            "identifier": hash_identifier(F.col("id"), salt),
            "valid_from": F.col("stamp_time"),
            "precedence": F.col("body"),
            "source": F.col("file_path"),
        }
    )
    return keyed.withColumn(
        "flaw", F.when(F.col("is_document"), _rejection_reason()).otherwise("not_json")
    )


def prune_unused_precedence(sightings: DataFrame) -> DataFrame:
    """Set precedence to null for most sightings with a unique key, to reduce shuffle size for large batches.

    Duplicate keys are hashed into a fixed-size bitmap, which is broadcast. Hash collisions are
    harmless: a false positive only retains a precedence value that it does not need.
    """
    spark = sightings.sparkSession
    if estimate_size_bytes(sightings) <= small_table_bytes(spark):
        return sightings
    bucket = F.pmod(
        F.xxhash64(*VERSION_KEY), F.lit(64 * max(get_max_broadcast_keys(spark), 1))
    )
    bit_columns = {
        "word": F.shiftright(bucket, 6),
        "bit": F.call_function("shiftleft", F.expr("1L"), (bucket % 64).cast("int")),
    }
    duplicate_keys = (
        sightings.groupBy(*VERSION_KEY)
        .count()
        .filter("count > 1")
        .withColumns(bit_columns)
    )
    bitmap = stage(duplicate_keys.groupBy("word").agg(F.bit_or("bit").alias("bits")))
    joined = lookup_join(
        sightings.withColumns(bit_columns), F.broadcast(bitmap), ["word"]
    )
    return joined.withColumn(
        "precedence", F.expr("if(bit & bits != 0, precedence, null)")
    ).drop(*bit_columns, "bits")


def get_valid_sightings(snapshots: DataFrame) -> DataFrame:
    """Return sightings for the snapshot rows that have an id and a parseable timestamp."""
    return from_snapshots(snapshots).filter("id is not null and valid_from is not null")


def get_latest_sightings(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid sighting for each creature, breaking ties by arrival_id."""
    return latest_per_key(
        get_valid_sightings(snapshots), ["id"], "valid_from", "arrival_id"
    )
