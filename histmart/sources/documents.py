"""Parse JSON strings as documents with a declared schema.

A *document* is a string containing one well-formed JSON object. For duplicate keys, the last value is used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from histmart.functions import json_values
from histmart.model import DOCUMENT_FIELDS, JSON_KEYS, struct_type
from histmart.sources.schemas import column_name, to_parquet_compatible

# The declared type of each JSON key of a creature document.
DECLARED_FIELDS = {
    JSON_KEYS[column]: data_type for column, data_type in DOCUMENT_FIELDS.items()
}
DECLARED_SCHEMA = struct_type(**DECLARED_FIELDS)


def _allow_duplicate_keys(df: DataFrame) -> None:
    """Allow duplicate JSON keys for the whole session, since Spark has no parser option for this."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_document(df: DataFrame) -> DataFrame:
    """Add a ``document`` column with ``body`` parsed as a variant, or null if it is not a valid document."""
    _allow_duplicate_keys(df)
    # The generator blocks predicate pushdown, so the JSON is parsed once however often it is referenced.
    return df.withColumn(
        "document", F.explode(F.array(json_values.parse_json_object(F.col("body"))))
    )


def parse_fields(
    df: DataFrame,
    declared: Mapping[str, DataType],
    columns: Sequence[str] | None = None,
    rename: bool = False,
) -> DataFrame:
    """Parse the ``declared`` keys of ``body``, optionally aliased as ``columns``, and add ``is_document``.

    A value of the wrong JSON type, at any depth, becomes null without affecting other values. Nearly all
    rows have no mismatches, so they are parsed in one typed pass and flagged ``all_fit``. Only the rest
    fall back to per-value validation. With ``rename``, nested field names are sanitised.
    """
    _allow_duplicate_keys(df)
    body = F.col("body")
    json_schema = struct_type(
        **{
            key: to_parquet_compatible(dtype, rename=False)
            for key, dtype in declared.items()
        }
    )
    output_schema = struct_type(
        **dict(
            zip(
                columns or declared,
                (to_parquet_compatible(dtype, rename) for dtype in declared.values()),
            )
        )
    )
    strict_parse = F.when(
        ~json_values.may_have_string_mismatch(body, json_schema),
        json_values.parse_json_strict(body, json_schema),
    )
    fallback_parse = F.when(
        F.col("_fitting").isNull(),
        json_values.unpack_variant(json_values.parse_json_object(body), json_schema),
    )
    parsed = F.struct(
        F.coalesce(
            "_fitting", json_values.strict_cast("_doubtful", output_schema)
        ).alias("_fields"),
        F.col("_fitting").isNotNull().alias("all_fit"),
    )
    return (
        df.withColumn("_fitting", strict_parse.cast(output_schema))
        .withColumn("_doubtful", fallback_parse)
        .select(*df.columns, F.inline(F.array(parsed)))
        .selectExpr(
            *df.columns, "_fields.*", "_fields is not null as is_document", "all_fit"
        )
    )


def with_rescued_data(parsed: DataFrame, declared: Mapping[str, DataType]) -> DataFrame:
    """Add ``rescued_data`` to the output of :func:`parse_fields`.

    It holds a JSON object of the top-level values that do not match the schema, or null if there are none.
    """
    validated_keys = F.when(
        F.col("all_fit"), json_values.complex_literal(list(declared), "array<string>")
    ).otherwise(F.array())
    body = F.col("body")
    are_keys_distinct = F.array_size(F.array_distinct("_keys")) == F.array_size("_keys")
    pruned_body = F.when(
        are_keys_distinct, json_values.without_fitting_members(body, declared)
    ).otherwise(body)
    rescued = json_values.find_schema_mismatches(
        json_values.extract_members(pruned_body, F.col("_suspects")), declared
    )
    return (
        parsed.withColumn(
            "_keys", F.when(F.col("is_document"), F.json_object_keys(body))
        )
        .withColumn("_suspects", F.array_except("_keys", validated_keys))
        .withColumn(
            "rescued_data",
            F.when(F.array_size("_suspects") > 0, json_values.members_to_json(rescued)),
        )
        .drop("_keys", "_suspects", "all_fit")
    )


def with_nested_rescue(
    parsed: DataFrame, declared: Mapping[str, DataType]
) -> DataFrame:
    """Like :func:`with_rescued_data`, but rescue values at any depth, keyed by JSON Pointer."""
    rescued = json_values.members_to_json(
        json_values.find_nested_mismatches(F.col("body"), struct_type(**declared))
    )
    return parsed.withColumn(
        "rescued_data", F.when(F.col("is_document"), rescued)
    ).drop("all_fit")


def parse_creature_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Parse only the given declared creature columns from ``body`` and add ``is_document``."""
    declared = {JSON_KEYS[column]: DOCUMENT_FIELDS[column] for column in columns}
    return parse_fields(df, declared, columns).drop("all_fit")


def column_types(schema: StructType) -> dict[str, DataType]:
    """Return the column name and type for each key in a creature ``schema``. Undeclared keys get a prefix."""
    declared_columns = {key: column for column, key in JSON_KEYS.items()}
    types = {}
    for field in schema:
        types[
            declared_columns.get(field.name)
            or column_name(f"added_{field.name}", types)
        ] = to_parquet_compatible(field.dataType)
    return types


def parse_creatures(
    df: DataFrame, schema: StructType = DECLARED_SCHEMA, rescue_nested: bool = False
) -> DataFrame:
    """Parse ``body`` into the :func:`column_types` of ``schema``, and add ``is_document`` and ``rescued_data``."""
    declared = {field.name: field.dataType for field in schema}
    parsed = parse_fields(df, declared, list(column_types(schema)), rename=True)
    return (with_nested_rescue if rescue_nested else with_rescued_data)(
        parsed, declared
    )


def serialise_document() -> Column:
    """Serialise the declared columns to a JSON document, omitting nulls."""
    return F.to_json(
        F.struct(*(F.col(column).alias(key) for column, key in JSON_KEYS.items()))
    )
