"""Infer schemas from all JSON values, not from a sample."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FractionalType, StructType

from histmart.functions import json_values
from histmart.model import DOUBLE, BOOLEAN, LONG, STRING, struct_type
from histmart.operators.skew import lookup_join
from histmart.sources.documents import with_document
from histmart.sources.scratch import stage

# The type of a path by the kinds of its non-null values. Any other mix of kinds is text.
_RESOLVE_TYPE_SQL = """
    case array_join(array_sort(collect_set(kind)), ' ')
        when 'object' then 'struct'
        when 'array' then 'array'
        when 'integer' then 'bigint'
        when 'number' then 'double'
        when 'integer number' then 'double'
        when 'boolean' then 'boolean'
        else 'string'
    end
"""
_JSON_TYPE_BY_PYTHON_TYPE = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
}

# Everything up to the next key of a well-formed text, and that key. No character is read more than twice.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_KEY_PATTERN = (
    rf'\G(?:[^"]++|{_JSON_STRING_PATTERN}(?!\s*+:))*+({_JSON_STRING_PATTERN})'
)

# A schema is gathered in one place. With more paths than this, the keys are data and no schema is meant.
MAX_PATHS = 20_000


def _iter_json_types(value: object, steps: list) -> Iterator[tuple[list, str | None]]:
    """The kind of ``value`` and of all values in it, by their steps: a key, or None into a list."""
    kind = _JSON_TYPE_BY_PYTHON_TYPE.get(type(value))
    yield steps, (
        "number" if kind == "integer" and not -(2**63) <= value < 2**63 else kind
    )
    if kind == "object":
        for key, member in value.items():
            yield from _iter_json_types(member, [*steps, key])
    elif kind == "array":
        # An empty list has elements too, of no kind so far.
        for element in value or [None]:
            yield from _iter_json_types(element, [*steps, None])


def _distinct_json_types(text: str) -> list[tuple[list, str | None]]:
    found = {
        (tuple(steps), kind) for steps, kind in _iter_json_types(json.loads(text), [])
    }
    return [(list(steps), kind) for steps, kind in found]


def _json_types_by_path(documents: DataFrame, group: str) -> DataFrame:
    """Rows (group, steps, kind) for rows with a ``body`` and its non-null ``document``.

    Documents of one shape tell the same about the schema. So the JVM keeps one example of each
    shape, before any shuffle, and only the examples are taken apart in Python.
    """
    # A variant's schema merges the objects of a list whose keys differ only in case. So the shape of a
    # document with such keys, or with escapes that may hide them, includes all its keys as written.
    keys = F.regexp_extract_all("body", F.lit(_NEXT_KEY_PATTERN), 1)

    def may_be_merged(distinct: Column) -> Column:
        folded = F.array_distinct(F.transform(distinct, lambda key: F.lower(key)))
        return (F.size(folded) < F.size(distinct)) | F.concat_ws("", distinct).contains(
            "\\"
        )

    is_plain = ~F.col("body").rlike(r"[\p{Lu}\\]")
    spelling = F.when(
        ~is_plain & F.exists(F.array(F.array_distinct(keys)), may_be_merged), keys
    )
    shapes = documents.groupBy(group, F.schema_of_variant("document"), spelling)
    kinds = F.udf(
        _distinct_json_types,
        "array<struct<steps:array<string>,kind:string>>",
        useArrow=True,
    )
    return shapes.agg(F.any_value("body").alias("example")).select(
        group, F.inline(kinds("example"))
    )


def infer_leaf_types(bodies: DataFrame, group: str) -> DataFrame:
    """The union schema of each group's documents, as one row (field_path, data_type) per leaf.

    A path reads like ``types[].type.name``. Where the kinds under a path are mixed, it is a leaf of
    type string and hides whatever lies below it.
    """
    found = _json_types_by_path(
        with_document(bodies).filter("document is not null"), group
    )
    parts = "transform(steps, step -> coalesce(concat('.', step), '[]'))"
    prefixes = f"transform(steps, (step, i) -> substring(array_join(slice({parts}, 1, i + 1), ''), 2))"
    lineages = found.filter("size(steps) > 0").selectExpr(
        group, "kind", f"{prefixes} as lineage"
    )
    paths = lineages.groupBy(
        group, F.expr("element_at(lineage, -1)").alias("field_path")
    ).agg(
        F.expr(_RESOLVE_TYPE_SQL).alias("data_type"), F.min("lineage").alias("lineage")
    )
    leaves = stage(paths.filter("data_type not in ('struct', 'array')"))
    ancestors = leaves.selectExpr(
        group, "field_path", "explode(slice(lineage, 1, size(lineage) - 1)) as ancestor"
    )
    hiding = leaves.selectExpr(group, "field_path as ancestor")
    hidden = lookup_join(ancestors, hiding, [group, "ancestor"], "left_semi")
    return leaves.join(hidden, [group, "field_path"], "left_anti").drop("lineage")


def infer_new_fields(lines: DataFrame, known: list[str]) -> dict[str, DataType]:
    """The column type for each top-level key of the documents among ``lines`` that is not ``known``.

    A key gets the type of its most frequent kind of value, so a few stray ones do not make it text.
    What is collected is the schema itself: one row for each new key and kind.
    """
    known_keys = json_values.complex_literal(known, "array<string>")
    news = lines.filter(
        F.size(F.array_except(F.json_object_keys("body"), known_keys)) > 0
    )
    members = with_document(news).selectExpr(
        "explode(try_cast(document as map<string, variant>))"
    )
    unseen = members.filter(~F.array_contains(known_keys, F.col("key")))
    shapes = unseen.groupBy("key", F.expr("left(schema_of_variant(value), 3)")).agg(
        F.count_if(~F.is_variant_null("value")).alias("votes"),
        F.schema_of_variant_agg("value").alias("shape"),
    )
    commonest = {
        key: shape
        for _, shape, key in sorted(
            _collect_paths(shapes.select("votes", "shape", "key"))
        )
    }
    return {
        key: _to_column_type(_parse_variant_schema(shape))
        for key, shape in commonest.items()
    }


def evolve_schema(schema: StructType, lines: DataFrame) -> StructType:
    """``schema`` with the keys, at any depth, that the documents among ``lines`` have beyond it.

    New keys come last, typed as by :func:`infer_leaf_types`. A known type never changes, and a value
    that does not fit it adds nothing.
    """
    documents = (
        with_document(lines)
        .filter("document is not null")
        .withColumn("all_lines", F.lit("all"))
    )
    paths = (
        _json_types_by_path(documents, "all_lines")
        .groupBy("steps")
        .agg(F.expr(_RESOLVE_TYPE_SQL))
    )
    inner_types: dict[tuple, dict] = defaultdict(dict)
    for (*parent, step), type_name in _collect_paths(paths.filter("size(steps) > 0")):
        inner_types[tuple(parent)][step] = type_name

    def grown(steps: tuple, known: DataType | None) -> DataType:
        type_name = (
            known.typeName()
            if known is not None
            else inner_types[steps[:-1]][steps[-1]]
        )
        if type_name == "struct":
            fields = {field.name: field.dataType for field in known or ()}
            fields |= dict.fromkeys(sorted(inner_types[steps].keys() - {None, *fields}))
            return struct_type(
                **{key: grown((*steps, key), inner) for key, inner in fields.items()}
            )
        if type_name == "array":
            return ArrayType(grown((*steps, None), known and known.elementType))
        return known or DataType.fromDDL(type_name)

    return grown((), schema)


def _collect_paths(paths: DataFrame) -> list[Row]:
    found = paths.limit(MAX_PATHS + 1).collect()
    if len(found) > MAX_PATHS:
        raise ValueError(
            f"the documents have over {MAX_PATHS} distinct fields; their keys seem to be data"
        )
    return found


def _parse_variant_schema(shape: str) -> DataType:
    """A variant's schema is a SQL type, except that it says OBJECT for STRUCT."""
    return DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda found: found[1] or "STRUCT<", shape)
    )


def _to_column_type(found: DataType) -> DataType:
    """The type that stores values of a shape. Mixed kinds, and values that were always null, are text."""
    if isinstance(found, ArrayType):
        return ArrayType(_to_column_type(found.elementType))
    # Parquet holds no struct without fields, or with fields that differ only in case.
    if isinstance(found, StructType) and 0 < len(found) == len(
        {name.lower() for name in found.names}
    ):
        return struct_type(
            **{field.name: _to_column_type(field.dataType) for field in found}
        )
    if isinstance(found, FractionalType):
        return DOUBLE
    return found if found in (LONG, BOOLEAN) else STRING
