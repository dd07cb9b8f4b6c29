"""Derive dimension members and facts from silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.model import MEASURE_FIELDS, VERSION_KEY
from histmart.operators.intervals import join_latest_covering_interval
from histmart.operators.skew import lookup_join
from histmart.operators.surrogate_keys import assign_surrogate_keys

# Maps the surrogate key of each insert-only dimension to its natural key columns.
NATURAL_KEYS = {"type_id": ("type1", "type2"), "picture_id": ("picture",)}


def build_new_members(
    dimension: DataFrame, key_col: str, versions: DataFrame, max_key: int
) -> DataFrame:
    """Return the members referenced by ``versions`` but missing from ``dimension``, with new surrogate keys."""
    natural_key = NATURAL_KEYS[key_col]
    combined = versions.select(*natural_key).unionByName(
        dimension, allowMissingColumns=True
    )
    return assign_surrogate_keys(
        get_min_surrogate_keys(combined, key_col).filter(f"{key_col} is null"),
        key_col,
        natural_key,
        max_key,
    )


def build_identity_members(
    identities: DataFrame, existing_members: DataFrame, max_key: int
) -> DataFrame:
    """Build members to upsert from identity versions with a non-null name. Existing members keep their keys."""
    change = F.struct("change_id", "valid_to", "is_current", "id", "name").alias(
        "change"
    )
    combined = identities.filter("name is not null").select(*VERSION_KEY, change)
    combined = combined.unionByName(
        existing_members.select(*VERSION_KEY, "identity_id"), allowMissingColumns=True
    )
    members = combined.groupBy(*VERSION_KEY).agg(
        *(F.max(name).alias(name) for name in ("change", "identity_id"))
    )
    members = members.filter("change is not null").select(
        *VERSION_KEY, "identity_id", "change.*"
    )
    return assign_surrogate_keys(members, "identity_id", VERSION_KEY, max_key)


def get_min_surrogate_keys(dimension: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a dimension by natural key, keeping the minimum surrogate key."""
    return dimension.groupBy(*NATURAL_KEYS[key_col]).agg(F.min(key_col).alias(key_col))


def with_identity_key(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Add the identity_id of the member valid at each row's valid_from, or null if there is none."""
    members = identities.selectExpr(
        "identifier",
        "identity_id",
        "valid_from as member_from",
        "valid_to as member_to",
    )
    joined = join_latest_covering_interval(
        df, members, "identifier", "valid_from", "member_from", "member_to"
    )
    return joined.drop("member_from", "member_to")


def resolve_keys(
    versions: DataFrame, types: DataFrame, pictures: DataFrame, identities: DataFrame
) -> DataFrame:
    """Add the three dimension keys to silver ``versions``, and a ``reason`` if any is missing.

    The join on the secondary type is null-safe. A null primary type or picture never matches.
    """
    for dimension, key_col in ((types, "type_id"), (pictures, "picture_id")):
        natural_key = NATURAL_KEYS[key_col]
        valid_members = dimension.filter(f"{natural_key[0]} is not null")
        versions = lookup_join(
            versions, get_min_surrogate_keys(valid_members, key_col), natural_key
        )
    resolved = with_identity_key(versions, identities)
    reason_exprs = (
        f"if({name}_id is null, 'no_{name}', null)"
        for name in ("type", "picture", "identity")
    )
    return resolved.withColumn(
        "reason", F.expr(f"nullif(concat_ws(',', {', '.join(reason_exprs)}), '')")
    )


def to_fact_rows(resolved: DataFrame) -> DataFrame:
    """Cast the measures of resolved versions to the fact table's types. Values that overflow become null."""
    return resolved.withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in MEASURE_FIELDS.items()
        }
    )


def join_dimensions(
    facts: DataFrame, types: DataFrame, pictures: DataFrame, identities: DataFrame
) -> DataFrame:
    """Left join facts to their dimensions by surrogate key. Unmatched keys yield null dimension columns."""
    members = identities.selectExpr(
        "identity_id", "id", "name", "valid_from as identity_from"
    )
    for dimension, key_col in (
        (types, "type_id"),
        (pictures, "picture_id"),
        (members, "identity_id"),
    ):
        facts = lookup_join(facts, dimension, [key_col])
    return facts
