"""Integrity checks for a stored star schema, and reconciliation against its source history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions import creatures
from histmart.model import VERSION_FIELDS, VERSION_KEY
from histmart.operators.skew import lookup_join
from histmart.operators.timeline import first_after, scan_versions

_INTEGRITY_RULES = {
    "no_type": "has_type is null",
    "no_picture": "has_picture is null",
    "no_identity": "member is null",
    "wrong_identity": """member is not null and (member.identifier = identifier
        and member.valid_from <= valid_from and valid_from < member.valid_to) is not true""",
    "extra_current": "is_current and has_later_current",
    "overlap": "valid_to > next_from",
    "bad_bounds": "valid_to is null or valid_to <= valid_from",
}

# The columns that a fact copies from its source version.
_COPIED_COLUMNS = (
    "base_experience",
    "height",
    "is_current",
    "sort_order",
    "valid_to",
    "weight",
)


def _with_dimension_matches(
    facts: DataFrame, types: DataFrame, pictures: DataFrame, identities: DataFrame
) -> DataFrame:
    facts = lookup_join(
        facts, types.selectExpr("type_id", "true as has_type"), ["type_id"]
    )
    facts = lookup_join(
        facts, pictures.selectExpr("picture_id", "true as has_picture"), ["picture_id"]
    )
    identity_lookup = identities.selectExpr(
        "identity_id", "struct(identifier, valid_from, valid_to) as member"
    )
    return lookup_join(facts, identity_lookup, ["identity_id"])


def dangling_facts(
    facts: DataFrame, types: DataFrame, pictures: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return facts with a foreign key that has no matching dimension row."""
    joined_df = _with_dimension_matches(facts, types, pictures, identities)
    return joined_df.filter(
        "has_type is null or has_picture is null or member is null"
    ).select(*facts.columns)


def find_integrity_violations(
    facts: DataFrame, types: DataFrame, pictures: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return one row per fact and violated integrity rule. The result is empty for a valid star schema."""
    facts_with_next = scan_versions(
        facts.select(*VERSION_FIELDS, "type_id", "picture_id", "identity_id"),
        next_from=first_after(F.col("valid_from")),
        has_later_current=first_after(F.expr("if(is_current, true, null)")),
    )
    findings = F.array(
        *(F.when(F.expr(rule), finding) for finding, rule in _INTEGRITY_RULES.items())
    )
    joined_df = _with_dimension_matches(facts_with_next, types, pictures, identities)
    return joined_df.select(
        *VERSION_KEY, F.explode(F.array_compact(findings)).alias("finding")
    )


def reconcile(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the keys whose fact is 'missing', 'stale', 'unwanted' or has 'no_source' in ``versions``."""
    is_eligible = (
        creatures.is_in_target_game()
        & creatures.type_name(1).isNotNull()
        & creatures.picture().isNotNull()
    )
    source_df = versions.select(
        *VERSION_KEY,
        is_eligible.alias("is_wanted"),
        F.struct(*_COPIED_COLUMNS).alias("version"),
    )
    joined_df = source_df.join(
        facts.select(*VERSION_KEY, F.struct(*_COPIED_COLUMNS).alias("fact")),
        list(VERSION_KEY),
        "full",
    )
    diff_sql = ", ".join(
        f"if(version.{name} <=> fact.{name}, null, '{name}')"
        for name in _COPIED_COLUMNS
    )
    finding_sql = """case when version is null then 'no_source'
                      when fact is null then if(is_wanted, 'missing', null)
                      when not is_wanted then 'unwanted'
                      when differing != '' then 'stale' end"""
    classified_df = joined_df.withColumn(
        "differing", F.expr(f"concat_ws(',', {diff_sql})")
    ).withColumn("finding", F.expr(finding_sql))
    return classified_df.filter("finding is not null").selectExpr(
        *VERSION_KEY, "finding", "if(finding = 'stale', differing, null) as differing"
    )
