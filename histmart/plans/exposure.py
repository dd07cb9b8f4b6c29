"""Detect identity leaks and measure re-identification risk for creatures in the attribute history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.functions import creatures
from histmart.model import VERSION_KEY
from histmart.operators.skew import lookup_join, with_group_aggregates
from histmart.runtime import repartition_across_cores
from histmart.sources.scratch import keep, scratch_scope, stage

# Free-text fields of an attribute version, mapping the reported name to the column path.
_TEXT_FIELDS = {
    "front_default": "sprites.front_default",
    "back_default": "sprites.back_default",
    "location_area_encounters": "location_area_encounters",
    "rescued_data": "rescued_data",
}

# Up to this many names per identifier are checked directly against each text; above that, a join is used.
NAME_COUNT_THRESHOLD = 64


def find_identity_leaks(attributes: DataFrame, identities: DataFrame) -> DataFrame:
    """Find the text fields of attribute versions that contain their own creature's id or one of its names."""
    stack_args = ", ".join(f"'{name}', {path}" for name, path in _TEXT_FIELDS.items())
    texts = attributes.selectExpr(
        *VERSION_KEY, f"stack({len(_TEXT_FIELDS)}, {stack_args}) as (column_name, text)"
    )
    texts = texts.filter("text is not null")
    names = identities.filter("name != ''").select("identifier", "name").distinct()
    # The staged names must not persist after this call returns.
    with scratch_scope(identities.sparkSession):
        names = stage(
            with_group_aggregates(
                names, ["identifier"], are_few=F.count("*") <= NAME_COUNT_THRESHOLD
            )
        )

        name_lists = (
            names.filter("are_few")
            .groupBy("identifier")
            .agg(F.collect_list("name").alias("names"))
        )
        name_matches = _find_name_matches(
            texts, names.filter("not are_few")
        ).withColumn("is_found", F.lit(True))
        leak_flags = lookup_join(
            lookup_join(texts, name_lists, ["identifier"]),
            name_matches,
            ["identifier", "text"],
        ).selectExpr(
            *VERSION_KEY,
            "column_name",
            "exists(regexp_extract_all(text, '[0-9]+', 0), digits -> sha2(digits, 256) = identifier) as leaks_id",
            "coalesce(is_found, exists(names, name -> contains(text, name)), false) as leaks_name",
        )
        return keep(leak_flags.filter("leaks_id or leaks_name"))


def _find_name_matches(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Find texts that contain a name by joining on name-length substrings, avoiding pairwise comparison."""
    name_lengths = names.groupBy("identifier").agg(
        F.collect_set(F.length("name")).alias("lengths")
    )
    candidates = (
        lookup_join(texts, name_lengths, ["identifier"], "left_semi")
        .select("identifier", "text")
        .distinct()
    )
    candidates = candidates.withColumn("text_key", F.unhex(F.sha2("text", 256)))
    substrings = (
        repartition_across_cores(
            lookup_join(candidates, name_lengths, ["identifier"]),
            "identifier",
            "text_key",
        )
        .withColumn(
            "size", F.explode(F.expr("filter(lengths, size -> size <= length(text))"))
        )
        .withColumn("start", F.explode(F.expr("sequence(1, length(text) - size + 1)")))
        .selectExpr("identifier", "text_key", "substring(text, start, size) as name")
    )
    matches = lookup_join(substrings, names, ["identifier", "name"], "left_semi")
    return candidates.join(matches, ["identifier", "text_key"], "left_semi").drop(
        "text_key"
    )


def _floor_div(column: str, divisor: int) -> Column:
    return F.expr(f"({column} div {divisor}) - int({column} % {divisor} < 0)")


def compute_reidentification_risk(
    latest_versions: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Measure k-anonymity: count the creatures sharing each one's types and size, both exact and bucketed."""
    quasi_identifiers = stage(
        latest_versions.select(
            "identifier",
            creatures.type_name(1).alias("type1"),
            creatures.type_name(2).alias("type2"),
            "height",
            "weight",
            _floor_div("height", 10).alias("height_class"),
            _floor_div("weight", 500).alias("weight_class"),
        )
    )
    risk = quasi_identifiers
    for count_col, group_cols in (
        ("exact_peers", ["type1", "type2", "height", "weight"]),
        ("coarse_peers", ["type1", "height_class", "weight_class"]),
    ):
        risk = lookup_join(
            risk,
            quasi_identifiers.groupBy(*group_cols).agg(F.count("*").alias(count_col)),
            group_cols,
        )
    return risk.selectExpr(
        "identifier",
        "exact_peers",
        "coarse_peers",
        f"coarse_peers < {min_group_size} as is_exposed",
    )
