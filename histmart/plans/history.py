"""Queries over SCD Type 2 history tables. ``versions`` has one row per (identifier, valid_from)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.functions import creatures
from histmart.functions.privacy import MASKED_NAME
from histmart.functions.states import state_hash, state_struct
from histmart.functions.times import time_literal
from histmart.model import ATTRIBUTE_FIELDS, VERSION_KEY
from histmart.operators.components import connected_components
from histmart.operators.intervals import covering_pairs, join_overlapping_intervals
from histmart.operators.skew import latest_per_key, with_group_aggregates
from histmart.operators.timeline import (
    count_before,
    first_after,
    last_before,
    scan_timelines,
    scan_versions,
)
from histmart.sources.scratch import keep, scratch_scope, stage


def find_integrity_violations(versions: DataFrame) -> DataFrame:
    """Find identifiers that lack exactly one current version or have invalid bounds, gaps or overlaps."""
    bounds = versions.select(*VERSION_KEY, "valid_to", "is_current")
    with_next = scan_versions(bounds, next_from=first_after(F.col("valid_from")))
    counts = with_next.groupBy("identifier").agg(
        F.count("*").alias("version_count"),
        F.count_if("is_current").alias("current_count"),
        F.expr("count_if(valid_to is null or valid_to <= valid_from)").alias(
            "bad_bounds"
        ),
        F.expr("count_if(valid_to < next_from)").alias("gap_count"),
        F.expr("count_if(valid_to > next_from)").alias("overlap_count"),
    )
    return counts.filter(
        "current_count != 1 or bad_bounds + gap_count + overlap_count > 0"
    )


def find_column_changes(versions: DataFrame) -> DataFrame:
    """Return one row per attribute version and tracked column that differs from the previous version."""
    state_columns = ["valid_from", *ATTRIBUTE_FIELDS]
    with_prev = scan_versions(
        versions.select("identifier", *state_columns),
        before=last_before(state_struct(state_columns)),
    )
    stack_args = ", ".join(
        f"""'{name}', case when {name} <=> before.{name} then null when before.{name} is null then 'filled'
                          when {name} is null then 'cleared' else 'changed' end"""
        for name in ATTRIBUTE_FIELDS
    )
    changes = with_prev.filter("before is not null").selectExpr(
        *VERSION_KEY,
        "before.valid_from as previous_from",
        f"stack({len(ATTRIBUTE_FIELDS)}, {stack_args}) as (column_name, change_kind)",
    )
    return changes.filter("change_kind is not null").select(
        *VERSION_KEY, "column_name", "previous_from", "change_kind"
    )


def _moves_by_name(moves_col: str) -> Column:
    """Map each name in an array of moves to a struct holding its minimum level."""
    named_sql = f"filter({moves_col}, move -> move.name is not null)"
    sort_key_sql = "struct(move.name as name, move.learned_at is null as unknown, move.learned_at as level)"
    sorted_sql = f"sort_array(transform({named_sql}, move -> {sort_key_sql}))"
    deduped_sql = "filter(ranked, (move, i) -> move.name is distinct from get(ranked, i - 1).name)"
    map_sql = f"map_from_entries(transform({deduped_sql}, move -> struct(move.name, struct(move.level as level))))"
    return F.expr(
        f"coalesce(transform(array({sorted_sql}), ranked -> {map_sql})[0], map())"
    )


def find_move_changes(versions: DataFrame) -> DataFrame:
    """Find moves that were added, removed or changed level since the previous version."""
    with_prev = scan_versions(
        versions.select(*VERSION_KEY, "moves"),
        before=last_before(state_struct(["moves"])),
    )
    zipped = F.map_zip_with(
        _moves_by_name("before.moves"),
        _moves_by_name("moves"),
        lambda name, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    pairs = with_prev.filter("before != struct(moves)").select(
        *VERSION_KEY, F.explode(zipped).alias("move_name", "pair")
    )
    return pairs.filter("pair.old is distinct from pair.new").selectExpr(
        *VERSION_KEY,
        "move_name",
        """case when pair.old is null then 'added' when pair.new is null then 'removed'
                else 'relevelled' end as change_kind""",
        "pair.old.level as old_level",
        "pair.new.level as new_level",
    )


def find_reverts(versions: DataFrame) -> DataFrame:
    """Find attribute versions that differ from the previous version but match an earlier one."""
    states = stage(
        versions.select(*VERSION_KEY, state_hash(ATTRIBUTE_FIELDS).alias("state"))
    )
    occurrences = scan_timelines(
        scan_versions(states, place=count_before()),
        ["identifier", "state"],
        ["valid_from"],
        earlier=last_before(F.struct("valid_from", "place")),
        times_before=count_before(),
    )
    return occurrences.filter("place - earlier.place > 1").selectExpr(
        *VERSION_KEY,
        "earlier.valid_from as earlier_from",
        "place - earlier.place - 1 as versions_between",
        "times_before",
    )


def find_filter_dropouts(versions: DataFrame) -> DataFrame:
    """Find creatures that previously passed the game filter but whose latest version does not."""
    matched_games = F.array_sort(
        F.array_intersect(creatures.games(), creatures.target_games_array())
    )
    with_games = versions.select(
        *VERSION_KEY, F.array_join(matched_games, ",").alias("lost_games")
    )
    with_next = scan_versions(with_games, dropped_at=first_after(F.col("valid_from")))
    last_passing = latest_per_key(
        with_next.filter("lost_games != ''"), ["identifier"], "valid_from"
    )
    return last_passing.filter("dropped_at is not null").selectExpr(
        "identifier", "valid_from as last_passing_from", "dropped_at", "lost_games"
    )


def as_of(versions: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the version valid at each timestamp (``as_of``) per identifier, using the latest if several overlap."""
    covered_times = F.filter(
        F.array(*map(time_literal, timestamps)),
        lambda ts: (F.col("valid_from") <= ts) & (ts < F.col("valid_to")),
    )
    return latest_per_key(
        versions.withColumn("as_of", F.explode(covered_times)),
        ["as_of", "identifier"],
        "valid_from",
    )


def point_in_time(
    attributes: DataFrame, identities: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each creature as of the given timestamps, with its personal data where available."""
    join_keys = ["as_of", "identifier"]
    measures = as_of(attributes, timestamps).select(
        *join_keys, "valid_from", "height", "weight", "base_experience"
    )
    return measures.join(
        as_of(identities, timestamps).select(*join_keys, "id", "name"),
        join_keys,
        "left",
    )


def _identity_intervals(identities: DataFrame) -> DataFrame:
    return identities.selectExpr(
        "identifier", "valid_from as identity_from", "valid_to as identity_to", "name"
    )


def build_combined_timeline(attributes: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the interval intersection of each overlapping pair of attribute and identity versions."""
    measures = attributes.selectExpr(
        "identifier",
        "valid_from as attribute_from",
        "valid_to as attribute_to",
        "height",
        "weight",
    )
    overlaps = join_overlapping_intervals(
        measures,
        _identity_intervals(identities),
        "identifier",
        ("attribute_from", "attribute_to"),
        ("identity_from", "identity_to"),
    )
    return overlaps.selectExpr(
        "identifier",
        "attribute_from",
        "identity_from",
        "greatest(attribute_from, identity_from) as valid_from",
        "least(attribute_to, identity_to) as valid_to",
        "name",
        "height",
        "weight",
    )


def find_closed_interval_matches(
    attributes: DataFrame, identities: DataFrame
) -> DataFrame:
    """Match each attribute version's valid_from to identity versions, treating the end bound as inclusive.

    A version that starts on the boundary between two identity versions matches both, which is why
    the fact load uses half-open intervals.
    """
    intervals = _identity_intervals(identities).withColumn(
        "just_after", F.expr("identity_to + interval '0.000001' second")
    )
    starts = attributes.select(*VERSION_KEY)
    matches = covering_pairs(
        starts, intervals, "identifier", "valid_from", "identity_from", "just_after"
    )
    return with_group_aggregates(
        matches, VERSION_KEY, match_count=F.count("*")
    ).selectExpr(
        *VERSION_KEY,
        "identity_from",
        "name",
        "valid_from = identity_to as on_end",
        "match_count",
    )


def find_alias_groups(identities: DataFrame) -> DataFrame:
    """Group identifiers into connected components by shared name, keyed by the minimum identifier."""
    normalised_name = f"nullif(nullif(lower(trim(name)), ''), '{MASKED_NAME.lower()}')"
    # The staged names must not persist after this call.
    with scratch_scope(identities.sparkSession):
        names = stage(
            identities.selectExpr(
                "identifier as node", f"{normalised_name} as name"
            ).distinct()
        )
        # Linking all nodes that share a name to one of them gives the same components as linking all pairs.
        edges = with_group_aggregates(
            names.filter("name is not null"), ["name"], neighbour=F.min("node")
        )
        labelled = (
            names.select("node")
            .distinct()
            .join(connected_components(edges), "node", "left")
        )
        labelled = stage(
            labelled.selectExpr(
                "node as identifier", "coalesce(component, node) as component"
            )
        )
        groups = with_group_aggregates(
            labelled,
            ["component"],
            group_key=F.min("identifier"),
            group_size=F.count("*"),
        )
        return keep(groups.drop("component"))
