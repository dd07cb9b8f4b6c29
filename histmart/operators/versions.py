"""Slowly changing dimensions (SCD): turn observations of an entity into versions with validity intervals.

Observations are defined in :mod:`histmart.operators.runs`. A *version* has ``identifier``,
``valid_from``, ``valid_to``, ``is_current`` and the value columns.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.states import state_hash, state_struct
from histmart.functions.times import OPEN_END
from histmart.model import BOOLEAN, LONG, VERSION_KEY
from histmart.operators.chains import traverse_chains
from histmart.operators.runs import collapse_runs
from histmart.operators.skew import lookup_join
from histmart.operators.timeline import Timeline, first_after, last_before, max_before
from histmart.sources.scratch import stage

_VALIDITY_EXPRS = (
    f"coalesce(next_from, {OPEN_END}) as valid_to",
    "next_from is null as is_current",
)


def merge_scd2(
    latest_versions: DataFrame,
    observations: DataFrame,
    tracked: Collection[str],
    ignore_nulls: bool = False,
) -> DataFrame:
    """Compute the SCD Type 2 changes from applying ``observations`` to a history's ``latest_versions``.

    All observations of an identifier are applied chronologically in one pass. Each result row has
    one of these ``outcome`` values:

    - 'opened': an observation that has no preceding current version, or differs from it in a ``tracked``
      column. It includes its validity interval, and may already be closed by a later observation.
    - 'closed': a stored current version that an observation has expired.
    - 'late': an observation at or before the timestamp of the latest stored version.
    - 'conflict': an observation superseded by a different one with the same timestamp.

    With ``ignore_nulls``, a column differs only if it is non-null in both rows, as with SQL's ``<>``.
    """
    runs = collapse_runs(observations, tracked, latest_versions)
    if ignore_nulls:
        runs = _ignore_null_changes(runs, tracked)
    outcome_sql = "coalesce(rejection, if(is_stored, 'closed', 'opened')) as outcome"
    return runs.selectExpr(
        outcome_sql, *_VALIDITY_EXPRS, *observations.drop("precedence").columns
    )


def build_versions(observations: DataFrame, tracked: Collection[str]) -> DataFrame:
    """Build the full history from ``observations``, with each version's ``last_seen`` and ``run_length``."""
    runs = collapse_runs(observations, tracked).filter("rejection is null")
    return runs.selectExpr(
        *observations.drop("precedence").columns,
        *_VALIDITY_EXPRS,
        "last_seen",
        "run_length",
    )


def merge_scd1(
    versions: DataFrame, observations: DataFrame, tracked: Collection[str]
) -> DataFrame:
    """Overwrite all ``versions`` of each observed identifier with its latest ``tracked`` values (SCD Type 1).

    Returns the changed versions with their validity intervals preserved (``outcome`` 'overwritten'),
    and a current version for each new identifier, starting at its first observation ('opened').
    """
    state = state_struct(tracked)
    incoming = observations.groupBy("identifier").agg(
        F.min("valid_from").alias("first_seen"),
        F.max_by(state, F.struct("valid_from", "precedence")).alias("latest"),
    )
    updates = (
        lookup_join(versions, incoming, ["identifier"], "inner")
        .filter(state != F.col("latest"))
        .selectExpr(
            "'overwritten' as outcome",
            "identifier",
            "valid_from",
            "valid_to",
            "is_current",
            "latest.*",
        )
    )
    inserts = incoming.join(
        versions.select("identifier").distinct(), "identifier", "left_anti"
    ).selectExpr(
        "'opened' as outcome",
        "identifier",
        "first_seen as valid_from",
        f"{OPEN_END} as valid_to",
        "true as is_current",
        "latest.*",
    )
    return updates.unionByName(inserts)


def _ignore_null_changes(runs: DataFrame, tracked: Collection[str]) -> DataFrame:
    """Keep the rejected rows and the runs that open a version when changes to or from null are ignored.

    Equality that ignores nulls is not transitive, so comparing adjacent rows cannot find version boundaries.
    Instead, each run is linked to the run that would close it, and the links are traversed from the first run.
    """
    candidates = _candidate_versions(runs.filter("rejection is null"), tracked)
    links = candidates.selectExpr(
        "identifier",
        "stretch",
        "string(valid_from) as node",
        "string(next_from) as successor",
        "valid_from = stretch as is_first",
    )
    reachable = traverse_chains(links, ["identifier", "stretch"])
    reachable = reachable.selectExpr(
        "identifier", "cast(node as timestamp_ntz) as valid_from"
    )
    versions = candidates.join(reachable, list(VERSION_KEY)).selectExpr(
        *VERSION_KEY, "next_from", "true as is_version"
    )
    relinked = lookup_join(runs.drop("next_from"), versions, VERSION_KEY)
    return relinked.filter(
        "rejection is not null or is_version and (not is_stored or next_from is not null)"
    )


def _candidate_versions(runs: DataFrame, tracked: Collection[str]) -> DataFrame:
    """Return each run's key, the ``next_from`` that would close it, and its chain segment (``stretch``)."""
    column_hashes = {
        name: F.when(F.col(name).isNotNull(), state_hash([name]))
        for name in tracked
        if runs.schema[name].dataType not in (LONG, BOOLEAN)
    }
    df = stage(runs.select(*VERSION_KEY, *tracked).withColumns(column_hashes))
    timeline = Timeline(df, ["identifier"], ["valid_from"])

    # A version ends at the next change, ignoring nulls, to any column in which it has a non-null value.
    df = timeline.scan(
        df, **{f"{name}_before": last_before(F.col(name)) for name in tracked}
    )
    changed_at = {
        name: F.expr(f"if({name} != {name}_before, valid_from, null)")
        for name in tracked
    }
    df = timeline.scan(
        df, **{f"{name}_ends": first_after(changed_at[name]) for name in tracked}
    )
    end_times_sql = ", ".join(
        f"if({name} is null, null, {name}_ends)" for name in tracked
    )
    df = stage(
        df.selectExpr(*VERSION_KEY, f"array_min(array({end_times_sql})) as next_from")
    )

    # A run that no earlier link skips over is guaranteed to be a version. It starts a segment that can be
    # traversed independently, which keeps the chains short even for a long history.
    df = timeline.scan(
        df,
        reach=max_before(F.expr(f"coalesce(next_from, {OPEN_END} + interval 1 day)")),
    )
    segment_start = F.expr("if(reach > valid_from, null, valid_from)")
    df = timeline.scan(df, stretch=last_before(segment_start))
    return stage(
        df.select(
            *VERSION_KEY,
            "next_from",
            F.coalesce(segment_start, "stretch").alias("stretch"),
        )
    )
