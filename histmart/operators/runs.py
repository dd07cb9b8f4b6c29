"""Collapse each identifier's time-ordered observations into runs of equal values (gaps and islands).

An *observation* has ``identifier``, ``valid_from`` (when it was observed), ``precedence`` (the highest
wins among observations with the same identifier and timestamp) and any value columns. Values are
compared with exact, null-safe equality.

The value columns are wide, so they are shuffled only once. Each slice of a hot identifier is collapsed
independently. Runs that cross a slice boundary are then merged using a summary of the first and last
run of each slice.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histmart.functions.states import state_hash, state_struct
from histmart.model import VERSION_KEY
from histmart.operators.skew import HotKeys, latest_per_key, lookup_join
from histmart.operators.slices import SLICE_COLUMN, HotKeySlicer
from histmart.sources.scratch import stage

_RUN_EXTENT_COLUMNS = ("next_from", "last_seen", "run_length")


def collapse_runs(
    observations: DataFrame,
    tracked: Collection[str],
    latest_versions: DataFrame | None = None,
) -> DataFrame:
    """Return the first row of each run of equal ``tracked`` values, plus the rejected observations.

    A run has ``next_from`` (the start of the next run, if any), ``last_seen`` (the timestamp of its last
    row) and ``run_length``. Other rows have a ``rejection``: 'conflict' if superseded by a different
    observation with the same timestamp, or 'late'.

    ``latest_versions`` holds stored versions (valid_from, is_current, values). Processing resumes from each
    identifier's latest version and ignores the others. Observations at or before its timestamp are late. If
    it is current, it starts a run, which is returned, marked ``is_stored``, only if another run follows.
    """
    columns = observations.drop("precedence").columns
    slicer = HotKeySlicer(observations, ["identifier"], "valid_from")
    hot_timestamps = slicer.hot and HotKeys.find(
        slicer.hot.only(observations), VERSION_KEY
    )
    if hot_timestamps:
        observations, conflicts = _resolve_hot_timestamps(
            observations, hot_timestamps, tracked
        )

    df = slicer.assign(observations).selectExpr(
        "*", "false as is_stored", "true as is_current"
    )
    if latest_versions is not None:
        df = df.unionByName(
            _build_barrier_rows(latest_versions, slicer), allowMissingColumns=True
        )
    runs = _collapse_within_slices(df, tracked).select(
        *columns, "rejection", "is_stored", "edge_state", *_RUN_EXTENT_COLUMNS
    )
    if hot_timestamps:
        runs = runs.unionByName(conflicts, allowMissingColumns=True)

    # Most stored versions are unchanged, so filter them out before staging.
    is_affected = "not is_stored or next_from is not null"
    runs = stage(runs.filter(f"{is_affected} or edge_state is not null"))
    if slicer.hot:
        runs = _merge_across_slices(runs).filter(is_affected)
    return runs.drop("edge_state")


def _resolve_hot_timestamps(
    observations: DataFrame, hot_timestamps: HotKeys, tracked: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate hot timestamps by precedence, as slicing cannot split them. Return (observations, conflicts)."""
    hot_rows = hot_timestamps.only(observations)
    state = state_struct(tracked)
    deduplicated = stage(
        latest_per_key(hot_rows, VERSION_KEY, "precedence").drop("precedence")
    )
    joined = lookup_join(
        hot_rows, deduplicated.select(*VERSION_KEY, state.alias("winner")), VERSION_KEY
    )
    conflicts = joined.filter(state != F.col("winner")).drop("winner", "precedence")
    return (
        hot_timestamps.without(observations).unionByName(
            deduplicated, allowMissingColumns=True
        ),
        conflicts.selectExpr("*", "'conflict' as rejection", "false as is_stored"),
    )


def _build_barrier_rows(latest_versions: DataFrame, slicer: HotKeySlicer) -> DataFrame:
    """Return the stored versions, plus a closed copy in each earlier slice to mark all its rows as late."""
    stored = slicer.assign(latest_versions).selectExpr("*", "true as is_stored")
    if not slicer.hot:
        return stored
    copies = stored.withColumnRenamed(SLICE_COLUMN, "own_slice").withColumn(
        SLICE_COLUMN, F.expr("explode_outer(sequence(0, own_slice))")
    )
    return copies.withColumn(
        "is_current", F.expr(f"is_current and {SLICE_COLUMN} <=> own_slice")
    ).drop("own_slice")


def _collapse_within_slices(df: DataFrame, tracked: Collection[str]) -> DataFrame:
    """Collapse runs within each slice. For hot keys, a slice's first and last run get an ``edge_state``."""
    # A stored version sorts after observations with the same timestamp, so all late rows precede it.
    window = Window.partitionBy("identifier", SLICE_COLUMN).orderBy(
        "valid_from", "is_stored", F.desc("precedence")
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    df = df.withColumn("seen_before", F.lag("valid_from").over(window))
    df = df.selectExpr(
        "*", "is_stored or valid_from is distinct from seen_before as is_winner"
    )

    # Compare each row with the previous is_winner row: the one that superseded it, if any, or else its
    # predecessor. Including is_current makes a closed stored version differ from every observation.
    state = state_struct([*tracked, "is_current"])
    df = df.withColumn("last_winner", F.when(F.col("is_winner"), state)).withColumns(
        {
            "last_winner": F.expr("lag(last_winner) ignore nulls").over(window),
            "is_late": F.expr("lead(nullif(is_stored, false)) ignore nulls").over(
                window
            ),
            "place": F.count_if("is_winner").over(preceding_window),
            "slice_length": F.count_if("is_winner").over(full_window),
            "slice_end": F.max("valid_from").over(full_window),
        }
    )
    role_sql = """case when is_stored then if(is_current and is_late is null, 'run', null)
                   when not is_winner then if(is_repeat, null, 'conflict')
                   when is_late then 'late'
                   when not is_repeat then 'run' end"""
    df = df.withColumn("is_repeat", state.eqNullSafe(F.col("last_winner")))
    df = df.selectExpr(
        "*", f"{role_sql} as role", "last_winner is null as is_first"
    ).filter("role is not null")

    next_run = F.expr(
        "lead(if(role = 'run', struct(valid_from, seen_before, place), null)) ignore nulls"
    )
    is_boundary_run = F.expr(
        f"role = 'run' and {SLICE_COLUMN} is not null and (is_first or next_run is null)"
    )
    return df.withColumn("next_run", next_run.over(window)).withColumns(
        {
            "rejection": F.expr("nullif(role, 'run')"),
            "edge_state": F.when(
                is_boundary_run,
                F.struct(state_hash(tracked).alias("digest"), "is_first"),
            ),
            "next_from": F.col("next_run.valid_from"),
            "last_seen": F.expr("coalesce(next_run.seen_before, slice_end)"),
            "run_length": F.expr("coalesce(next_run.place, slice_length) - place"),
        }
    )


def _merge_across_slices(runs: DataFrame) -> DataFrame:
    """Link runs across adjacent slices and merge those with equal values."""
    # This window holds at most two narrow rows per slice.
    window = Window.partitionBy("identifier").orderBy("valid_from")
    is_continuation = F.col("edge_state.is_first") & F.col(
        "edge_state.digest"
    ).eqNullSafe(F.lag("edge_state.digest").over(window))
    boundary_runs = runs.filter("edge_state is not null").withColumns(
        {
            "run_from": F.when(~is_continuation, F.col("valid_from")),
            "next_from": F.coalesce("next_from", F.lead("valid_from").over(window)),
        }
    )
    extent = F.struct(
        F.max_by("next_from", "valid_from").alias("next_from"),
        F.max("last_seen").alias("last_seen"),
        F.sum("run_length").alias("run_length"),
    )
    merged_runs = (
        boundary_runs.withColumn("run_from", F.max("run_from").over(window))
        .groupBy("identifier", "run_from")
        .agg(extent.alias("mended"))
        .withColumnRenamed("run_from", "valid_from")
    )
    # Safe to broadcast because the number of slices is bounded.
    joined = lookup_join(runs, F.broadcast(merged_runs), VERSION_KEY).filter(
        "edge_state is null or mended is not null"
    )
    extents = {
        name: F.expr(f"if(mended is null, {name}, mended.{name})")
        for name in _RUN_EXTENT_COLUMNS
    }
    return joined.withColumns(extents).drop("mended")
