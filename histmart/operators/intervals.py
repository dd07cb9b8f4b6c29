"""Range joins between points in time and the intervals (``spans``) of the same key that cover them.

A join on the key with a range condition compares every point of a key with all of its intervals, which
is quadratic for a key with a long history. Instead, one ordered sweep matches each point to the most
recently started interval. An earlier interval can also cover the point only where intervals overlap.
The part of an interval that extends past the next one's start is split into aligned (dyadic) blocks,
and points within that part are matched to the blocks by an equi-join. Only matching pairs are generated.

All intervals are half-open, including ``start`` and excluding ``end``, and one with a null end covers
nothing. Points must be unique on (key, ``at``) and intervals on (key, ``start``), all non-null. The two
sides must share no column other than the key.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.times import epoch_micros
from histmart.operators.skew import latest_per_key, lookup_join
from histmart.operators.timeline import Timeline, first_after, last_before, max_before
from histmart.runtime import run_concurrently
from histmart.sources.scratch import stage

# Block ``number`` at ``level`` covers the microsecond range [number << level, (number + 1) << level).
# A top-level block covers more than ten thousand years.
_EXPLODE_LEVELS_SQL = "explode(sequence(0, 59)) as level"


def join_latest_covering_interval(
    points: DataFrame, spans: DataFrame, key: str, at: str, start: str, end: str
) -> DataFrame:
    """Join each point to the covering interval with the latest start, or to nulls if none covers it."""
    matched, overlap_blocks = _sweep_intervals(
        points, spans, key, at, start, end, find_all=False
    )
    overlap_points = matched.filter("is_overhung")
    if not overlap_points.isEmpty():
        latest_blocks = latest_per_key(
            overlap_blocks, [key, "level", "number"], f"span.{start}"
        )
        resolved = latest_per_key(
            _join_points_to_blocks(overlap_points, latest_blocks, key, at),
            [key, f"point.{at}"],
            f"span.{start}",
        )
        matched = (
            matched.filter("not is_overhung")
            .drop("is_overhung")
            .unionByName(stage(resolved))
        )
    return matched.select(key, "point.*", "span.*")


def covering_pairs(
    points: DataFrame, spans: DataFrame, key: str, at: str, start: str, end: str
) -> DataFrame:
    """Return every (point, interval) pair in which the interval covers the point."""
    matched, overlap_blocks = _sweep_intervals(
        points, spans, key, at, start, end, find_all=True
    )
    nearest_matches = matched.filter("span is not null").drop("is_overhung")
    earlier_matches = _join_points_to_blocks(
        matched.filter("is_overhung"), overlap_blocks, key, at
    )
    return nearest_matches.unionByName(earlier_matches).select(key, "point.*", "span.*")


def join_overlapping_intervals(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
) -> DataFrame:
    """Return every pair of overlapping intervals. Two intervals overlap if one covers the start of the other."""
    (left_start, left_end), (right_start, right_end) = left_bounds, right_bounds
    left = left.filter(f"{left_start} < {left_end}")
    right = right.filter(f"{right_start} < {right_end}")
    left_starts_in_right, right_starts_in_left = run_concurrently(
        left.sparkSession,
        partial(covering_pairs, left, right, key, left_start, *right_bounds),
        partial(covering_pairs, right, left, key, right_start, *left_bounds),
    )
    return left_starts_in_right.unionByName(
        right_starts_in_left.filter(f"{left_start} < {right_start}")
    )


def _sweep_intervals(
    points: DataFrame,
    spans: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    find_all: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the points, each with its nearest interval if that covers it, and all overlap blocks.

    ``is_overhung`` flags points covered by an earlier interval. With ``find_all`` every such point is
    flagged; otherwise only those that the nearest interval does not cover.
    """

    def to_events(df: DataFrame, time_col: str, event_type: str) -> DataFrame:
        payload_sql = f"struct({', '.join(name for name in df.columns if name != key)}) as {event_type}"
        return df.selectExpr(
            key,
            f"{time_col} as instant",
            f"{event_type == 'point'} as is_point",
            payload_sql,
        )

    span_events = to_events(spans.filter(f"{start} < {end}"), start, "span")
    events = stage(
        to_events(points, at, "point").unionByName(
            span_events, allowMissingColumns=True
        )
    )
    timeline = Timeline(events, [key], ["instant", "is_point"])
    events = timeline.scan(
        events,
        nearest=last_before(F.col("span")),
        greatest_end=max_before(F.col(f"span.{end}")),
        next_start=first_after(F.col(f"span.{start}")),
    )
    if find_all:
        events = timeline.scan(
            events, earlier_end=last_before(F.expr("if(is_point, null, greatest_end)"))
        )
    else:
        events = events.selectExpr(
            "*", f"if(nearest.{end} > instant, null, greatest_end) as earlier_end"
        )
    sweep_result = stage(
        events.filter(f"is_point or span.{end} > next_start").selectExpr(
            key,
            "is_point",
            "point",
            f"if(is_point, if(nearest.{end} > instant, nearest, null), span) as span",
            "(earlier_end > instant) is true as is_overhung",
            "if(is_point, null, next_start) as next_start",
        )
    )
    bounds_micros = {
        "first_tick": epoch_micros("next_start"),
        "end_tick": epoch_micros(f"span.{end}"),
    }
    blocks = _split_into_dyadic_blocks(
        sweep_result.filter("not is_point").withColumns(bounds_micros)
    ).select(key, "span", "level", "number")
    return (
        sweep_result.filter("is_point").select(key, "point", "span", "is_overhung"),
        blocks,
    )


def _split_into_dyadic_blocks(ranges: DataFrame) -> DataFrame:
    """Return a row for each block that is contained in [first_tick, end_tick) but whose parent is not.

    At each level, only the first contained block (if its number is odd) or the last (if even) can qualify.
    """
    candidates_sql = "posexplode(array(shiftright(end_tick, level) - 1, shiftright(first_tick - 1, level) + 1))"
    is_contained = "shiftleft(number, level) >= first_tick and shiftleft(number + 1, level) <= end_tick"
    blocks = ranges.selectExpr("*", _EXPLODE_LEVELS_SQL).selectExpr(
        "*", f"{candidates_sql} as (parity, number)"
    )
    return blocks.filter(f"number & 1 = parity and {is_contained}")


def _join_points_to_blocks(
    points: DataFrame, blocks: DataFrame, key: str, at: str
) -> DataFrame:
    probes = points.select(
        key, "point", epoch_micros(f"point.{at}").alias("tick")
    ).selectExpr("*", _EXPLODE_LEVELS_SQL)
    probes = probes.selectExpr("*", "shiftright(tick, level) as number")
    return lookup_join(probes, blocks, [key, "level", "number"], "inner").select(
        key, "point", "span"
    )
