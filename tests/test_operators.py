"""Test the generic operators against brute-force results, with and without hot keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from histmart.operators import timeline
from histmart.operators.chains import traverse_chains
from histmart.operators.components import connected_components
from histmart.operators.intervals import (
    covering_pairs,
    join_latest_covering_interval,
    join_overlapping_intervals,
)
from histmart.operators.slices import SLICE_COLUMN, HotKeySlicer
from histmart.operators.surrogate_keys import assign_surrogate_keys
from histmart.runtime import ROWS_PER_TASK
from tests.building import OPEN_END, day, make_df
from tests.comparing import assert_same_rows
from tests.conftest import setting

INTERVAL_SCHEMA = "key string, start timestamp_ntz, stop timestamp_ntz"


def test_scans_cover_all_preceding_and_following_rows_per_key(spark, any_task_size):
    rng, rows, expected = random.Random(1), [], []
    for key, count, fill_rate in (
        ("dense", 90, 0.8),
        ("sparse", 120, 0.03),
        ("void", 30, 0),
        ("small", 4, 0.5),
    ):
        values = [
            rng.randrange(-50, 50) if rng.random() < fill_rate else None
            for _ in range(count)
        ]
        for index, (position, value) in enumerate(
            zip(sorted(rng.sample(range(-500, 500), count)), values)
        ):
            before, after = (
                [v for v in frame if v is not None]
                for frame in (values[:index], values[index + 1 :])
            )
            rows.append((key, position, value))
            nearest = next(reversed(before), None), next(iter(after), None)
            expected.append(
                (*rows[-1], *nearest, max(before, default=None), sum(before), index)
            )
    value = F.col("value")
    result_df = timeline.scan_timelines(
        make_df(
            spark,
            rng.sample(rows, len(rows)),
            "key string, position bigint, value bigint",
        ),
        ["key"],
        ["position"],
        previous=timeline.last_before(value),
        following=timeline.first_after(value),
        greatest=timeline.max_before(value),
        total=timeline.sum_before(value),
        place=timeline.count_before(),
    )
    assert_same_rows(result_df, expected)


def test_hot_keys_are_split_into_balanced_contiguous_slices(spark):
    key_expr = "case when id % 3 = 0 then -1 when id < 9000 then -2 else id end as key"
    df = spark.range(60_000).selectExpr(key_expr, "id * id as position")
    with setting(spark, ROWS_PER_TASK, 1000):
        sliced_df = HotKeySlicer(df, ["key"], "position").assign(df)
    assert sliced_df.filter(f"(key < 0) != ({SLICE_COLUMN} is not null)").isEmpty()
    agg_exprs = F.min("position"), F.max("position"), F.count("*")
    slices = sorted(
        sliced_df.filter("key < 0")
        .groupBy("key", SLICE_COLUMN)
        .agg(*agg_exprs)
        .collect()
    )
    assert max(size for *_, size in slices) < 2500
    assert all(
        prev[3] < curr[2]
        for prev, curr in zip(slices, slices[1:])
        if prev.key == curr.key
    )


def random_intervals(rng: random.Random) -> list[tuple]:
    """Generate intervals with gaps, overlaps, open ends, null ends and zero or negative lengths."""
    intervals = []
    for key, count in (("busy", 45), ("quiet", 5), (f"alone{rng.random()}", 2)):
        for start in rng.sample(range(100), count):
            lengths = [rng.randrange(-1, 4)] * 12 + [rng.randrange(40), rng.random()]
            intervals.append(
                (
                    key,
                    day(start),
                    rng.choice([*(day(start + n) for n in lengths), None, OPEN_END]),
                )
            )
    return intervals


def test_point_in_time_joins_match_covering_intervals(spark, any_task_size):
    intervals = [
        *random_intervals(random.Random(2)),
        ("old", day(-30_000), day(50)),
        ("old", day(-25_000), day(-24_000)),
    ]
    points = [
        (key, day(n)) for key in ("busy", "quiet", "unknown") for n in range(-2, 110)
    ]
    points += [("old", day(n)) for n in (-30_001, -24_500, -24_000, -20_000, 49, 50)]
    matches = {
        (key, ts): [
            iv[1:] for iv in intervals if iv[0] == key and iv[2] and iv[1] <= ts < iv[2]
        ]
        for key, ts in points
    }
    args = (
        make_df(spark, points, "key string, at timestamp_ntz"),
        make_df(spark, intervals, INTERVAL_SCHEMA),
        "key",
        "at",
    )
    assert_same_rows(
        covering_pairs(*args, "start", "stop"),
        [(*point, *interval) for point in points for interval in matches[point]],
    )
    assert_same_rows(
        join_latest_covering_interval(*args, "start", "stop"),
        [(*point, *max(matches[point], default=(None, None))) for point in points],
    )


def test_interval_join_matches_overlapping_intervals(spark, any_task_size):
    rng = random.Random(3)
    left = random_intervals(rng)
    right = random_intervals(rng)
    joined_df = join_overlapping_intervals(
        make_df(spark, left, INTERVAL_SCHEMA),
        make_df(spark, right, INTERVAL_SCHEMA).toDF("key", "since", "until"),
        "key",
        ("start", "stop"),
        ("since", "until"),
    )
    candidates = [(a, b) for a in left for b in right if a[0] == b[0] and a[2] and b[2]]
    assert_same_rows(
        joined_df,
        [(*a, *b[1:]) for a, b in candidates if max(a[1], b[1]) < min(a[2], b[2])],
    )


def test_traversal_stops_at_nulls_missing_nodes_and_cycles(spark, any_task_size):
    def make_chain(length: int, last_successor: int | None) -> dict:
        return {node: node + 1 for node in range(length - 1)} | {
            length - 1: last_successor
        }

    chains = {
        "complete": (make_chain(33, None), 33),
        "ring": (make_chain(16, 0), 16),
        "lasso": (make_chain(21, 13), 21),
        "broken": (make_chain(14, 99) | {50: 51, 51: 3}, 14),
        "self": ({0: 0}, 1),
        "headless": ({node: node + 1 for node in range(1, 20)}, 0),
    }
    edges = [
        (name, src, dst, src == 0)
        for name, (nodes, _) in chains.items()
        for src, dst in nodes.items()
    ]
    visited_df = traverse_chains(
        make_df(
            spark, edges, "chain string, node int, successor int, is_first boolean"
        ),
        ["chain"],
    )
    assert_same_rows(
        visited_df,
        [
            (name, n, n + 1)
            for name, (_, length) in chains.items()
            for n in range(length)
        ],
    )


@pytest.mark.parametrize("with_edges", [True, False])
def test_connected_components_handles_long_chains_and_star_graphs(spark, with_edges):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
    ]
    edges_df = make_df(
        spark, edges * with_edges + [(3000, 3000)], "node int, neighbour int"
    )
    labels = connected_components(edges_df).collect()
    sizes = Counter((node // 1000, component) for node, component in labels)
    assert sorted(sizes.values()) == ([2, 100, 300] if with_edges else [])
    assert all(component // 1000 == group for group, component in sizes)


def test_new_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 5) as name", "if(id = 3, 7L, null) as key"
    )
    keys, rerun_keys = (
        dict(assign_surrogate_keys(df.repartition(n), "key", ["name"], 90).collect())
        for n in (3, 7)
    )
    assert keys == rerun_keys
    assert keys.pop(3) == 7
    assert len(set(keys.values())) == len(keys) and min(keys.values()) > 90
