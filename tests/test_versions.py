"""Test SCD merges against a reference implementation that applies sightings sequentially."""

import random
from itertools import groupby

import pytest

from histmart.operators.versions import build_versions, merge_scd2, merge_scd1
from tests.building import OPEN_END, day, make_df
from tests.comparing import assert_same_rows

TRACKED_COLUMNS = ["size", "tags"]
VALUES_SCHEMA = "size bigint, tags array<string>, note bigint"
SIGHTING_SCHEMA = (
    f"identifier string, valid_from timestamp_ntz, precedence bigint, {VALUES_SCHEMA}"
)
LATEST_VERSION_SCHEMA = (
    f"identifier string, valid_from timestamp_ntz, is_current boolean, {VALUES_SCHEMA}"
)


def random_values(rng: random.Random, default_weight: int) -> tuple:
    size = rng.choice([1] * default_weight + [2, None])
    tags = rng.choice([("a", None)] * default_weight + [(None, "a"), ("A",), (), None])
    return size, tags, rng.randrange(1000)


def random_sightings(rng: random.Random) -> list[tuple]:
    """Generate many short histories, long ones with frequent or rare changes, and one with many timestamp ties."""
    profiles = [(f"short{index}", rng.randrange(6), 8, 3) for index in range(25)]
    profiles += [
        ("restless", 150, 120, 2),
        ("steady", 200, 150, 60),
        ("calm", 90, 500, 12),
        ("crowded", 70, 3, 4),
    ]
    rows = [
        (key, day(rng.randrange(num_days)), random_values(rng, default_weight))
        for key, num_rows, num_days, default_weight in profiles
        for _ in range(num_rows)
    ]
    rng.shuffle(rows)
    return [
        (key, valid_from, precedence, *values)
        for precedence, (key, valid_from, values) in enumerate(rows)
    ]


def group_sightings_by_time(sightings: list[tuple], key: str) -> list[list[tuple]]:
    sorted_rows = sorted(
        (row for row in sightings if row[0] == key), key=lambda row: (row[1], -row[2])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[1])]


def has_tracked_changes(old: tuple, new: tuple, ignore_nulls: bool = False) -> bool:
    return any(
        a != b and not (ignore_nulls and None in (a, b))
        for a, b in zip(old[3:5], new[3:5])
    )


def merge_sequentially(
    latest_versions: list[tuple], sightings: list[tuple], ignore_nulls: bool
) -> list[tuple]:
    outcomes = []
    for key in {row[0] for row in sightings}:
        stored = next((row for row in latest_versions if row[0] == key), None)
        versions = [stored] if stored and stored[2] else []
        for selected, *duplicates in group_sightings_by_time(sightings, key):
            outcomes += [
                ("conflict", key, row[1], None, *row[3:])
                for row in duplicates
                if has_tracked_changes(selected, row)
            ]
            if stored and selected[1] <= stored[1]:
                outcomes.append(("late", key, selected[1], None, *selected[3:]))
            elif not versions or has_tracked_changes(
                versions[-1], selected, ignore_nulls
            ):
                versions.append(selected)
        for row, valid_to in zip(
            versions, [next_version[1] for next_version in versions[1:]] + [OPEN_END]
        ):
            if row is not stored or valid_to != OPEN_END:
                outcomes.append(
                    (
                        "closed" if row is stored else "opened",
                        key,
                        row[1],
                        valid_to,
                        *row[3:],
                    )
                )
    return outcomes


@pytest.mark.parametrize(("seed", "null_blind"), [(1, False), (2, False), (3, True)])
def test_scd2_merge_matches_sequential_reference(
    spark, any_task_size, seed, null_blind
):
    rng = random.Random(seed)
    sightings = random_sightings(rng)
    latest_versions = [
        (f"short{n}", day(rng.randrange(6)), n % 3 > 0, *random_values(rng, 3))
        for n in range(10, 30)
    ]
    latest_versions += [
        ("restless", day(50), seed != 2, *random_values(rng, 2)),
        ("steady", day(40), True, 1, ("a", None), -1),
        ("crowded", day(0), True, 1, (), -1),
    ]
    merged_df = merge_scd2(
        make_df(spark, latest_versions, LATEST_VERSION_SCHEMA),
        make_df(spark, sightings, SIGHTING_SCHEMA),
        TRACKED_COLUMNS,
        null_blind,
    )
    valid_to_expr = "if(outcome in ('opened', 'closed'), valid_to, null)"
    assert_same_rows(
        merged_df.selectExpr(
            "outcome",
            "identifier",
            "valid_from",
            valid_to_expr,
            *TRACKED_COLUMNS,
            "note",
        ),
        merge_sequentially(latest_versions, sightings, null_blind),
    )
    assert merged_df.filter("is_current != (year(valid_to) = 9999)").isEmpty()


def test_build_versions_collapses_consecutive_unchanged_sightings(spark, any_task_size):
    sightings = random_sightings(random.Random(4))
    expected = []
    for key in {row[0] for row in sightings}:
        deduplicated_rows = [
            group[0] for group in group_sightings_by_time(sightings, key)
        ]
        runs = [
            list(run) for _, run in groupby(deduplicated_rows, key=lambda row: row[3:5])
        ]
        for run, valid_to in zip(
            runs, [next_run[0][1] for next_run in runs[1:]] + [OPEN_END]
        ):
            expected.append(
                (
                    key,
                    run[0][1],
                    *run[0][3:],
                    valid_to,
                    valid_to == OPEN_END,
                    run[-1][1],
                    len(run),
                )
            )
    assert_same_rows(
        build_versions(make_df(spark, sightings, SIGHTING_SCHEMA), TRACKED_COLUMNS),
        expected,
    )


def test_scd1_merge_overwrites_closed_versions_and_preserves_validity_intervals(spark):
    versions = [
        ("renamed", day(0), day(1), False, None),
        ("renamed", day(1), day(2), False, "new"),
        ("renamed", day(2), OPEN_END, True, "old"),
        ("absent", day(0), OPEN_END, True, "old"),
    ]
    sightings = [
        ("renamed", day(5), 1, "new"),
        ("unseen", day(7), 2, "second"),
        ("unseen", day(6), 3, "first"),
    ]
    key_schema = "identifier string, valid_from timestamp_ntz"
    changes_df = merge_scd1(
        make_df(
            spark,
            versions,
            f"{key_schema}, valid_to timestamp_ntz, is_current boolean, name string",
        ),
        make_df(spark, sightings, f"{key_schema}, precedence int, name string"),
        ["name"],
    )
    expected = [
        ("overwritten", "renamed", day(0), day(1), False, "new"),
        ("overwritten", "renamed", day(2), OPEN_END, True, "new"),
        ("opened", "unseen", day(6), OPEN_END, True, "second"),
    ]
    assert_same_rows(changes_df, expected)
