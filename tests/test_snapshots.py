"""Tests for comparing typed snapshot rows."""

from datetime import date, datetime

import pytest

from histmart.plans import sightings, snapshots
from histmart.runtime import create_local_df
from histmart.sources.dataset import SCHEMAS
from histmart.sources.scratch import save
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark, tmp_path):
    """Return synthetic snapshots in which a later arrival changes creature 1's move and creature 2's change is temporary."""
    records = [(1, "01-05", "jab"), (1, "02-05", "jab"), (1, "02-05", "hum")]
    records += [(2, "01-05", "jab"), (2, "02-05", "jab"), (2, "02-01", "hum")]
    schema = SCHEMAS["creature_snapshots"]
    values = (
        {
            "arrival_id": arrival_id,
            "id": creature_id,
            "stamp": f"2024-{day} 00:00:00",
            "moves": [{"name": move}],
        }
        for arrival_id, (creature_id, day, move) in enumerate(records)
    )
    return save(
        create_local_df(spark, [map(row.get, schema.names) for row in values], schema),
        f"{tmp_path}/snapshots",
    )


def assert_moves_not_shuffled(df, capsys):
    df.explain("formatted")
    plan_nodes = [
        node.strip().partition("\n") for node in capsys.readouterr().out.split("\n\n")
    ]
    sort_and_exchange_details = [
        details
        for title, _, details in plan_nodes
        if title.endswith((") Sort", ") Exchange"))
    ]
    assert sort_and_exchange_details and not any(
        "moves#" in details for details in sort_and_exchange_details
    )


def test_monthly_diff_does_not_sort_or_shuffle_wide_columns(rows, monkeypatch, capsys):
    monkeypatch.setattr(snapshots, "stage", lambda df: df)
    changes_df = snapshots.compute_monthly_diff(rows)
    assert_same_rows(changes_df, [(date(2024, 2, 1), 1, "attributes")])
    assert_moves_not_shuffled(changes_df, capsys)


def test_merge_preview_does_not_sort_or_shuffle_wide_columns(rows, capsys):
    latest_df = (
        sightings.get_valid_sightings(rows)
        .filter("month(valid_from) = 1")
        .selectExpr("*", "true as is_current")
    )
    actions_df = snapshots.preview_merge(rows, latest_df).select(
        "merge_action", "valid_from"
    )
    assert_same_rows(
        actions_df, [("close", datetime(2024, 1, 5)), ("insert", datetime(2024, 2, 5))]
    )
    assert_moves_not_shuffled(actions_df, capsys)
