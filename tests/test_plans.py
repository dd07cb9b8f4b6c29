"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from histmart.operators import runs
from histmart.operators.skew import latest_per_key, lookup_join
from histmart.operators.timeline import count_before, scan_versions
from tests.conftest import setting


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture
def sightings(spark):
    """Skewed data in which one identifier has a third of the rows."""
    return spark.range(0, 3000, 1, 6).selectExpr(
        "string(if(id % 3 = 0, 0, id)) as identifier",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id) as valid_from",
        "id as precedence",
        "sha2(string(id div 7), 256) as value",
    )


def test_collapse_runs_shuffles_and_sorts_values_once(
    any_task_size, sightings, plan_of, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(runs, "stage", lambda df: staged_dfs.append(df) or df)
    runs.collapse_runs(sightings, ["value"])
    (plan,) = map(plan_of, staged_dfs)
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_scan_versions_shuffles_once(any_task_size, sightings, plan_of):
    assert (
        plan_of(scan_versions(sightings, place=count_before())).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_latest_per_key_applies_partial_limit_before_shuffle(sightings, plan_of):
    plan = plan_of(latest_per_key(sightings, ["identifier"], "valid_from"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, sightings, plan_of):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 64),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000),
    ):
        joined_df = lookup_join(
            sightings, sightings.groupBy("identifier").count(), ["identifier"]
        )
        assert len(joined_df.collect()) == 3000
        assert "skew=true" in plan_of(joined_df)
