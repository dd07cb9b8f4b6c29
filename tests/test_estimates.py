"""Test estimates against exact counts, and models against simple baselines on held-out rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from histmart.functions.creatures import STAT_NAMES
from histmart.jobs.learning import (
    ExperienceModel,
    TypeModel,
    cluster_by_stats,
    assign_train_test_split,
)
from histmart.plans import profiling
from histmart.plans.sightings import get_latest_sightings
from histmart.queries import learning
from histmart.sources.dataset import read_table
from tests.building import make_df
from tests.comparing import assert_same_rows

STATS_SCHEMA = "stats array<struct<name: string, base_stat: bigint>>"


@pytest.fixture(scope="module")
def snapshots(spark):
    """Skewed synthetic data: one id has a third of the rows, others are near 1%, and batch 4 has only nulls."""
    rng, rows = random.Random(1), [(4, *[None] * 6)]
    for _ in range(60_000):
        creature_id = rng.choices(
            [7, 8, 9, None, rng.randrange(50_000)], [330, 11, 4, 20, 635]
        )[0]
        picture = rng.choice([None, (None,), ("",), (f"{creature_id}.png",)])
        types = rng.choice([None, [], [(("moss",),)], [(("ember",),), None]])
        size = rng.choice([None, 0, *range(1, 30)]), rng.randrange(5000)
        rows.append(
            (
                rng.randrange(1, 4),
                creature_id,
                f"name{rng.randrange(300)}",
                picture,
                types,
                *size,
            )
        )
    schema = """batch_no int, id bigint, name string, sprites struct<front_default: string>,
                 types array<struct<type: struct<name: string>>>, height bigint, weight bigint"""
    return make_df(spark, rows, schema), rows


def test_distinct_counts_are_within_five_percent(snapshots):
    df, rows = snapshots
    flat = [
        (batch_no, creature_id, name, sprites and sprites[0])
        for batch_no, creature_id, name, sprites, *_ in rows
    ]
    estimates = profiling.estimate_batch_cardinality(df).collect()
    assert sorted(row.batch_no for row in estimates) == [1, 2, 3, 4]
    for batch_no, row_count, *estimated in estimates:
        batch = [row for row in flat if row[0] == batch_no]
        cumulative = [row for row in flat if row[0] <= batch_no]
        cases = [(batch, 1), (batch, 2), (batch, 3), (cumulative, 1), (cumulative, 3)]
        assert row_count == len(batch)
        assert estimated == pytest.approx(
            [len({row[n] for row in subset} - {None}) for subset, n in cases], rel=0.05
        )


def test_approximate_quantiles_are_within_rank_tolerance(snapshots):
    df, rows = snapshots
    bmi_by_type = defaultdict(list)
    for *_, types, height, weight in rows:
        if height:
            bmi_by_type[types[0][0][0] if types else None].append(
                (weight / 10) / ((height / 10) * (height / 10))
            )
    summaries = profiling.estimate_bmi_quantiles(df).collect()
    assert {row.type1 for row in summaries} == bmi_by_type.keys()
    for type1, count, min_bmi, max_bmi, *quantiles in summaries:
        values = sorted(bmi_by_type[type1])
        assert (count, min_bmi, max_bmi) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            assert (
                estimate
                in values[
                    int((probability - 0.005) * count) : int(
                        (probability + 0.005) * count
                    )
                ]
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(snapshots):
    df, rows = snapshots
    hot_keys = profiling.find_hot_keys(df).collect()
    id_counts = Counter(str(row[1]) for row in rows if row[1] is not None)
    picture_counts = Counter(
        row[3][0] for row in rows if row[3] and row[3][0] is not None
    )
    for kind, counts in (("id", id_counts), ("picture", picture_counts)):
        total, found = counts.total(), {
            row.key_value: row for row in hot_keys if row.key_kind == kind
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= found.keys()
        for key, row in found.items():
            assert row.total_rows == total and counts[key] >= 0.005 * total
            assert abs(row.estimated_rows - counts[key]) <= 0.005 * total


@pytest.fixture(scope="module")
def latest(spark, data_root):
    latest_df = get_latest_sightings(
        read_table(spark, f"{data_root}/sf0.1", "creature_snapshots")
    )
    return {row.id: row for row in latest_df.select("id", "stats", "moves").collect()}


def test_experience_model_is_comparable_to_stat_total_baseline(
    spark, data_root, latest
):
    pdf = learning.learned_experience_fill(spark, f"{data_root}/sf0.1").toPandas()
    assert set(pdf.id) == latest.keys() and np.isfinite(pdf.predicted).all()
    pdf["total"] = [
        sum(stat.base_stat or 0 for stat in latest[i].stats or [] if stat)
        for i in pdf.id
    ]
    train = pdf[pdf.subset == "train"]
    test = pdf[pdf.subset == "test"]
    baseline = np.polyval(np.polyfit(train.total, train.base_experience, 1), test.total)
    assert (test.predicted - test.base_experience).abs().mean() <= 1.25 * (
        baseline - test.base_experience
    ).abs().mean()


def test_type_model_is_comparable_to_move_voting_baseline(spark, data_root, latest):
    rows = learning.learned_type_suggestion(spark, f"{data_root}/sf0.1").collect()
    moves = {
        i: {move.name for move in row.moves or [] if move and move.name}
        for i, row in latest.items()
    }
    type_counts = defaultdict(Counter)
    for row in rows:
        for move in moves[row.id] if row.subset == "train" else ():
            type_counts[move][row.type1] += 1

    def vote(creature_id: int) -> str | None:
        scores = Counter()
        for move in moves[creature_id]:
            scores.update(
                {
                    type1: count / type_counts[move].total()
                    for type1, count in type_counts[move].items()
                }
            )
        return max(sorted(scores), key=scores.get, default=None)

    test = [row for row in rows if row.subset == "test"]
    assert {row.predicted for row in rows} <= {
        row.type1 for row in rows if row.subset == "train"
    }
    assert sum(row.predicted == row.type1 for row in test) >= 0.8 * sum(
        vote(row.id) == row.type1 for row in test
    )


def test_stat_clusters_converge_and_are_tighter_than_stat_total_buckets(
    spark, data_root, latest
):
    rows = sorted(learning.learned_stat_groups(spark, f"{data_root}/sf0.1").collect())
    stats = {
        i: {stat.name: stat.base_stat for stat in reversed(row.stats or []) if stat}
        for i, row in latest.items()
    }
    clustered = [row for row in rows if None not in map(stats[row.id].get, STAT_NAMES)]
    assert len(rows) == len(latest) and clustered == [
        row for row in rows if row.group_no is not None
    ]

    points = np.array(
        [[stats[row.id][name] for name in STAT_NAMES] for row in clustered]
    )
    labels = np.array([row.group_no for row in clustered])
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == n].mean(0), axis=1)
            for n in range(6)
        ],
        axis=1,
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [row.distance for row in clustered] == pytest.approx(assigned_distances)
    assert (distances.argmin(1) == labels).mean() >= 0.98
    buckets = np.array_split(points[points.sum(1).argsort(stable=True)], 6)
    assert (assigned_distances**2).sum() <= 0.75 * sum(
        ((bucket - bucket.mean(0)) ** 2).sum() for bucket in buckets
    )


def test_saved_models_score_new_rows_without_test_label_leakage(spark, tmp_path):
    schema = f"id bigint, base_experience bigint, type1 string, {STATS_SCHEMA}, moves array<struct<name: string>>"
    # Every held-out row has labels that contradict the training data.
    labeled = [
        (n, 3 * n, "moss", [("pace", n)], [("hum",)]) for n in range(40) if n % 5
    ]
    labeled += [
        (n, 3 * n + 50, "ash", [("pace", n)], [("hum",)]) for n in range(0, 40, 5)
    ]
    labeled += [
        (
            41,
            123,
            "ember",
            [("pace", 41), None],
            [("flare",), ("flare",), None, (None,)],
        )
    ]
    unlabeled = [
        (50, None, None, [("pace", 100)], [("flare",)]),
        (51, None, None, None, None),
    ]
    size_exprs = "0 as height", "int(null) as weight"
    labeled, unlabeled = (
        make_df(spark, rows, schema).selectExpr("*", *size_exprs)
        for rows in (labeled, unlabeled)
    )

    ExperienceModel(spark, f"{tmp_path}/experience").train(
        assign_train_test_split(labeled, "base_experience")
    )
    experience_model = ExperienceModel(spark, f"{tmp_path}/experience")
    assert experience_model.test_report() == pytest.approx(
        {"test_rows": 8, "mean_absolute_error": 50}
    )
    predictions = dict(
        experience_model.score(unlabeled).select("id", "predicted").collect()
    )
    assert predictions == pytest.approx({50: 300, 51: 0}, abs=0.01)

    TypeModel(spark, f"{tmp_path}/type").train(
        assign_train_test_split(labeled, "type1")
    )
    type_model = TypeModel(spark, f"{tmp_path}/type")
    assert type_model.test_report() == {"test_rows": 8, "accuracy": 0}
    assert_same_rows(
        type_model.score(unlabeled).select("id", "predicted"),
        [(50, "ember"), (51, "moss")],
    )


def test_each_point_is_a_centroid_when_fewer_points_than_clusters(spark, tmp_path):
    rows = [(n, [(name, 10 * (n % 2)) for name in STAT_NAMES]) for n in range(3)] + [
        (3, [("pace", 1)]),
        (4, None),
    ]
    clustered_df = cluster_by_stats(
        make_df(spark, rows, f"id bigint, {STATS_SCHEMA}"), f"{tmp_path}/means"
    )
    assert_same_rows(
        clustered_df.drop("group_no"),
        [(0, 0.0), (1, 0.0), (2, 0.0), (3, None), (4, None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/means").select("creature_count", "mean_pace"),
        [(2, 0), (1, 10)],
    )
