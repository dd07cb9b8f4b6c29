"""Tests for incremental merges after a history backfill."""

from histmart.jobs.history import backfill
from histmart.plans import sightings
from histmart.sources.tables import Batch
from histmart.streaming.bronze import merge_history
from tests.building import OPEN_END, make_creature_json, day, make_df
from tests.comparing import assert_same_rows


def make_weight_sightings(spark, *daily_weights: tuple[int, int]):
    rows = [
        ("old.json", day(day_number), make_creature_json(1, "mossling", weight=weight))
        for day_number, weight in daily_weights
    ]
    return sightings.from_lines(
        make_df(spark, rows, "file_path string, stamp_time timestamp_ntz, body string")
    )


def test_first_merge_after_backfill_does_not_read_full_history(
    spark, warehouse, monkeypatch
):
    def fail_on_read(*args, **kwargs):
        raise AssertionError("the whole history was read")

    history = warehouse.attributes
    backfill(history, make_weight_sightings(spark, (1, 10), (3, 30), (4, 30)))
    with monkeypatch.context() as patch:
        patch.setattr(history.versions, "read", fail_on_read)
        merge_history(
            history,
            make_weight_sightings(spark, (2, 20), (5, 30), (6, 60)),
            Batch.once(),
        )

    versions_df = history.versions.read().select("valid_from", "valid_to", "weight")
    assert_same_rows(
        versions_df,
        [(day(1), day(3), 10), (day(3), day(6), 30), (day(6), OPEN_END, 60)],
    )
    assert_same_rows(
        history.quarantine.read().select("reason", "weight"), [("late", 20)]
    )
