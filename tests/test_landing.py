"""Test the jobs that read the landing folder without keeping history. Malformed lines are synthetic."""

import json
import os
from datetime import UTC
from pathlib import Path

from histmart.jobs.archive import Archive
from histmart.queries.landing import (
    FIRST_START_TIME,
    landing_new_files_only,
    landing_stream_read,
)
from histmart.sources.dataset import read_table
from histmart.sources.files import FileSystem
from histmart.streaming.evolution import EvolvingSchemaLoader
from histmart.streaming.intake import LandingLoader
from histmart.streaming.replay import LandingReplay, run_replays
from tests.building import make_creature_json, day, make_df, land
from tests.comparing import assert_same_rows


def test_each_file_is_read_once_and_malformed_text_is_kept(landing, tmp_path):
    for lines in (
        [make_creature_json(1, "mossling"), "", '{"id": 2'],
        [],
        [make_creature_json(3, "wisp")],
    ):
        land(landing, day(1), *lines)
        loader = LandingLoader(landing, f"{tmp_path}/intake")
        loader.all_files().run()
    assert_same_rows(
        loader.lines.read().select("id", "malformed_text"),
        [(1, None), (None, '{"id": 2'), (3, None)],
    )


def test_snapshots_are_published_atomically(spark, landing, monkeypatch):
    move, row_counts = FileSystem.move, []

    def move_and_count_rows(fs: FileSystem, source: str, target: str) -> None:
        move(fs, source, target)
        row_counts.append(landing.read().count())

    monkeypatch.setattr(FileSystem, "move", move_and_count_rows)
    documents_df = spark.range(0, 6, 1, 3).selectExpr(
        f"'{day(1)}' as stamp", "to_json(struct(id)) as body"
    )
    landing.land(documents_df)
    landing.land(documents_df)
    assert sorted(set(row_counts)) == [0, 6, 12]
    assert_same_rows(landing.read().groupBy("stamp_time").count(), [(day(1), 12)])


def test_reading_real_files_matches_replay(spark, landing, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    for line in read_table(spark, data_dir, "landing_lines").collect():
        path = Path(landing.path, line.file_path)
        mtime = line.modified_at.replace(tzinfo=UTC).timestamp()
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(f"{line.body}\n")
        os.utime(path, (mtime, mtime))
    full_loader = LandingLoader(landing, f"{tmp_path}/whole")
    recent_loader = LandingLoader(landing, f"{tmp_path}/recent")
    full_loader.all_files().run()
    recent_loader.new_files(FIRST_START_TIME).run()

    columns = "file_path", "stamp_time", "is_document", "id", "name", "weight"
    assert_same_rows(
        full_loader.lines.read().select(*columns),
        landing_stream_read(spark, data_dir).select(*columns),
    )
    replayed_df = landing_new_files_only(spark, data_dir).select(
        "file_path", "line_count"
    )
    assert_same_rows(
        recent_loader.lines.read().groupBy("file_path").count(), replayed_df
    )
    assert 0 < recent_loader.lines.read().count() < full_loader.lines.read().count()


def test_replay_restores_files_with_special_names(spark, tmp_path):
    paths = [
        f"current_timestamp={day(1)}/{name}.json"
        for name in ("_hidden", ".hidden", "a b+%3A", "c:d[1]*=")
    ]
    lines = [
        (batch_no, path, day(2.0001), "{}")
        for batch_no, path in zip((-1, -1, 5, 5), paths)
    ]
    schema = "batch_no int, file_path string, modified_at timestamp_ntz, body string"
    replay = LandingReplay(make_df(spark, lines, schema))
    loader = LandingLoader(replay.landing, str(tmp_path))
    run_replays(loader.new_files(day(2.0001)), replay)
    assert_same_rows(
        loader.lines.read().select("file_path", "stamp_time"),
        [(path, day(1)) for path in paths],
    )


def test_listing_replayed_files_triggers_no_spark_job(spark):
    lines = [
        (1, f"current_timestamp={day(1)}/{number}_a.json", day(number / 7), "{}")
        for number in range(40)
    ]
    lines += [
        (1, "untimed.json", None, "{}"),
        (1, "packed.json.gz", day(1), "{}"),
        (1, None, day(1), "{}"),
    ]
    schema = "batch_no int, file_path string, modified_at timestamp_ntz, body string"
    replay = LandingReplay(make_df(spark, lines * 2, schema))
    sc = spark.sparkContext
    replay.deliver(1)

    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        landed_df = replay.landing.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        landed_df.select("file_path", "modified_at", "body"),
        [line[1:] for line in lines[:-2]] * 2,
    )
    assert sc.statusTracker().getJobIdsForGroup("listing") == []


def test_backlog_cutoff_is_fixed_at_first_start(landing, tmp_path):
    def land_on_day(day_no: int) -> None:
        mtime = day(day_no).replace(tzinfo=UTC).timestamp()
        os.utime(
            land(landing, day(0), make_creature_json(day_no, "mossling")),
            (mtime, mtime),
        )

    land_on_day(9)
    land_on_day(10)
    LandingLoader(landing, f"{tmp_path}/intake").new_files(day(10)).run()
    land_on_day(11)
    restarted_loader = LandingLoader(landing, f"{tmp_path}/intake")
    restarted_loader.new_files(day(50)).run()
    assert_same_rows(restarted_loader.lines.read().select("id"), [(10,), (11,)])


def test_schema_evolves_across_restarts_without_data_loss(landing, tmp_path):
    batches = [
        ["no document yet"],
        ['{"id": 1, "body": {"legs": 4}}', '{"id": 2}', '{"id": "3"}', '{"torn": 1} x'],
        ['{"id": 4, "body": {"legs": 2}}'],
        [
            '{"id": 5, "ID": true, "commit": [1.5, 2], "a b": {"OBJECT<": "x"}, "unset": null}'
        ],
    ]
    for lines in batches:
        land(landing, day(1), *lines)
        loader = EvolvingSchemaLoader(landing, f"{tmp_path}/intake")
        loader.job().run()

    added_fields = [(key, 4, 2, 1) for key in ("ID", "commit", "a b")]
    assert_same_rows(
        loader.field_report(),
        [("id", 2, 1, 5), ("body", 2, 1, 2), ("unset", 4, 2, 0), *added_fields],
    )
    assert_same_rows(
        loader.table()
        .read()
        .select("id", "body.legs", "ID_2", "commit_2", "a_b.*", "rescued_data"),
        [
            (1, 4, None, None, None, None),
            (2, None, None, None, None, None),
            (None, None, None, None, None, '{"id":"3"}'),
            (4, 2, None, None, None, None),
            (5, None, True, [1.5, 2.0], "x", None),
        ],
    )


def test_archiving_again_adds_no_duplicates(spark, landing, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive")
    land(
        landing,
        day(1),
        make_creature_json(1, "mossling"),
        make_creature_json(1, "mossling"),
        "torn",
    )
    archive.add(landing.read())
    land(landing, day(1), make_creature_json(1, "mossling"))
    land(landing, day(2), make_creature_json(None, "keyless"))
    archive.add(landing.read())
    assert_same_rows(
        archive.daily_totals(),
        [(day(1).date(), 1, 3, 1, 100, 0), (day(2).date(), 1, 1, 0, 100, 0)],
    )
    assert_same_rows(
        archive.unusable_lines.read().select("reason", "body"), [("not_json", "torn")]
    )
    partitions = {
        Path(file).parent.name for file in archive.documents.read().inputFiles()
    }
    assert partitions == {"snapshot_date=2024-01-02", "snapshot_date=2024-01-03"}
