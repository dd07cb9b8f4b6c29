"""Test data builders and helpers. All creatures, names and addresses are synthetic."""

import hashlib
import json
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from histmart.plans.star_checks import dangling_facts
from histmart.runtime import create_local_df
from histmart.sources.landing import Landing
from histmart.sources.tables import Table
from histmart.warehouse import Warehouse

OPEN_END = datetime(9999, 12, 31)


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def identifier(creature_id: int, salt: str = "") -> str:
    return hashlib.sha256(f"{salt}{creature_id}".encode()).hexdigest()


def make_df(spark: SparkSession, rows: list, schema_ddl: str) -> DataFrame:
    return create_local_df(spark, rows, DataType.fromDDL(schema_ddl))


def make_creature_json(
    creature_id: int | None, name: object, games: tuple = ("red",), **overrides: object
) -> str:
    """Build a JSON document that qualifies for the fact table unless ``overrides`` invalidate it."""
    document = {
        "id": creature_id,
        "name": name,
        "height": 10,
        "weight": 100,
        "game_indices": [
            {"game_index": 1, "version": {"name": game}} for game in games
        ],
        "types": [{"slot": 1, "type": {"name": "moss"}}],
        "sprites": {"front_default": "https://pictures.example/plain.png"},
    }
    return json.dumps(document | overrides)


def land(landing: Landing, stamp: object, *lines: str, suffix: str = ".json") -> Path:
    """Write a file to the landing directory, simulating an external producer."""
    partition_dir = Path(landing.path, f"current_timestamp={stamp}".replace(":", "%3A"))
    partition_dir.mkdir(parents=True, exist_ok=True)
    path = partition_dir / f"{uuid.uuid4().hex}{suffix}"
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def read_parquet_as_text(base_dir: str) -> str:
    """Return the contents of all Parquet files under ``base_dir`` as text, including hidden files."""
    return "".join(
        str(pq.ParquetFile(path).read().to_pydict())
        for path in Path(base_dir).rglob("*.parquet")
    )


def fail_once_per_write(monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate a crash on the first attempt of each distinct table write."""
    original_publish = Table._publish
    failed_writes = set()

    def publish_or_fail(table: Table, draft: str, area: str, suffix: str = "") -> None:
        write_key = table.path, table.last_write()
        if "/stage-" not in table.path and write_key not in failed_writes:
            failed_writes.add(write_key)
            raise OSError("power cut")
        original_publish(table, draft, area, suffix)

    monkeypatch.setattr(Table, "_publish", publish_or_fail)


def run_with_restarts(job: Callable[[], object], warehouse: Warehouse) -> int:
    """Retry ``job`` until it succeeds, checking referential integrity after each failure. Return the failure count."""
    for failure_count in range(30):
        try:
            job()
            return failure_count
        except OSError:
            assert dangling_facts(*warehouse.star.read()).isEmpty()
    raise AssertionError("the job never ended")
