"""Parquet tables with one atomic, idempotent commit per batch.

A table is a partitioned Parquet folder::

    area=changes/commit=<number>.<batch>/   rows inserted, updated or deleted by one batch
    area=base/commit=<number>/              full snapshot from a compaction or a rewrite

A batch writes only changed rows, and ``changes`` also serves as the change feed for the next
layer. A *restatement* is a change commit holding a full snapshot; earlier commits are no longer served.
Folders are staged and then renamed into place, so readers never see a partial commit. Like Spark's
streaming checkpoints, this requires a file system with atomic rename and one writer at a time.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.model import STRING, struct_type
from histmart.operators.skew import latest_per_key, lookup_join
from histmart.runtime import (
    get_max_broadcast_keys,
    run_concurrently,
    coalesce_if_small,
    create_local_df,
    small_table_bytes,
)
from histmart.sources.files import FileSystem
from histmart.sources.scratch import stage

# Compact once this many commits have accumulated since the base and their size reaches this
# fraction of the base size. The size condition bounds write amplification regardless of table size.
COMMITS_PER_COMPACTION = 32
GROWTH_PER_COMPACTION = 0.25
# Always compact at this many commits. A large table is also compacted when its commits outgrow its base.
MAX_COMMITS = 1024

_AMENDMENT = "amendment-"
_RESTATEMENT = "restatement-"
_MAX_KEY = "_greatest_key"


class Batch(NamedTuple):
    """Identifies one unit of input. A table commits each batch once, so replays are idempotent."""

    origin: str
    number: int

    @classmethod
    def once(cls, label: str = "") -> "Batch":
        """Create a unique batch ID for a non-streaming write."""
        return cls(label + uuid.uuid4().hex, 0)

    @classmethod
    def amendment(cls, name: str = "") -> "Batch":
        """Create a batch ID for a correction, which may delete rows. Deterministic if ``name`` is given."""
        return cls(_AMENDMENT + name, 0) if name else cls.once(_AMENDMENT)

    @property
    def is_amendment(self) -> bool:
        return self.origin.startswith(_AMENDMENT)

    def __str__(self) -> str:
        return f"{self.origin}.{self.number}"


@dataclass(eq=False)
class Table:
    """A Parquet table stored under ``path``.

    Without a ``key``, commits append. With one, each row is upserted by key, or deletes the key
    if its ``change_kind`` is 'delete'. A commit holds one row per key. If ``sequence`` names a
    column, the row with the highest value takes precedence, within and across commits. Each commit
    is partitioned by ``partition_by`` and records the high-water mark of ``surrogate_key``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    sequence: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    surrogate_key: str | None = None
    _written: list[str] = field(default_factory=list, init=False, repr=False)

    def read(
        self, near: DataFrame | None = None, worth_a_shuffle: bool = False
    ) -> DataFrame:
        """Return the current rows. If ``near`` is given, rows matching none of its keys may be pruned.

        Only large tables are pruned, and only if ``near`` is small enough to broadcast or
        ``worth_a_shuffle`` indicates that downstream work is expensive enough to justify a shuffle.
        """
        base, changes = self._live_folders()
        if near is None and self.key and changes and self._is_large(base):
            return self._read_past_base(
                self._read_folders(base), self._read_folders(changes)
            )
        log_df = self._narrowed(base + changes, near, worth_a_shuffle)
        return self.settle(log_df) if changes else log_df.drop("change_kind", "commit")

    def log(self, near: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but include superseded rows and tombstones, to filter by key before :meth:`settle`."""
        base, changes = self._live_folders()
        return self._narrowed(base + changes, near)

    def settle(self, log_df: DataFrame) -> DataFrame:
        """Deduplicate :meth:`log` rows to the latest row per key and drop deleted keys."""
        if self.key:
            log_df = latest_per_key(log_df, self.key, *self.sequence, "commit")
            log_df = log_df.filter("change_kind is distinct from 'delete'")
        return log_df.drop("change_kind", "commit")

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return any(self._live_folders())

    def has(self, batch: Batch) -> bool:
        return any(folder.endswith(f".{batch}") for folder in self._all_folders())

    def last_write(self) -> Batch | None:
        """Return the batch ID of the latest commit, rewrite or compaction."""
        return next(map(_parse_batch, reversed(self._all_folders())), None)

    def amendments(self) -> list[Batch]:
        """Return the amendment batches (see :meth:`amend`), oldest first."""
        return [
            batch
            for batch in map(_parse_batch, self._folders("changes"))
            if batch.is_amendment
        ]

    def greatest_key(self) -> int:
        """Return the maximum ``surrogate_key`` ever written, with a lower bound of 0."""
        folders = self._all_folders()
        if folders and self._files.exists(f"{folders[-1]}/{_MAX_KEY}"):
            return int(self._files.read_text(f"{folders[-1]}/{_MAX_KEY}"))
        return self._greatest_key_in(folders) if folders else 0

    def changes(
        self, batch: Batch | None = None, with_deletions: bool = False
    ) -> DataFrame:
        """Return the change feed for ``batch`` (default: all), with change_id, batch_no and change_kind."""
        folders = [
            folder
            for folder in self._folders("changes")
            if batch in (None, _parse_batch(folder))
        ]
        return self._as_feed(self._read_folders(folders), with_deletions)

    def stream(self, with_deletions: bool = False) -> DataFrame:
        """Return :meth:`changes` as a streaming DataFrame."""
        folder = f"{self.path}/area=changes"
        self._files.make_folder(folder)
        return self._as_feed(
            self.spark.readStream.schema(self._log_schema).parquet(folder),
            with_deletions,
        )

    def commit(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append or upsert ``df``, unless ``batch`` is already committed."""
        deduplicated_df = (
            latest_per_key(df, self.key, *self.sequence) if self.sequence else df
        )
        commit_in_order({self: deduplicated_df}, batch or Batch.once())

    def amend(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Commit corrections and deletions as a batch that downstream layers discover via :meth:`amendments`."""
        self.commit(df, batch or Batch.amendment())

    def rewrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df`` (one row per key) without emitting to the change feed."""
        self._publish(
            self._draft(df.drop("change_kind")), "base", f".{batch}" if batch else ""
        )

    def restate(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and restart the change feed from that snapshot."""
        self._publish(
            self._draft(df.drop("change_kind")),
            "changes",
            f".{Batch.once(_RESTATEMENT)}",
        )

    def compact(self) -> None:
        """Merge the commits into a new base snapshot so that reads avoid a shuffle."""
        self.rewrite(self.read())

    def folders(self) -> list[str]:
        """Return all data folders, including those of uncommitted writes."""
        staging_root = f"{self.path}/_drafts"
        return self._all_folders() + [
            f"{staging_root}/{name}" for name in self._files.names(staging_root)
        ]

    def superseded(self) -> list[str]:
        """Return the folders that :meth:`read` no longer needs. Lagging streams may still need them."""
        live_folders = set().union(*self._live_folders())
        return [folder for folder in self.folders() if folder not in live_folders]

    def purge(self) -> list[str]:
        """Delete the superseded folders written by this instance; return those left by earlier runs."""
        for folder in set(self.superseded()).intersection(self._written):
            self._files.remove(folder)
        return self.superseded()

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    @property
    def _log_schema(self) -> StructType:
        """Data columns followed by partition columns, the order a streaming file source expects."""
        data_fields = [
            column for column in self.schema if column.name not in self.partition_by
        ]
        partition_fields = [self.schema[name] for name in self.partition_by]
        return StructType(
            [
                *data_fields,
                *struct_type(change_kind=STRING, commit=STRING),
                *partition_fields,
            ]
        )

    def _folders(self, area: str) -> list[str]:
        folder = f"{self.path}/area={area}"
        return [f"{folder}/{name}" for name in self._files.names(folder)]

    def _all_folders(self) -> list[str]:
        return sorted(
            self._folders("base") + self._folders("changes"), key=_parse_commit_number
        )

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return the latest base or restatement folder, if any, and the change folders after it."""
        folders = self._all_folders()
        base_prefix = f"{self.path}/area=base"
        base = [
            folder
            for folder in folders
            if folder.startswith(base_prefix) or _is_restatement(folder)
        ][-1:]
        return base, folders[folders.index(*base) + 1 :] if base else folders

    def _is_large(self, folders: list[str]) -> bool:
        return any(
            size > small_table_bytes(self.spark)
            for size in accumulate(map(self._files.size, folders))
        )

    def _read_past_base(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge on read. If there are few changes, deduplicate only their keys to avoid shuffling the base."""
        if changes_df.count() > get_max_broadcast_keys(self.spark):
            return self.settle(base_df.union(changes_df))
        changed_keys = F.broadcast(changes_df.select(*self.key))
        candidates_df = (
            changes_df.union(lookup_join(base_df, changed_keys, self.key, "left_semi"))
            if self.sequence
            else changes_df
        )
        return (
            lookup_join(base_df, changed_keys, self.key, "left_anti")
            .drop("change_kind", "commit")
            .union(self.settle(candidates_df))
        )

    def _greatest_key_in(self, folders: list[str]) -> int:
        reader = self.spark.read.schema(StructType([self.schema[self.surrogate_key]]))
        keys = reader.parquet(*folders, recursiveFileLookup=True).filter(
            f"{self.surrogate_key} > 0"
        )
        return (keys.orderBy(F.desc(self.surrogate_key)).first() or [0])[0]

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if folders:
            reader = self.spark.read.schema(self._log_schema).option(
                "basePath", self.path
            )
            df = coalesce_if_small(reader.parquet(*folders))
        else:
            df = create_local_df(self.spark, [], self._log_schema)
        return df.selectExpr(
            *(f"`{name}`" for name in self.schema.names), "change_kind", "commit"
        )

    def _narrowed(
        self, folders: list[str], near: DataFrame | None, worth_a_shuffle: bool = False
    ) -> DataFrame:
        df = self._read_folders(folders)
        if near is None or not self._is_large(folders):
            return df
        keys = stage(near.distinct())
        if keys.count() <= get_max_broadcast_keys(self.spark):
            return lookup_join(df, F.broadcast(keys), keys.columns, "left_semi")
        return (
            lookup_join(df, keys, keys.columns, "left_semi") if worth_a_shuffle else df
        )

    def _as_feed(self, log_df: DataFrame, with_deletions: bool) -> DataFrame:
        derived_columns = {
            "change_id": F.expr("bigint(substring_index(commit, '.', 1))"),
            "batch_no": F.expr("int(substring_index(commit, '.', -1))"),
        }
        missing_columns = {
            name: value
            for name, value in derived_columns.items()
            if name not in self.schema.names
        }
        start_commit = max(
            map(
                _parse_commit_number, filter(_is_restatement, self._folders("changes"))
            ),
            default=0,
        )
        feed_df = log_df.filter(
            f"commit >= '{start_commit:010d}' and ({with_deletions} or change_kind is distinct from 'delete')"
        )
        return feed_df.withColumns(missing_columns).drop("commit")

    def _draft(self, df: DataFrame) -> str:
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        change_kind_fields = (
            struct_type(change_kind=STRING) if "change_kind" in df.columns else ()
        )
        df.to(StructType([*self.schema, *change_kind_fields])).write.partitionBy(
            *self.partition_by
        ).parquet(staging_path)
        if self.surrogate_key:
            max_key = max(self.greatest_key(), self._greatest_key_in([staging_path]))
            self._files.write_text(f"{staging_path}/{_MAX_KEY}", str(max_key))
        return staging_path

    def _publish(self, staging_path: str, area: str, suffix: str = "") -> None:
        commit_numbers = map(_parse_commit_number, self._all_folders())
        folder = f"{self.path}/area={area}/commit={max(commit_numbers, default=0) + 1:010d}{suffix}"
        self._files.move(staging_path, folder)
        self._written.append(folder)

    def _is_due_for_compaction(self) -> bool:
        base, changes = self._live_folders()
        if len(changes) < COMMITS_PER_COMPACTION and not (
            self.key and len(changes) > 1 and self._is_large(changes)
        ):
            return False
        growth_threshold = (
            GROWTH_PER_COMPACTION if len(changes) >= COMMITS_PER_COMPACTION else 1
        )
        meets_threshold = sum(map(self._files.size, changes)) >= growth_threshold * sum(
            map(self._files.size, base)
        )
        return meets_threshold or len(changes) >= MAX_COMMITS


def _parse_commit_number(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition(".")[0])


def _parse_batch(folder: str) -> Batch:
    """Parse the batch ID from a folder name. A base without one is identified by its commit number."""
    origin, _, number = folder.rpartition("=")[2].partition(".")[2].rpartition(".")
    return (
        Batch(origin, int(number))
        if origin
        else Batch("base", _parse_commit_number(folder))
    )


def _is_restatement(folder: str) -> bool:
    return "/area=changes/" in folder and _parse_batch(folder).origin.startswith(
        _RESTATEMENT
    )


def to_tombstones(keys: DataFrame) -> DataFrame:
    """Return tombstone rows that delete ``keys`` when committed."""
    return keys.withColumn("change_kind", F.lit("delete"))


def commit_in_order(writes: dict[Table, DataFrame], batch: Batch) -> None:
    """Stage writes to several tables concurrently, then publish them in the given order.

    After an interruption, a table contains ``batch`` only if all preceding tables do.
    """
    pending_tables = [table for table in writes if not table.has(batch)]
    if not pending_tables:
        return
    staging_paths = run_concurrently(
        pending_tables[0].spark,
        *(partial(table._draft, writes[table]) for table in pending_tables),
    )
    for table, staging_path in zip(pending_tables, staging_paths):
        table._publish(staging_path, "changes", f".{batch}")
    for table in pending_tables:
        if table._is_due_for_compaction():
            table.compact()
