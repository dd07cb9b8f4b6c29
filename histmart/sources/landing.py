"""The landing folder: JSON lines in ``current_timestamp=<stamp>/<name>.json``, or in a subfolder there.

As everywhere in Spark, files and folders whose names start with ``_`` or ``.`` are hidden.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from histmart.functions.times import to_utc_ntz, stamp_time, time_literal, utc_now
from histmart.sources.files import FileSystem

Reader = DataFrameReader | DataStreamReader

STAMP_COLUMN = "current_timestamp"

# The file stream source stops tracking and ignores files older than this. Late files must still be processed.
MAX_FILE_AGE = "36500d"


def extract_timestamp(path_column: str) -> Column:
    """Extract the partition timestamp string from ``path_column`` and unescape its colons."""
    escaped_timestamp = F.regexp_extract(path_column, f"{STAMP_COLUMN}=([^/]*)/", 1)
    return F.replace(escaped_timestamp, F.lit("%3A"), F.lit(":"))


def to_json_line() -> Column:
    """Format ``body`` as a single line for landing. In well-formed JSON, line breaks are only whitespace."""
    return F.expr(r"replace(replace(body, '\r', ' '), '\n', ' ')")


def line_digest() -> Column:
    """Return the SHA-256 digest used to match a ``body`` to its landed line."""
    return F.sha2(to_json_line(), 256).alias("line_digest")


def prepare_landed_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from completed (``.json``) files and add ``stamp_time``, parsed from ``file_path``."""
    completed_lines = lines.filter(F.col("file_path").endswith(".json"))
    return completed_lines.withColumn(
        "stamp_time", stamp_time(extract_timestamp("file_path"))
    )


@dataclass(frozen=True)
class Landing:
    """Reads and writes the landing folder at ``path``. Files modified before ``since`` (UTC) are skipped.

    A micro-batch always includes all available files. Splitting a backlog across batches would make
    the history merge treat lines in the subsequent batches as late data.
    """

    spark: SparkSession
    path: str
    since: datetime | None = None

    def read(self) -> DataFrame:
        """Return one row per landed line, with file_path, file_uri, modified_at, body and stamp_time."""
        return self._lines(self.spark.read)

    def stream(self) -> DataFrame:
        """Return the streaming equivalent of :meth:`read`, processing each file once."""
        return self._lines(self.spark.readStream.option("maxFileAge", MAX_FILE_AGE))

    def without_backlog(
        self, job_folder: str, now: datetime | None = None
    ) -> "Landing":
        """Return a copy with ``since`` set to the first start time of the job that owns ``job_folder``.

        ``now`` (UTC; defaults to the current time) is persisted there on the first start and ignored
        afterwards, so files that land while the job is stopped are not lost.
        """
        fs = FileSystem(self.spark, job_folder)
        marker_path = f"{job_folder}/first_start"
        if "first_start" not in fs.names(job_folder):
            fs.write_text(marker_path, (now or utc_now()).isoformat())
        return replace(self, since=datetime.fromisoformat(fs.read_text(marker_path)))

    def land(self, documents: DataFrame, suffix: str = ".json") -> list[str]:
        """Append ``documents`` (stamp, body) to their timestamp partitions and return the partition paths."""
        run_id = uuid.uuid4().hex
        self.prepare(documents, run_id)
        return list(self.release(run_id, suffix))

    def prepare(self, documents: DataFrame, run_id: str) -> None:
        """Write raw ``documents`` (stamp, body) to a staging folder that is hidden from readers."""
        lines = documents.select(to_json_line(), F.col("stamp").alias(STAMP_COLUMN))
        lines.write.partitionBy(STAMP_COLUMN).text(f"{self._incoming}/{run_id}")

    def prepared_runs(self) -> list[str]:
        return self._files.names(self._incoming)

    def release(self, run_id: str, suffix: str = ".json") -> Iterator[str]:
        """Publish a run's staged snapshots, oldest first, yielding each partition path.

        Each snapshot is published with one atomic rename. If its partition already exists, it becomes a subfolder
        there, so writes are append-only. After an interruption, calling this again publishes the remaining snapshots.
        """
        for partition in self._files.names(f"{self._incoming}/{run_id}"):
            source = f"{self._incoming}/{run_id}/{partition}"
            target = f"{self.path}/{partition}"
            for part_file in self._files.names(source):
                if part_file.endswith(".txt"):
                    self._files.move(
                        f"{source}/{part_file}",
                        f"{source}/{part_file.removesuffix('.txt')}{suffix}",
                    )
            self._files.move(
                source,
                f"{target}/added-{run_id}" if self._files.exists(target) else target,
            )
            yield target

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    @property
    def _incoming(self) -> str:
        return f"{self.path}/_incoming"

    def _lines(self, reader: Reader) -> DataFrame:
        lines = prepare_landed_lines(self._located_lines(reader))
        return (
            lines.filter(F.col("modified_at") >= time_literal(self.since))
            if self.since
            else lines
        )

    def _located_lines(self, reader: Reader) -> DataFrame:
        self._files.make_folder(self.path)
        direct_path, nested_path = (
            f"substring_index(_metadata.file_path, '/', {-depth})" for depth in (2, 3)
        )
        relative_uri = f"if(startswith({nested_path}, '{STAMP_COLUMN}='), {nested_path}, {direct_path})"
        return reader.text(self.path, lineSep="\n", recursiveFileLookup=True).select(
            F.expr(f"url_decode(replace({relative_uri}, '+', '%2B'))").alias(
                "file_path"
            ),
            F.col("_metadata.file_path").alias("file_uri"),
            to_utc_ntz(F.col("_metadata.file_modification_time")).alias("modified_at"),
            F.col("value").alias("body"),
        )
