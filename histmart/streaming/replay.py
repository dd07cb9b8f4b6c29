"""Replay recorded tables to streaming jobs as files, in ``batch_no`` order.

Spark writes all batches in one pass. Each batch is then delivered atomically by renaming its directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.functions.times import to_utc_ntz, epoch_micros
from histmart.sources.files import FileSystem
from histmart.sources.landing import MAX_FILE_AGE, Landing, Reader
from histmart.sources.scratch import new_temp_path, new_scoped_temp_path, scratch_scope
from histmart.streaming.job import StreamJob

_FILES_PER_CORE = 4
_MIN_ROWS_PER_FILE = 4000

# Part file names encode the original modification time (microseconds), the original path and the part number.
_RESTORED_PART_PATTERN = r"(?s)\Afile=([^_]*)_(.*)\.\d+\.txt\z"


class Replay:
    """Stages each batch in a ``delivery=<batch_no>`` directory until it is moved to the input directory."""

    def __init__(self, spark: SparkSession):
        base_dir = new_temp_path(spark, "replay")
        self._held = f"{base_dir}/held"
        self._inbox = f"{base_dir}/inbox"
        self._files = FileSystem(spark, base_dir)
        self._files.make_folder(self._inbox)

    def batch_numbers(self) -> list[int]:
        """Return the sorted numbers of all batches, both staged and delivered."""
        names = self._files.names(self._held) + self._files.names(self._inbox)
        return sorted(int(name.removeprefix("delivery=")) for name in names)

    def deliver(self, batch_no: int) -> None:
        self._files.move(
            f"{self._held}/delivery={batch_no}", f"{self._inbox}/delivery={batch_no}"
        )


class TableReplay(Replay):
    """Replays ``df`` through ``stream``, a Parquet file stream with the same schema."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        super().__init__(spark)
        # Split batches across files, since a single file would be read by a single task.
        file_count = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
        rows_per_file = max(_MIN_ROWS_PER_FILE, df.count() // file_count)
        writer = df.withColumn("delivery", F.col("batch_no")).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy("delivery").parquet(self._held)
        reader = spark.readStream.schema(df.schema).option("maxFileAge", MAX_FILE_AGE)
        self.stream = reader.parquet(self._inbox, recursiveFileLookup=True)


class LandingReplay(Replay):
    """Restores recorded ``lines`` as the JSON files of ``landing``.

    Each batch uses a flat directory. A running stream lists the landing directory on every trigger,
    so a subdirectory per file would cost one listing task per file, even when there is no new data.
    """

    def __init__(self, lines: DataFrame):
        spark = lines.sparkSession
        super().__init__(spark)
        file_key = F.format_string("%s_%s", epoch_micros("modified_at"), "file_path")
        keyed_lines = lines.select(
            F.col("batch_no").alias("delivery"), file_key.alias("file"), "body"
        )
        with scratch_scope(spark):
            temp_dir = new_scoped_temp_path(spark)
            keyed_lines.write.partitionBy("delivery", "file").text(
                temp_dir, lineSep="\n"
            )
            for batch_dir in self._files.names(temp_dir):
                source, target = f"{temp_dir}/{batch_dir}", f"{self._held}/{batch_dir}"
                for part_no, (file_dir, part_file) in enumerate(
                    self._files.nested_names(source)
                ):
                    self._files.move(
                        f"{source}/{file_dir}/{part_file}",
                        f"{target}/{file_dir}.{part_no}.txt",
                    )
        self.landing = _RestoredLanding(spark, self._inbox)


class _RestoredLanding(Landing):
    """Reads files split into parts for parallel writes. Part names encode the recorded time and path."""

    def _located_lines(self, reader: Reader) -> DataFrame:
        file_name = F.substring_index("_metadata.file_path", "/", -1)
        micros, path = (
            F.regexp_extract(file_name, _RESTORED_PART_PATTERN, group)
            for group in (1, 2)
        )
        return reader.text(self.path, lineSep="\n", recursiveFileLookup=True).select(
            # The path is percent-encoded twice: once as a partition value and again as part of the URI.
            _percent_decode(_percent_decode(path)).alias("file_path"),
            F.col("_metadata.file_path").alias("file_uri"),
            to_utc_ntz(F.timestamp_micros(micros.try_cast("bigint"))).alias(
                "modified_at"
            ),
            F.col("value").alias("body"),
        )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def run_replays(job: StreamJob, *replays: Replay) -> None:
    """Deliver all replays together in batch order, resuming ``job`` from its checkpoint after each batch."""
    batches_by_replay = {replay: set(replay.batch_numbers()) for replay in replays}
    for batch_no in sorted(set.union(*batches_by_replay.values())):
        for replay in replays:
            if batch_no in batches_by_replay[replay]:
                replay.deliver(batch_no)
        job.run()
