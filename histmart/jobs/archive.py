"""Compact small landing files into a typed, columnar archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from histmart.functions.creatures import move_count
from histmart.model import (
    DOCUMENT_FIELDS,
    LINE_QUARANTINE_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    struct_type,
)
from histmart.operators.skew import lookup_join
from histmart.sources.documents import parse_creature_fields, parse_creatures
from histmart.sources.tables import Batch, Table, commit_in_order

_DOCUMENT_SCHEMA = struct_type(
    stamp_time=TIMESTAMP,
    text_digest=BinaryType(),
    **DOCUMENT_FIELDS,
    rescued_data=STRING,
    snapshot_date=DateType(),
)
_FILE_SCHEMA = struct_type(file_path=STRING, snapshot_date=DateType(), line_count=LONG)


class Archive:
    """Stores ``documents`` (partitioned by snapshot date), ``unusable_lines`` and ``files`` under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.documents = Table(
            spark,
            f"{folder}/documents",
            _DOCUMENT_SCHEMA,
            partition_by=["snapshot_date"],
        )
        self.unusable_lines = Table(
            spark, f"{folder}/unusable_lines", LINE_QUARANTINE_SCHEMA
        )
        self.files = Table(spark, f"{folder}/files", _FILE_SCHEMA)

    def add(self, lines_df: DataFrame) -> None:
        """Archive lines from files not yet archived, deduplicating identical text within each snapshot.

        Writes are idempotent: each table skips data it already has, so a partial run can safely be retried.
        """
        lines_df = _exclude_archived_files(lines_df, self.files).withColumn(
            "snapshot_date", F.expr("date(stamp_time)")
        )
        reason_sql = "case when not is_document then 'not_json' when stamp_time is null then 'bad_stamp' end"
        validated_df = parse_creature_fields(lines_df, "id").withColumn(
            "reason", F.expr(reason_sql)
        )
        invalid_df = _exclude_archived_files(
            validated_df.filter("reason is not null"), self.unusable_lines
        )
        writes = {
            self.documents: self._new_documents(lines_df).hint(
                "rebalance", "snapshot_date"
            ),
            self.unusable_lines: invalid_df.hint("rebalance"),
            self.files: lines_df.groupBy("file_path", "snapshot_date").agg(
                F.count("*").alias("line_count")
            ),
        }
        commit_in_order(writes, Batch.once())

    def daily_totals(self) -> DataFrame:
        """Return document, valid line, creature and move counts and total weight per snapshot date."""
        line_counts_df = self.files.read().join(
            self.unusable_lines.read().groupBy("file_path").count(), "file_path", "left"
        )
        line_counts_df = line_counts_df.groupBy("snapshot_date").agg(
            F.expr("sum(line_count - zeroifnull(count)) as line_count")
        )
        totals_df = (
            self.documents.read()
            .groupBy("snapshot_date")
            .agg(
                F.count("*").alias("document_count"),
                F.count_distinct("id").alias("creature_count"),
                F.zeroifnull(F.sum("weight")).alias("weight_sum"),
                F.zeroifnull(F.sum(move_count())).alias("move_count"),
            )
        )
        return totals_df.join(line_counts_df, "snapshot_date").select(
            "snapshot_date",
            "document_count",
            "line_count",
            "creature_count",
            "weight_sum",
            "move_count",
        )

    def _new_documents(self, lines_df: DataFrame) -> DataFrame:
        # Deduplicate before parsing, which is the expensive step.
        deduped_df = (
            lines_df.filter("stamp_time is not null")
            .select("snapshot_date", "stamp_time", "body")
            .distinct()
        )
        deduped_df = deduped_df.withColumn("text_digest", F.unhex(F.sha2("body", 256)))
        new_df = deduped_df.join(
            self.documents.read(), ["stamp_time", "text_digest"], "left_anti"
        )
        return parse_creatures(new_df).filter("is_document")


def _exclude_archived_files(lines_df: DataFrame, table: Table) -> DataFrame:
    return lookup_join(
        lines_df,
        table.read().select("file_path").distinct(),
        ["file_path"],
        "left_anti",
    )
