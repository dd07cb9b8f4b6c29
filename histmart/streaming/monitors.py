"""Monitoring tables built directly from the snapshot stream: latest state and landing lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from histmart.functions.privacy import hash_identifier
from histmart.functions.times import epoch_micros, stamp_time
from histmart.model import INT, LONG, STRING, TIMESTAMP, struct_type
from histmart.plans.sightings import get_valid_sightings
from histmart.sources.tables import Batch, Table
from histmart.streaming.job import StreamJob

LATE_AFTER_HOURS = 24

STATE_FIELDS = {"name": STRING, "height": LONG, "weight": LONG, "base_experience": LONG}
LATEST_STATE_SCHEMA = struct_type(
    id=LONG,
    identifier=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    arrival_id=LONG,
    **STATE_FIELDS,
)
LANDING_LAG_SCHEMA = struct_type(
    stamp_date=DateType(),
    row_count=LONG,
    no_id_count=LONG,
    late_count=LONG,
    max_lag_seconds=LONG,
    last_batch=INT,
)


class LatestStateMonitor:
    """Maintains ``table`` under ``folder`` with one row per creature, taken from its latest sighting."""

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self.table = Table(
            spark, f"{folder}/creatures", LATEST_STATE_SCHEMA, key=["id"]
        )

    def job(self, snapshots: DataFrame) -> StreamJob:
        states = get_valid_sightings(snapshots).selectExpr(
            "id",
            "valid_from as first_seen",
            "valid_from as last_seen",
            "arrival_id",
            *STATE_FIELDS,
        )
        return StreamJob(states, self._checkpoint, self._load)

    def _load(self, states: DataFrame, batch: Batch) -> None:
        existing = self.table.read(near=states.select("id")).drop("identifier")
        combined = states.withColumn("is_sighted", F.lit(True)).unionByName(
            existing, allowMissingColumns=True
        )
        order_cols = ["last_seen", "arrival_id"]
        merged = combined.groupBy("id").agg(
            F.bool_or("is_sighted").alias("is_sighted"),
            F.min("first_seen").alias("first_seen"),
            F.max_by(F.struct(*order_cols, *STATE_FIELDS), F.struct(*order_cols)).alias(
                "latest"
            ),
        )
        identifier = hash_identifier(F.col("id")).alias("identifier")
        self.table.commit(
            merged.filter("is_sighted").select(
                "id", identifier, "first_seen", "latest.*"
            ),
            batch,
        )


class LandingLagMonitor:
    """Maintains ``table`` under ``folder`` with row counts and lag metrics per stamp date.

    A redelivered row keeps its batch_no, so deduplicating within each batch is sufficient
    and avoids unbounded streaming state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        self.table = Table(
            spark, f"{folder}/days", LANDING_LAG_SCHEMA, key=["stamp_date"]
        )

    def job(self, snapshots: DataFrame) -> StreamJob:
        timestamped = snapshots.withColumn("stamp_time", stamp_time(F.col("stamp")))
        arrivals = timestamped.withColumn(
            "lag", epoch_micros("landed_at") - epoch_micros("stamp_time")
        ).selectExpr(
            "arrival_id",
            "date(stamp_time) as stamp_date",
            "1L as row_count",
            "bigint(id is null) as no_id_count",
            f"bigint((lag > {LATE_AFTER_HOURS} * 3600000000L) is true) as late_count",
            "(lag - pmod(lag, 1000000)) div 1000000 as max_lag_seconds",
            "batch_no as last_batch",
        )
        return StreamJob(arrivals, self._checkpoint, self._load)

    def _load(self, arrivals: DataFrame, batch: Batch) -> None:
        combined = arrivals.distinct().drop("arrival_id").unionByName(self.table.read())
        daily_metrics = combined.groupBy("stamp_date").agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "no_id_count", "late_count")
            ),
            *(F.max(name).alias(name) for name in ("max_lag_seconds", "last_batch")),
        )
        self.table.commit(daily_metrics, batch)
