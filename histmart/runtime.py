"""Session settings and small helpers for running Spark actions."""

import contextvars
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = "spark.histmart.rowsPerTask"
SMALL_TABLE_BYTES = "spark.histmart.smallTableBytes"
BROADCAST_KEYS = "spark.histmart.broadcastKeys"


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "50000"))


def small_table_bytes(spark: SparkSession) -> int:
    """Return the table size up to which a full scan is cheaper than filtering by a batch's keys."""
    return int(spark.conf.get(SMALL_TABLE_BYTES, str(128 << 20)))


def get_max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of batch keys to broadcast when filtering a table."""
    return int(spark.conf.get(BROADCAST_KEYS, "500000"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for ``rows`` without running a job. Joins tend to be overestimated."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids the need for Python workers in every job."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small input to one partition, so downstream plans need no shuffle and write a single file."""
    return (
        rows.coalesce(1)
        if estimate_size_bytes(rows) < small_table_bytes(rows.sparkSession) // 128
        else rows
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all cores before work that costs far more than Spark infers from the input size."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached within the block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising. They inherit the caller's job group, so
    stopping a stream cancels them.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
