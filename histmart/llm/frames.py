"""Shared Spark helpers for column naming, batching, broadcasting and aggregation."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.llm.arrays import iter_batch_slices
from histmart.runtime import get_max_broadcast_keys

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ID = 2**63 - 1
# Partial sums are shuffled in stripes of _STRIPE doubles and first merged in groups of _FAN_IN partitions.
_STRIPE, _FAN_IN = 4096, 1024


def text_or_empty(column: str) -> Column:
    """Return ``column`` as a string, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_or_empty(column: str) -> Column:
    """Return ``column`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def document_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Return a document sort key of two longs: the id (nulls last) and a text hash to break ties."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_ID)), F.xxhash64(
        text_or_empty(text_col)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of ``struct_col`` to ``df``, replacing columns with the same names.

    The struct passes through a generator, which prevents Catalyst from inlining an expensive expression
    into every field and downstream filter.
    """
    temp_col = unique_column_name(df, "fields")
    exploded_df = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return (
        exploded_df.drop(*exploded_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame, keys: dict[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Left join ``lookup_df`` on ``keys`` and append its non-key columns, which are null for unmatched rows.

    The join is null-safe, which also allows adaptive query execution to split a skewed key.
    """
    lookup_col = unique_column_name(df, "found")
    key_cols = {name: unique_column_name(df, f"own_{name}") for name in keys}
    # Project the join keys first so that their source columns do not have to be shuffled.
    keyed_df = df.withColumns({key_cols[name]: key for name, key in keys.items()})
    join_conditions = [
        F.col(key_cols[name]).eqNullSafe(F.col(lookup_col)[name]) for name in keys
    ]
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(lookup_col)), join_conditions, "left"
    )
    value_cols = [name for name in lookup_df.columns if name not in keys]
    return (
        joined_df.drop(*value_cols, *key_cols.values())
        .select("*", *(f"{lookup_col}.{name}" for name in value_cols))
        .drop(lookup_col)
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; larger tables use a shuffle join. Assumes narrow rows."""
    return (
        F.broadcast(df) if row_count <= get_max_broadcast_keys(df.sparkSession) else df
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 << 20)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = 1 << 20,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on slices of about ``slice_bytes``, without splitting any text."""
    limit_arrow_batch_size(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_batch_slices(texts, slice_bytes)
            ]
        )

    return F.arrow_udf(apply, result_type)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that lazily builds ``factory(*args)`` on each Python worker.

    The object is built once and lives as long as the broadcast, so later tasks reuse its caches.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def sum_over_partitions(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate each partition into an array of doubles with ``add_batch``, then sum the arrays.

    The arrays are summed in stripes by a two-level tree aggregation, so only the final sum is collected.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = "start long, stripe binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(total, batch)
        for start in range(0, total.size, _STRIPE):
            if (stripe := total.ravel()[start : start + _STRIPE]).any():
                yield pa.record_batch({"start": [start], "stripe": [stripe.tobytes()]})

    def sum_stripes(stripes: pa.Table) -> pa.Table:
        stripe_sum = sum(
            np.frombuffer(stripe.as_buffer()) for stripe in stripes["stripe"]
        )
        return pa.table(
            {"start": stripes["start"][:1], "stripe": [stripe_sum.tobytes()]}
        )

    sums = df.mapInArrow(sum_partition, schema).withColumn(
        "branch", F.expr(f"spark_partition_id() div {_FAN_IN}")
    )
    for group_cols in (["start", "branch"], ["start"]):
        sums = sums.groupBy(*group_cols).applyInArrow(sum_stripes, schema)
    result = np.zeros(shape)
    for start, stripe in sums.collect():
        result.ravel()[start : start + _STRIPE] = np.frombuffer(stripe)
    return result
