"""Generate surrogate keys without a global counter or sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered independently within each hash bucket, and the buckets' keys interleave.
_NUM_BUCKETS = 4096


def assign_surrogate_keys(
    df: DataFrame, key_col: str, natural_key: Sequence[str], max_existing_key: int
) -> DataFrame:
    """Assign a surrogate key greater than ``max_existing_key`` to each row whose ``key_col`` is null.

    ``natural_key`` must be unique. New keys depend only on the input rows, so a retried task
    generates the same ones. They are nearly contiguous for a large batch.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(_NUM_BUCKETS))
    preceding_window = (
        Window.partitionBy(bucket)
        .orderBy(*natural_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    index_in_bucket = F.count_if(F.col(key_col).isNull()).over(preceding_window)
    return df.withColumn(
        key_col,
        F.coalesce(
            key_col, index_in_bucket * _NUM_BUCKETS + bucket + max_existing_key + 1
        ),
    )
