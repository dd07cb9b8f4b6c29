"""Single-pass approximate profiling of snapshot rows, using fixed-size sketches that merge across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histmart.functions import creatures

# 2^14 registers give a standard error below 1 percent.
_HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_batch_cardinality(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct creatures, names and pictures per batch, and cumulatively for creatures and pictures."""
    profiled_columns = {
        "creatures": F.col("id"),
        "creature_names": F.col("name"),
        "pictures": creatures.picture(),
    }
    # HLL sketches ignore empty strings, so hash the values first.
    sketches = snapshots.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(
                F.when(column.isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
            ).alias(name)
            for name, column in profiled_columns.items()
        ),
    )
    # An unpartitioned window is safe here: there is only one row per batch.
    cumulative_window = Window.orderBy("batch_no")
    return sketches.select(
        "batch_no",
        "row_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in profiled_columns),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in ("creatures", "pictures")
        ),
    )


def estimate_bmi_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute the exact BMI range and approximate BMI quantiles for each primary type."""
    bmi_values = snapshots.filter("weight is not null and height != 0").select(
        creatures.type_name(1).alias("type1"), creatures.bmi().alias("bmi")
    )
    summaries = bmi_values.groupBy("type1").agg(
        F.count("*").alias("value_count"),
        F.min("bmi").alias("min_bmi"),
        F.max("bmi").alias("max_bmi"),
        F.percentile_approx("bmi", list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return summaries.withColumns(quantile_columns).drop("quantiles")


def find_hot_keys(snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find ids and pictures in at least ``min_share`` of the rows. Keys below half that share are excluded.

    The frequent-items sketch is sized so that its error is well within the margin of
    ``min_share / 4`` on either side of the threshold.
    """
    threshold = 0.75 * min_share
    k = int(2 / min_share)
    max_items_tracked = int(64 / min_share)
    keys = snapshots.selectExpr(
        "stack(2, 'id', string(id), 'picture', sprites.front_default) as (key_kind, key_value)"
    )
    top_k = F.expr(f"approx_top_k(key_value, {k}, {max_items_tracked})").alias("top")
    sketches = (
        keys.filter("key_value is not null")
        .groupBy("key_kind")
        .agg(F.count("*").alias("total_rows"), top_k)
    )
    frequent_keys = sketches.selectExpr(
        "key_kind", "inline(top) as (key_value, estimated_rows)", "total_rows"
    )
    return frequent_keys.filter(
        F.col("estimated_rows") >= threshold * F.col("total_rows")
    )
