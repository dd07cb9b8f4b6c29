"""Aggregations and joins that tolerate data skew, where one key has a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from histmart.runtime import (
    estimate_size_bytes,
    create_local_df,
    get_rows_per_task,
    small_table_bytes,
)

# Maximum number of keys, or key slices, that get dedicated tasks. This bounds the broadcast size. A key
# outside the MAX_SPLITS largest has at most 1 / MAX_SPLITS of the rows, a reasonable load for one task.
MAX_SPLITS = 32_768

# Expected sample size for a key at the hot key threshold. This estimates its row count to about 6 percent.
_SAMPLES_PER_HOT_KEY = 256

# Assumed row size. Hot key detection is skipped for inputs smaller than one task's worth of such rows.
_ESTIMATED_ROW_BYTES = 500


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_no``.

    Spark optimises this pattern into a window group limit on both sides of the shuffle, so each map
    task emits at most ``n`` rows per key regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {n}")


def latest_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the row with the highest ``order`` values for each key. Nulls rank lowest."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order], 1).drop("rank_no")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive query execution broadcasts ``lookup_df`` if its runtime size allows, and otherwise splits the
    skewed partitions of ``df``. It can only split a join that reads directly from shuffles and whose
    output partitioning is not reused downstream. Null-safe join keys ensure both.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    condition = " and ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    joined = df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a whole group into one partition, as a window would."""
    grouped = df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup_join(df, grouped, keys)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and their row counts. Falsy if there are none."""

    spark: SparkSession
    schema: StructType
    values: Sequence[tuple]
    sizes: Sequence[int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], exactly: bool = False
    ) -> "HotKeys":
        """Detect hot keys from a sample in one job. Set ``exactly`` when memory use depends on exact counts."""
        spark = df.sparkSession
        threshold = get_rows_per_task(spark)
        if not exactly and estimate_size_bytes(df) < min(
            threshold * _ESTIMATED_ROW_BYTES, small_table_bytes(spark)
        ):
            return cls(spark, df.select(*keys).schema, [], [])
        scale_factor = 1 if exactly else max(threshold // _SAMPLES_PER_HOT_KEY, 1)
        key_counts = (
            df.sample(1 / scale_factor, seed=0)
            .groupBy(*keys)
            .agg((F.count("*") * scale_factor).alias("size"))
        )
        hot_keys = (
            key_counts.filter(f"size > {threshold}")
            .orderBy(F.desc("size"))
            .limit(MAX_SPLITS)
            .collect()
        )
        return cls(
            spark,
            key_counts.schema[:-1],
            [row[:-1] for row in hot_keys],
            [row[-1] for row in hot_keys],
        )

    def __bool__(self) -> bool:
        return bool(self.values)

    def only(self, df: DataFrame) -> DataFrame:
        return self.join(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        return self.join(df, "left_anti") if self else df

    def join(
        self, df: DataFrame, how: str, **extra_columns: Sequence[int]
    ) -> DataFrame:
        """Broadcast join the hot keys to ``df``, avoiding a shuffle. Each of ``extra_columns`` has one value per key."""
        schema = StructType(
            [
                *self.schema,
                *(StructField(name, IntegerType()) for name in extra_columns),
            ]
        )
        key_rows = [
            (*key, *extra_values)
            for key, *extra_values in zip(self.values, *extra_columns.values())
        ]
        return lookup_join(
            df,
            F.broadcast(create_local_df(self.spark, key_rows, schema)),
            self.schema.names,
            how,
        )
