"""Label deduplication and fold assignment for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one (id, label) row per non-null id, ignoring non-binary labels and dropping ids with conflicts."""
    typed_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    positive_rates = (
        typed_labels.filter("id is not null and label in (0, 1)")
        .groupBy("id")
        .agg(F.mean("label").alias("share"))
    )
    return positive_rates.filter("share in (0, 1)").select(
        "id", F.col("share").cast("int").alias("label")
    )


def in_fold(id_col: str, fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)
