"""Skew-tolerant window functions, such as lag, lead and running total, for keys of any size.

A regular key is one window partition. Each slice of a hot key is a separate partition whose results are
merged with a summary of the other slices, so both kinds of key get the same result from a single shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from histmart.operators.slices import SLICE_COLUMN, HotKeySlicer
from histmart.sources.scratch import stage


@dataclass(frozen=True)
class WindowScan:
    """A window computation over the preceding or following rows. Null values are ignored."""

    value: Column
    # Computes the scan of a named column over a window.
    over: Callable[[str, WindowSpec], Column]
    # Aggregates a slice to a single summary value, given the column and the sort key.
    summary: Callable[[Column, Column], Column]
    # Combines the result within a slice with the result over the other slices.
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: Column) -> WindowScan:
    """Build a scan for the last non-null ``value`` in the preceding rows."""
    return WindowScan(
        value,
        lambda name, window: F.expr(f"lag({name}) ignore nulls").over(window),
        lambda column, order: F.max_by(column, F.when(column.isNotNull(), order)),
        F.coalesce,
    )


def first_after(value: Column) -> WindowScan:
    """Build a scan for the first non-null ``value`` in the following rows."""
    return WindowScan(
        value,
        lambda name, window: F.expr(f"lead({name}) ignore nulls").over(window),
        lambda column, order: F.min_by(column, F.when(column.isNotNull(), order)),
        F.coalesce,
    )


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum ``value`` in the preceding rows."""
    return WindowScan(
        value,
        lambda name, window: F.max(name).over(_preceding_rows(window)),
        lambda column, order: F.max(column),
        F.greatest,
    )


def sum_before(value: Column) -> WindowScan:
    """Build a scan for the sum of ``value`` over the preceding rows, or 0 if there are none."""
    return WindowScan(
        value,
        lambda name, window: F.zeroifnull(F.sum(name).over(_preceding_rows(window))),
        lambda column, order: F.sum(column),
        lambda slice_sum, carry_over: slice_sum + F.zeroifnull(carry_over),
    )


def count_before() -> WindowScan:
    """Build a scan that counts the preceding rows."""
    return sum_before(F.lit(1))


class Timeline:
    """Runs window scans over each key's rows, sorted by ``order``. Chained scans share one shuffle.

    The key and order columns must be non-null and unique in combination. The first ``order`` column
    must be a timestamp or an integer.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = keys
        self._order = order
        self._slicing = HotKeySlicer(df, keys, order[0])

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add a column for each scan, plus :data:`SLICE_COLUMN` for subsequent scans to reuse."""
        partition_cols = (
            [*self._keys, SLICE_COLUMN] if self._slicing.hot else list(self._keys)
        )
        if SLICE_COLUMN not in df.columns:
            # Repartition first to keep the scan inputs, which duplicate other columns, out of the shuffle.
            df = self._slicing.assign(df).repartition(*partition_cols)
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        scan_inputs = df.withColumns({name: scan.value for name, scan in scans.items()})
        scanned = scan_inputs.withColumns(
            {name: scan.over(name, window) for name, scan in scans.items()}
        )
        if not self._slicing.hot:
            return scanned
        merged = {
            name: scan.merge(F.col(name), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        return (
            scanned.join(self._carried(scan_inputs, scans), partition_cols, "left")
            .withColumns(merged)
            .drop("_carried")
        )

    def _carried(
        self, scan_inputs: DataFrame, scans: dict[str, WindowScan]
    ) -> DataFrame:
        """Compute each slice's carry-over from the hot key's other slices. The window has one row per slice."""
        order = F.struct(*self._order)
        summaries = (
            scan_inputs.filter(f"{SLICE_COLUMN} is not null")
            .groupBy(*self._keys, SLICE_COLUMN)
            .agg(
                *(
                    scan.summary(F.col(name), order).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        cross_slice_window = Window.partitionBy(*self._keys).orderBy(SLICE_COLUMN)
        carry_over = F.struct(
            *(
                scan.over(name, cross_slice_window).alias(name)
                for name, scan in scans.items()
            )
        )
        return stage(
            summaries.select(*self._keys, SLICE_COLUMN, carry_over.alias("_carried"))
        )


def scan_timelines(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add a column for each scan over the rows of each key."""
    return Timeline(df, keys, order).scan(df, **scans).drop(SLICE_COLUMN)


def scan_versions(versions: DataFrame, **scans: WindowScan) -> DataFrame:
    """Add a column for each scan over an identifier's versions in chronological order."""
    return scan_timelines(versions, ["identifier"], ["valid_from"], **scans)
