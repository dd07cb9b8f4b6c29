"""Range-partition the rows of hot keys into consecutive slices that each fit in one task."""

from collections.abc import Sequence
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.functions.times import epoch_micros
from histmart.model import TIMESTAMP
from histmart.operators.skew import MAX_SPLITS, HotKeys
from histmart.runtime import get_rows_per_task

# Column holding the zero-based slice index within a hot key. Null for all other keys.
SLICE_COLUMN = "_slice"

_SAMPLES_PER_SLICE = 16


class HotKeySlicer:
    """Detects the hot ``keys`` of ``df`` and picks split points on the timestamp or integer ``order_col``.

    Split points come from a sample. They only affect load balancing, never the result.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_col: str):
        self.hot = HotKeys.find(df, keys)
        self._position = (
            epoch_micros(order_col)
            if df.schema[order_col].dataType == TIMESTAMP
            else F.col(order_col)
        )
        self._cuts = self._choose_cuts(df) if self.hot else []

    def assign(self, df: DataFrame) -> DataFrame:
        """Add :data:`SLICE_COLUMN`. Rows with the same key and ``order_col`` value share a slice."""
        if not self.hot:
            return df.withColumn(SLICE_COLUMN, F.expr("int(null)"))
        # The split points of all keys form one constant array, so each row carries two offsets instead of an array.
        offsets = list(accumulate(map(len, self._cuts), initial=0))
        with_offsets = self.hot.join(
            df, "left", _first_cut=offsets[:-1], _end_cut=offsets[1:]
        )
        return with_offsets.withColumn(SLICE_COLUMN, self._cuts_passed()).drop(
            "_first_cut", "_end_cut"
        )

    def _choose_cuts(self, df: DataFrame) -> list[list[int]]:
        """Return each hot key's split points, sampling at most about ``_SAMPLES_PER_SLICE * MAX_SPLITS`` rows."""
        rows_per_slice = max(
            get_rows_per_task(df.sparkSession), sum(self.hot.sizes) // MAX_SPLITS
        )
        samples_per_slice = min(rows_per_slice, _SAMPLES_PER_SLICE)
        indexed = self.hot.join(df, "inner", _key_no=range(len(self.hot.sizes))).select(
            "_key_no", self._position
        )
        positions_by_key = [[] for _ in self.hot.sizes]
        for key_index, position in indexed.sample(
            samples_per_slice / rows_per_slice, seed=0
        ).collect():
            positions_by_key[key_index].append(position)
        return [
            sorted(positions)[samples_per_slice::samples_per_slice]
            for positions in positions_by_key
        ]

    def _cuts_passed(self) -> Column:
        """Count the key's split points at or before the row's position, using binary search."""
        split_points = F.from_json(
            F.lit(str(list(chain(*self._cuts)))), "array<bigint>"
        )
        start = F.col("_first_cut")
        end = F.col("_end_cut")
        strides = [
            1 << power
            for power in range(max(map(len, self._cuts)).bit_length(), -1, -1)
        ]

        def advance_offset(offset: Column, stride: Column) -> Column:
            can_advance = (offset + stride <= end) & (
                F.get(split_points, offset + stride - 1) <= self._position
            )
            return F.when(can_advance, offset + stride).otherwise(offset)

        return F.when(
            start.isNotNull(),
            F.aggregate(F.lit(strides), start, advance_offset) - start,
        )
