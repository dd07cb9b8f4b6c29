"""Combine multiple columns into a single value for change detection."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def state_struct(columns: Collection[str]) -> Column:
    """Combine ``columns`` into a non-null struct for null-safe comparison."""
    return F.expr(f"struct({', '.join(columns)})")


def state_hash(columns: Collection[str]) -> Column:
    """Return the SHA-256 of :func:`state_struct`, to check equality without shuffling the full values."""
    return F.unhex(F.sha2(F.to_json(state_struct(columns)), 256))
