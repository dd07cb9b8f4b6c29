"""Reporting columns derived from a creature's nested attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The games whose creatures the reports cover.
TARGET_GAMES = ("red", "blue", "leafgreen", "white")

# Names of the six creature stats.
STAT_NAMES = ("vigor", "might", "guard", "focus", "ward", "pace")


def games() -> Column:
    """Return the names of the games the creature appears in, preserving order, duplicates and nulls."""
    return F.col("game_indices.version.name")


def target_games_array() -> Column:
    return F.expr(f"array{TARGET_GAMES}")


def is_in_target_game() -> Column:
    """Return whether the creature appears in any target game. Never null."""
    return F.arrays_overlap(games(), target_games_array()).eqNullSafe(True)


def type_name(position: int) -> Column:
    """Return the name of the creature's first (1) or second (2) type, or null if it has none."""
    return F.expr(f"get(types.type.name, {position - 1})")


def picture() -> Column:
    return F.col("sprites.front_default")


def bmi() -> Column:
    """Compute BMI in kg/m^2 from weight in hectograms and height in decimetres. Null if height is zero."""
    return F.expr("try_divide(weight / 10, (height / 10) * (height / 10))")


def move_count() -> Column:
    """Return the size of the ``moves`` array, or null if the array is null."""
    return F.array_size("moves")
