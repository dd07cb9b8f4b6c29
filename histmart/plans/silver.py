"""Transform bronze change feed rows into flat silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions import creatures
from histmart.model import VERSION_FIELDS
from histmart.plans.feeds import HAS_KEY_SQL


def flatten_attributes(changes: DataFrame) -> DataFrame:
    """Filter to versions in a target game and derive their type, picture and BMI columns."""
    return changes.filter(F.expr(HAS_KEY_SQL) & creatures.is_in_target_game()).select(
        *VERSION_FIELDS,
        "base_experience",
        "sort_order",
        "weight",
        "height",
        creatures.bmi().alias("bmi"),
        creatures.type_name(1).alias("type1"),
        creatures.type_name(2).alias("type2"),
        creatures.picture().alias("picture"),
        creatures.games().alias("games"),
        "change_id",
    )


def project_identities(changes: DataFrame) -> DataFrame:
    """Return all identity versions, reducing the identity fields to the id and the capitalised name."""
    return changes.filter(HAS_KEY_SQL).selectExpr(
        *VERSION_FIELDS, "id", "initcap(name) as name", "change_id"
    )
