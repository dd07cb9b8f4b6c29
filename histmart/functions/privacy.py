"""Hashed join key and masking values for personal data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values for masked personal fields.
MASKED_ID = 0
MASKED_NAME = "CreatureName"
MASKED_SPECIES = "CreatureSpecies"
MASKED_FORMS = "CreatureForms"


def hash_identifier(creature_id: Column, salt: str = "") -> Column:
    """Return the hex SHA-256 of the salt plus the decimal id. Without a salt, small ids can be brute-forced."""
    return F.sha2(F.concat(F.lit(salt), creature_id.cast("string")), 256)


def masked_identity_columns() -> dict[str, Column]:
    """Return the masked personal columns of the identity history, for use with ``withColumns``."""

    def build_link_struct(placeholder: str) -> Column:
        return F.struct(
            F.lit(placeholder).alias("name"), F.lit(placeholder).alias("url")
        )

    return {
        "id": F.lit(MASKED_ID).cast("bigint"),
        "name": F.lit(MASKED_NAME),
        "species": build_link_struct(MASKED_SPECIES),
        "forms": F.array(build_link_struct(MASKED_FORMS)),
        "rescued_identity": F.lit(None).cast("string"),
    }


def masked_member_columns() -> dict[str, Column]:
    """Return the masked personal columns for silver and gold, which store only the id and capitalised name."""
    masked_columns = masked_identity_columns()
    return {"id": masked_columns["id"], "name": F.initcap(masked_columns["name"])}
