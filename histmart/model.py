"""Schemas for creature documents and the tables derived from them."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
# All timestamps are stored without a time zone and interpreted as UTC.
TIMESTAMP = TimestampNTZType()


def struct_type(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def struct_array_type(**fields: DataType) -> ArrayType:
    """Build an array type with :func:`struct_type` elements."""
    return ArrayType(struct_type(**fields))


# A creature's personal data (PII), stored separately from all other fields.
IDENTITY_FIELDS = {
    "id": LONG,
    "name": STRING,
    "species": struct_type(name=STRING, url=STRING),
    "forms": struct_array_type(name=STRING, url=STRING),
}

# Tracked attributes (SCD Type 2): a change to any of them creates a new version.
ATTRIBUTE_FIELDS = {
    "abilities": struct_array_type(name=STRING, is_hidden=BOOLEAN),
    "base_experience": LONG,
    "game_indices": struct_array_type(
        game_index=LONG, version=struct_type(name=STRING)
    ),
    "height": LONG,
    "held_items": struct_array_type(name=STRING),
    "is_default": BOOLEAN,
    "location_area_encounters": STRING,
    "moves": struct_array_type(name=STRING, learned_at=LONG),
    "sort_order": LONG,
    "past_types": struct_array_type(name=STRING),
    "sprites": struct_type(front_default=STRING, back_default=STRING),
    "stats": struct_array_type(name=STRING, base_stat=LONG),
    "types": struct_array_type(slot=LONG, type=struct_type(name=STRING)),
    "weight": LONG,
}

DOCUMENT_FIELDS = {**IDENTITY_FIELDS, **ATTRIBUTE_FIELDS}

# Maps each declared column to its JSON key.
JSON_KEYS = {column: column for column in DOCUMENT_FIELDS} | {"sort_order": "order"}

VERSION_KEY = ("identifier", "valid_from")
VERSION_FIELDS = {
    "identifier": STRING,
    "valid_from": TIMESTAMP,
    "valid_to": TIMESTAMP,
    "is_current": BOOLEAN,
}

MEASURE_FIELDS = {
    "height": INT,
    "weight": INT,
    "sort_order": INT,
    "base_experience": INT,
    "bmi": DecimalType(10, 5),
}

# Values that do not match the declared schema are rescued as JSON, with PII in a separate column.
ATTRIBUTE_VALUE_FIELDS = {**ATTRIBUTE_FIELDS, "rescued_data": STRING}
IDENTITY_VALUE_FIELDS = {**IDENTITY_FIELDS, "rescued_identity": STRING}
ATTRIBUTE_HISTORY_SCHEMA = struct_type(
    **VERSION_FIELDS, modified_at=TIMESTAMP, **ATTRIBUTE_VALUE_FIELDS
)
IDENTITY_HISTORY_SCHEMA = struct_type(
    **VERSION_FIELDS, modified_at=TIMESTAMP, **IDENTITY_VALUE_FIELDS
)

_REJECTION_FIELDS = {
    "reason": STRING,
    "source": STRING,
    "identifier": STRING,
    "valid_from": TIMESTAMP,
}
ATTRIBUTE_QUARANTINE_SCHEMA = struct_type(**_REJECTION_FIELDS, **ATTRIBUTE_VALUE_FIELDS)
IDENTITY_QUARANTINE_SCHEMA = struct_type(**_REJECTION_FIELDS, **IDENTITY_VALUE_FIELDS)
LINE_QUARANTINE_SCHEMA = struct_type(reason=STRING, file_path=STRING, body=STRING)
ERASURE_RECEIPT_SCHEMA = struct_type(
    request_id=LONG, versions_deleted=LONG, members_masked=LONG, erasure=STRING
)
LOADED_FILE_SCHEMA = struct_type(
    batch_no=INT, file_uri=STRING, stamp_time=TIMESTAMP, is_masked=BOOLEAN
)
EVOLVED_LINE_SCHEMA = struct_type(
    identifier=STRING,
    valid_from=TIMESTAMP,
    source=STRING,
    schema_version=INT,
    misfit_keys=ArrayType(STRING),
    rescued_data=STRING,
)

SILVER_ATTRIBUTES_SCHEMA = struct_type(
    **VERSION_FIELDS,
    base_experience=LONG,
    sort_order=LONG,
    weight=LONG,
    height=LONG,
    bmi=DOUBLE,
    type1=STRING,
    type2=STRING,
    picture=STRING,
    games=ArrayType(STRING),
    change_id=LONG,
)
SILVER_IDENTITIES_SCHEMA = struct_type(
    **VERSION_FIELDS, id=LONG, name=STRING, change_id=LONG
)

DIM_TYPE_SCHEMA = struct_type(type_id=LONG, type1=STRING, type2=STRING)
DIM_PICTURE_SCHEMA = struct_type(picture_id=LONG, picture=STRING)
DIM_IDENTITY_SCHEMA = struct_type(
    identity_id=LONG, **VERSION_FIELDS, id=LONG, name=STRING, change_id=LONG
)
FACT_SCHEMA = struct_type(
    **VERSION_FIELDS, identity_id=LONG, type_id=LONG, picture_id=LONG, **MEASURE_FIELDS
)
UNRESOLVED_SCHEMA = struct_type(
    **VERSION_FIELDS, type1=STRING, type2=STRING, picture=STRING, reason=STRING
)
