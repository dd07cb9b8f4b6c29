"""Schema evolution: versioned schema storage and mapping of JSON keys to column names."""

import json
import re
from collections.abc import Iterable
from itertools import count

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from histmart.model import STRING, struct_type
from histmart.sources.files import FileSystem


class SchemaStore:
    """Stores each version of a schema as a numbered JSON file under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = FileSystem(spark, folder)

    def count(self) -> int:
        return len(self._files.names(self._folder))

    def latest(self) -> StructType | None:
        file_name = max(self._files.names(self._folder), default=None)
        return file_name and StructType.fromJson(
            json.loads(self._files.read_text(f"{self._folder}/{file_name}"))
        )

    def add(self, schema: StructType) -> None:
        self._files.write_text(
            f"{self._folder}/{self.count() + 1:06d}.json", schema.json()
        )


def column_name(key: str, existing_names: Iterable[str]) -> str:
    """Sanitise ``key`` into a column name, adding a numeric suffix to avoid case-insensitive collisions."""
    existing_names = {name.lower() for name in existing_names}
    base_name = re.sub(r"\W", "_", key, flags=re.ASCII) or "_"
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(name for name in candidates if name.lower() not in existing_names)


def to_parquet_compatible(data_type: DataType, rename: bool = True) -> DataType:
    """Make ``data_type`` Parquet-compatible by adding a placeholder field to empty structs.

    With ``rename``, field names are also sanitised. A field's name depends only on the preceding
    fields, so it is stable when the type is widened.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(to_parquet_compatible(data_type.elementType, rename))
    if not isinstance(data_type, StructType):
        return data_type
    fields: dict[str, DataType] = {}
    for field in data_type or struct_type(no_fields_yet=STRING):
        fields[column_name(field.name, fields) if rename else field.name] = (
            to_parquet_compatible(field.dataType, rename)
        )
    return struct_type(**fields)
