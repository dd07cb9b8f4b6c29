"""Read the landing folder without a declared schema, adding a column for each new top-level key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.model import INT, STRING, TIMESTAMP, struct_type
from histmart.plans.inference import infer_new_fields
from histmart.runtime import create_local_df
from histmart.sources.documents import parse_fields, with_rescued_data
from histmart.sources.landing import Landing
from histmart.sources.schemas import SchemaStore, column_name
from histmart.sources.tables import Batch, Table
from histmart.streaming.job import StreamJob

_BASE_SCHEMA = struct_type(file_path=STRING, stamp_time=TIMESTAMP, rescued_data=STRING)
_FIELD_ORIGIN_SCHEMA = struct_type(
    field_name=STRING, first_batch=INT, schema_version=INT
)

# Metadata and partition column names, which inferred columns must not collide with.
_RESERVED_NAMES = (*_BASE_SCHEMA.names, "area", "commit", "change_kind")


class EvolvingSchemaLoader:
    """Maintains a document table and all versions of its schema under ``folder``.

    A column's type is inferred from the first batch containing its key and never changes. Later
    values of a different type go to ``rescued_data``. The evolved schema is saved before the rows
    that need it, so schema changes never require a stream restart.
    """

    def __init__(self, landing: Landing, folder: str):
        self._landing = landing
        self._folder = folder
        self._schemas = SchemaStore(landing.spark, f"{folder}/schemas")

    def job(self) -> StreamJob:
        lines = self._landing.stream().select("file_path", "stamp_time", "body")
        return StreamJob(lines, f"{self._folder}/checkpoint", self._load)

    def schema(self) -> StructType:
        """Return the latest schema. Each field's metadata holds its JSON key, version and first batch."""
        return self._schemas.latest() or StructType()

    def table(self) -> Table:
        """Return the document table with the latest schema. Columns added later are null in older rows."""
        schema = StructType([*_BASE_SCHEMA, *self.schema()])
        return Table(self._landing.spark, f"{self._folder}/documents", schema)

    def field_report(self) -> DataFrame:
        """Return one row per JSON key: when it first appeared and how many stored documents populate it."""
        schema = self.schema()
        field_metadata = [
            (field.metadata["key"], field.metadata["batch"], field.metadata["version"])
            for field in schema
        ]
        fields_df = create_local_df(
            self._landing.spark, field_metadata, _FIELD_ORIGIN_SCHEMA
        )
        parsed_keys = F.array(
            *(
                F.when(F.col(field.name).isNotNull(), field.metadata["key"])
                for field in schema
            )
        )
        rescued_keys = F.coalesce(F.json_object_keys("rescued_data"), F.array())
        populated_df = (
            self.table()
            .read()
            .select(F.explode(F.concat(parsed_keys, rescued_keys)).alias("field_name"))
        )
        counts_df = populated_df.groupBy("field_name").agg(
            F.count("*").alias("filled_count")
        )
        return fields_df.join(counts_df, "field_name", "left").fillna(
            {"filled_count": 0}
        )

    def _load(self, lines: DataFrame, batch: Batch) -> None:
        schema = self._widen(lines, batch)
        field_types = {field.metadata["key"]: field.dataType for field in schema}
        # Use positional aliases until the final rename, since a JSON key may collide with an input column.
        aliases = [f"field{position}" for position in range(len(schema))]
        documents = with_rescued_data(
            parse_fields(lines, field_types, aliases), field_types
        ).filter("is_document")
        output_df = documents.select(*_BASE_SCHEMA.names, *aliases).toDF(
            *_BASE_SCHEMA.names, *schema.names
        )
        self.table().commit(output_df, batch)

    def _widen(self, lines: DataFrame, batch: Batch) -> StructType:
        schema = self.schema()
        new_fields = infer_new_fields(
            lines, known=[field.metadata["key"] for field in schema]
        )
        if new_fields:
            version = self._schemas.count() + 1
            for key, data_type in sorted(new_fields.items()):
                metadata = {"key": key, "version": version, "batch": batch.number}
                schema.add(
                    column_name(key, [*_RESERVED_NAMES, *schema.names]),
                    data_type,
                    metadata=metadata,
                )
            self._schemas.add(schema)
        return schema
