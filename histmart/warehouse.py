"""Storage layout of the bronze, silver and gold tables under one root directory."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from histmart import model
from histmart.model import STRING, VERSION_KEY, struct_type
from histmart.sources.documents import DECLARED_SCHEMA, column_types
from histmart.sources.files import FileSystem
from histmart.sources.schemas import SchemaStore
from histmart.sources.tables import Table

_CHANGE_KEY = ("change_id",)


@dataclass(frozen=True)
class History:
    """A bronze history table, its quarantine table, and its value and change-tracking columns.

    ``heads`` stores a copy of each identifier's latest version, which is all a merge needs to read.
    Sightings from ``withdrawn_days`` or with ``erased`` identifiers are not ingested.
    """

    side: str
    versions: Table
    heads: Table
    quarantine: Table
    values: Collection[str]
    tracked: Collection[str]
    withdrawn_days: Table
    erased: Table | None = None

    def own_tables(self) -> dict[str, Table]:
        return {
            "versions": self.versions,
            "heads": self.heads,
            "quarantine": self.quarantine,
        }

    def copy_at(self, base_dir: str) -> "History":
        """Return an empty history under ``base_dir`` with the same configuration."""
        return replace(
            self,
            **{
                name: replace(table, path=f"{base_dir}/{name}")
                for name, table in self.own_tables().items()
            },
        )


class StarFrames(NamedTuple):
    """The fact and dimension DataFrames of a star schema."""

    facts: DataFrame
    types: DataFrame
    pictures: DataFrame
    identities: DataFrame


class Star:
    """The gold star schema: three dimensions, a fact table, and versions with unresolved dimension members."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.types = Table(
            spark, f"{path}/dim_type", model.DIM_TYPE_SCHEMA, surrogate_key="type_id"
        )
        self.pictures = Table(
            spark,
            f"{path}/dim_picture",
            model.DIM_PICTURE_SCHEMA,
            surrogate_key="picture_id",
        )
        self.identities = Table(
            spark,
            f"{path}/dim_identity",
            model.DIM_IDENTITY_SCHEMA,
            VERSION_KEY,
            _CHANGE_KEY,
            surrogate_key="identity_id",
        )
        self.facts = Table(
            spark, f"{path}/fact_creature", model.FACT_SCHEMA, VERSION_KEY
        )
        self.unresolved = Table(
            spark, f"{path}/unresolved", model.UNRESOLVED_SCHEMA, VERSION_KEY
        )

    def read(self) -> StarFrames:
        """Read the four tables. Fact files are listed first to preserve referential integrity during a load."""
        return StarFrames(
            self.facts.read(),
            self.types.read(),
            self.pictures.read(),
            self.identities.read(),
        )


class Warehouse:
    """All tables under ``root``. Personal data upstream of gold is stored under ``restricted``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.withdrawn_days = Table(
            spark, f"{root}/withdrawn_days", struct_type(day=DateType())
        )
        self.erased = Table(
            spark, f"{root}/restricted/erased", struct_type(identifier=STRING)
        )
        self.attributes = History(
            "attribute",
            Table(
                spark,
                f"{root}/bronze/attributes",
                model.ATTRIBUTE_HISTORY_SCHEMA,
                VERSION_KEY,
            ),
            Table(
                spark,
                f"{root}/bronze/attribute_heads",
                model.ATTRIBUTE_HISTORY_SCHEMA,
                ["identifier"],
            ),
            Table(
                spark,
                f"{root}/quarantine/attributes",
                model.ATTRIBUTE_QUARANTINE_SCHEMA,
            ),
            values=tuple(model.ATTRIBUTE_VALUE_FIELDS),
            tracked=tuple(model.ATTRIBUTE_FIELDS),
            withdrawn_days=self.withdrawn_days,
        )
        self.identities = History(
            "identity",
            Table(
                spark,
                f"{root}/restricted/bronze/identities",
                model.IDENTITY_HISTORY_SCHEMA,
                VERSION_KEY,
            ),
            Table(
                spark,
                f"{root}/restricted/bronze/identity_heads",
                model.IDENTITY_HISTORY_SCHEMA,
                ["identifier"],
            ),
            Table(
                spark,
                f"{root}/restricted/quarantine/identities",
                model.IDENTITY_QUARANTINE_SCHEMA,
            ),
            values=tuple(model.IDENTITY_VALUE_FIELDS),
            tracked=tuple(model.IDENTITY_FIELDS),
            withdrawn_days=self.withdrawn_days,
            erased=self.erased,
        )
        self.loaded_files = Table(
            spark, f"{root}/loaded_files", model.LOADED_FILE_SCHEMA
        )
        self.unusable_lines = Table(
            spark, f"{root}/restricted/quarantine/lines", model.LINE_QUARANTINE_SCHEMA
        )
        self.erasure_receipts = Table(
            spark, f"{root}/erasure_receipts", model.ERASURE_RECEIPT_SCHEMA
        )
        self.erasure_leftovers = Table(
            spark,
            f"{root}/erasure_leftovers",
            struct_type(erasure=STRING, folder=STRING),
        )
        # These two are written only when the ETL runs with schema evolution.
        self.schemas = SchemaStore(spark, f"{root}/schemas")
        self.evolved_lines = Table(
            spark, f"{root}/restricted/bronze/evolved_lines", model.EVOLVED_LINE_SCHEMA
        )
        self.use_schema(self.schemas.latest() or DECLARED_SCHEMA)
        self.silver_attributes = Table(
            spark,
            f"{root}/silver/attributes",
            model.SILVER_ATTRIBUTES_SCHEMA,
            VERSION_KEY,
            _CHANGE_KEY,
        )
        self.silver_identities = Table(
            spark,
            f"{root}/restricted/silver/identities",
            model.SILVER_IDENTITIES_SCHEMA,
            VERSION_KEY,
            _CHANGE_KEY,
        )
        self.star = Star(spark, self._generation(self._latest_generation()))

    def use_schema(self, schema: StructType) -> None:
        """Use ``schema`` for subsequent document reads and apply its column types to the bronze tables."""
        self.document_schema, types = schema, column_types(schema)
        for history in (self.attributes, self.identities):
            for table in history.own_tables().values():
                table.schema = struct_type(
                    **{
                        field.name: types.get(field.name, field.dataType)
                        for field in table.schema
                    }
                )
        added_fields = {
            name: data_type
            for name, data_type in types.items()
            if name not in model.DOCUMENT_FIELDS
        }
        self.evolved_lines.schema = StructType(
            [*model.EVOLVED_LINE_SCHEMA, *struct_type(**added_fields)]
        )

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def tables(self) -> dict[str, Table]:
        """Return the eight bronze, silver and gold tables, keyed by name."""
        return {
            "bronze_attributes": self.attributes.versions,
            "bronze_identities": self.identities.versions,
            "silver_attributes": self.silver_attributes,
            "silver_identities": self.silver_identities,
            "gold_identities": self.star.identities,
            "gold_types": self.star.types,
            "gold_pictures": self.star.pictures,
            "gold_facts": self.star.facts,
        }

    def draft_star(self) -> Star:
        """Return an empty star schema, hidden from readers until published with :meth:`replace_star`."""
        return Star(self.spark, f"{self.root}/gold/_drafts/{uuid.uuid4().hex}")

    def replace_star(self, draft: Star) -> None:
        """Switch all gold tables to ``draft`` with one rename. The previous generation stays readable."""
        path = self._generation(self._latest_generation() + 1)
        FileSystem(self.spark, self.root).move(draft.path, path)
        self.star = Star(self.spark, path)

    def superseded_stars(self) -> list[str]:
        """Return the paths of superseded gold generations and of drafts left by incomplete rebuilds."""
        drafts_dir = f"{self.root}/gold/_drafts"
        draft_paths = [
            f"{drafts_dir}/{name}"
            for name in FileSystem(self.spark, self.root).names(drafts_dir)
        ]
        return [
            self._generation(generation) for generation in self._generations()[:-1]
        ] + draft_paths

    def _generations(self) -> list[int]:
        names = FileSystem(self.spark, self.root).names(f"{self.root}/gold")
        return sorted(int(name.removeprefix("generation-")) for name in names)

    def _latest_generation(self) -> int:
        return max(self._generations(), default=0)

    def _generation(self, generation: int) -> str:
        return f"{self.root}/gold/generation-{generation}"
