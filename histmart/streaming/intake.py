"""Stream the landing folder into a table of parsed lines, without history tracking."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.model import DOCUMENT_FIELDS, BOOLEAN, STRING, TIMESTAMP, struct_type
from histmart.sources.documents import parse_creatures
from histmart.sources.landing import Landing
from histmart.sources.tables import Table
from histmart.streaming.job import StreamJob

TYPED_LINE_SCHEMA = struct_type(
    file_path=STRING,
    stamp_time=TIMESTAMP,
    is_document=BOOLEAN,
    **DOCUMENT_FIELDS,
    rescued_data=STRING,
    malformed_text=STRING,
)


class LandingLoader:
    """Ingests each input line once into ``lines`` under ``folder``, parsing documents into typed columns."""

    def __init__(self, landing: Landing, folder: str):
        self._landing = landing
        self._folder = folder
        self.lines = Table(landing.spark, f"{folder}/lines", TYPED_LINE_SCHEMA)

    def all_files(self) -> StreamJob:
        """Build the job that ingests every file, skipping blank lines."""
        return self._job(self._landing.stream().filter("trim(body) != ''"))

    def new_files(self, started_at: datetime | None = None) -> StreamJob:
        """Build the job that skips the backlog and ingests every line of files modified since its first start."""
        return self._job(
            self._landing.without_backlog(self._folder, started_at).stream()
        )

    def _job(self, lines: DataFrame) -> StreamJob:
        parsed_df = parse_creatures(lines).withColumn(
            "malformed_text", F.expr("if(is_document, null, body)")
        )
        return StreamJob(
            parsed_df.select(*TYPED_LINE_SCHEMA.names),
            f"{self._folder}/checkpoint",
            self.lines.commit,
        )
