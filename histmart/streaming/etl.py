"""End-to-end ETL from the landing folder to the star schema, as a single stream or one stream per table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from histmart.model import VERSION_KEY
from histmart.plans.silver import flatten_attributes, project_identities
from histmart.runtime import cached, run_concurrently
from histmart.sources.files import FileSystem
from histmart.sources.landing import Landing
from histmart.sources.scratch import scratch_scope
from histmart.sources.tables import Batch, to_tombstones, commit_in_order
from histmart.streaming import bronze, gold, silver
from histmart.streaming.bronze import DEFAULT_OPTIONS, BronzeOptions
from histmart.streaming.job import StreamJob
from histmart.warehouse import History, Warehouse


def landing_to_star(
    landing: Landing,
    warehouse: Warehouse,
    options: BronzeOptions = DEFAULT_OPTIONS,
    on_progress: Callable[[Batch, str], None] = lambda batch, layer: None,
) -> StreamJob:
    """Build the job that loads each batch of landing files through bronze, silver and gold.

    Downstream layers read what bronze committed for the batch, so an interrupted run resumes at
    the first table without that commit. ``on_progress`` is called as a batch completes each of
    'bronze', 'dimensions' and 'facts'.
    """
    bronze_job = bronze.landing_to_bronze(landing, warehouse, options)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        propagate_repairs(warehouse)
        bronze_job.step(batch_df, batch)
        on_progress(batch, "bronze")
        _propagate_to_star(warehouse, batch, partial(on_progress, batch))

    return StreamJob(bronze_job.source, warehouse.checkpoint("etl"), process_batch)


def propagate_repairs(warehouse: Warehouse) -> None:
    """Apply pending history amendments, including deletions, to the star schema.

    Remaining members keep their surrogate keys. If interrupted, rerun this or the ETL to finish.
    """
    marker_dir = f"{warehouse.root}/carried_repairs"
    fs = FileSystem(warehouse.spark, warehouse.root)
    for history in (warehouse.attributes, warehouse.identities):
        applied_batches = set(fs.names(marker_dir))
        for batch in history.versions.amendments():
            if str(batch) not in applied_batches:
                with scratch_scope(warehouse.spark):
                    _propagate_to_star(warehouse, batch)
                fs.write_text(f"{marker_dir}/{batch}", "")


def _propagate_to_star(
    warehouse: Warehouse,
    batch: Batch,
    on_progress: Callable[[str], None] = lambda layer: None,
) -> None:
    """Propagate the history changes committed in ``batch`` to silver, the dimensions and the fact table."""
    star = warehouse.star
    history_tables = (warehouse.attributes.versions, warehouse.identities.versions)
    attribute_changes, identity_changes = (
        table.changes(batch, with_deletions=True) for table in history_tables
    )
    is_upsert = "change_kind is distinct from 'delete'"
    versions = flatten_attributes(attribute_changes.filter(is_upsert))
    identities = project_identities(identity_changes.filter(is_upsert))

    def build_tombstones(changes_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        return to_tombstones(
            changes_df.select(*VERSION_KEY, "change_id").join(
                upserts_df, list(VERSION_KEY), "left_anti"
            )
        )

    def build_silver_changes(changes_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        return (
            upserts_df.unionByName(
                build_tombstones(changes_df, upserts_df), allowMissingColumns=True
            )
            if batch.is_amendment
            else upserts_df
        )

    silver_writes = {
        warehouse.silver_attributes: build_silver_changes(attribute_changes, versions),
        warehouse.silver_identities: build_silver_changes(identity_changes, identities),
    }
    run_concurrently(
        warehouse.spark,
        partial(commit_in_order, silver_writes, batch),
        partial(gold.load_types, star, versions, batch),
        partial(gold.load_pictures, star, versions, batch),
        partial(gold.load_identities, star, identities, batch),
    )
    on_progress("dimensions")

    # To preserve referential integrity, insert new members before loading facts and delete old ones after.
    deleted_members = (
        build_tombstones(identity_changes, identities.filter("name is not null"))
        if batch.is_amendment
        else None
    )
    changed_keys = (attribute_changes if batch.is_amendment else versions).select(
        *VERSION_KEY
    )
    changed_keys = changed_keys.union(identity_changes.select(*VERSION_KEY))
    gold.load_facts(
        star, warehouse.silver_attributes, changed_keys, batch, leaving=deleted_members
    )
    if deleted_members is not None:
        star.identities.commit(deleted_members, batch._replace(number=batch.number + 1))
    on_progress("facts")


class FreeRunningLayers:
    """Context manager that concurrently runs an independent stream for each of the eight tables.

    Each stream consumes its upstream tables' committed changes, so a slow table delays only its
    dependents. Readers never see a partial commit or a fact with missing dimension members.
    Load a warehouse with either this class or :func:`landing_to_star`, not both.
    """

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        options: BronzeOptions = DEFAULT_OPTIONS,
        interval: str = "1 minute",
    ):
        versions = warehouse.silver_attributes.stream()
        self._jobs = {
            **_build_bronze_jobs(landing, warehouse, options),
            "silver_attributes": silver.attributes_to_silver(
                warehouse.attributes.versions.stream(), warehouse
            ),
            "silver_identities": silver.identities_to_silver(
                warehouse.identities.versions.stream(), warehouse
            ),
            "gold_identities": gold.identities_to_gold(
                warehouse.silver_identities.stream(), warehouse
            ),
            "gold_types": gold.types_to_gold(versions, warehouse),
            "gold_pictures": gold.pictures_to_gold(versions, warehouse),
            "gold_facts": gold.facts_to_gold(warehouse),
        }
        self._interval = interval
        self.streams: dict[str, StreamingQuery] = {}

    def __enter__(self) -> "FreeRunningLayers":
        try:
            for name, job in self._jobs.items():
                self.streams[name] = job.start(self._interval)
        except BaseException:
            self.stop()
            raise
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def catch_up(self, layer: str = "") -> None:
        """Block until the streams in ``layer`` (default: all layers) have processed all available input."""
        for name, query in self.streams.items():
            if name.startswith(layer):
                query.processAllAvailable()

    def stop(self) -> None:
        for query in self.streams.values():
            query.stop()


def _build_bronze_jobs(
    landing: Landing, warehouse: Warehouse, options: BronzeOptions
) -> dict[str, StreamJob]:
    """Build one job per history, or a single job for both if they share an evolving schema."""
    if bronze.is_evolving(warehouse, options):
        return {"bronze": bronze.landing_to_bronze(landing, warehouse, options)}
    sightings = bronze.parse_lines(landing.stream(), warehouse, options)
    return {
        "bronze_attributes": _build_history_job(
            sightings, warehouse, warehouse.attributes, options
        ),
        "bronze_identities": _build_history_job(
            sightings, warehouse, warehouse.identities, options
        ),
    }


def _build_history_job(
    sightings: DataFrame, warehouse: Warehouse, history: History, options: BronzeOptions
) -> StreamJob:
    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            if history is warehouse.identities:
                bronze.quarantine_lines(warehouse, batch_df, batch, options)
            bronze.merge_history(
                history, batch_df.filter("flaw is null"), batch, options
            )

    projected_df = sightings.select(
        *VERSION_KEY, "precedence", "source", "flaw", *history.values
    )
    return StreamJob(
        projected_df, warehouse.checkpoint(f"bronze_{history.side}"), merge_batch
    )
