"""Bronze: merge sightings into separate attribute and identity histories."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.functions.privacy import masked_identity_columns
from histmart.functions.times import query_timestamp
from histmart.model import VERSION_KEY
from histmart.operators.skew import latest_per_key, lookup_join
from histmart.operators.versions import merge_scd2, merge_scd1
from histmart.plans import sightings as sighting_plans
from histmart.plans.inference import evolve_schema
from histmart.runtime import cached, run_concurrently
from histmart.sources.landing import Landing
from histmart.sources.tables import Batch, commit_in_order
from histmart.streaming.job import BatchHandler, StreamJob, for_each_batch_no
from histmart.warehouse import History, Warehouse


@dataclass(frozen=True)
class BronzeOptions:
    """Options for merging sightings into the history tables.

    ``pseudonymise`` masks personal data before it is written, and overwrites every stored version
    of each incoming creature. It may change between runs; already masked data stays masked.
    With ``null_blind``, a change from or to null does not create a new version. ``salt`` is used to
    derive the identifier and must never change for a warehouse. ``rescue_nested`` also rescues values
    inside arrays and structs that do not match the schema.

    ``evolve_from`` enables schema evolution: it is the initial stored schema, extended whenever a
    batch contains unknown keys. Evolution stays enabled once a warehouse has a stored schema.
    """

    pseudonymise: bool = False
    null_blind: bool = False
    salt: str = ""
    rescue_nested: bool = False
    evolve_from: StructType | None = None


DEFAULT_OPTIONS = BronzeOptions()


def merge_history(
    history: History,
    sightings: DataFrame,
    batch: Batch,
    options: BronzeOptions = DEFAULT_OPTIONS,
) -> None:
    """Merge one batch of sightings into ``history``, quarantining invalid, late and conflicting rows."""
    if history.versions.has(batch):
        return
    should_mask = options.pseudonymise and history.side == "identity"
    sightings = filter_suppressed_sightings(history, sightings)
    if should_mask:
        sightings = sightings.withColumns(masked_identity_columns()).to(
            sightings.schema
        )
    columns = [*VERSION_KEY, "source", *history.values]
    valid_df = sightings.filter("flaw is null").select(*columns, "precedence")
    identifiers = valid_df.select("identifier")
    if should_mask:
        # The heads table holds unmasked values. Truncate it; it is rebuilt when a merge next needs it.
        if history.heads.has(history.versions.last_write()):
            history.heads.restate(history.heads.read().limit(0))
        merged_df = merge_scd1(
            history.versions.read(near=identifiers), valid_df, history.tracked
        )
    else:
        merged_df = merge_scd2(
            _read_latest_versions(history, identifiers),
            valid_df,
            history.tracked,
            options.null_blind,
        )

    is_rejected = "outcome in ('late', 'conflict')"
    invalid_df = sightings.filter("flaw is not null").selectExpr(
        "flaw as reason", *columns
    )
    rejected_df = merged_df.filter(is_rejected).withColumnRenamed("outcome", "reason")
    changes_df = merged_df.filter(f"not {is_rejected}").withColumns(
        {
            "modified_at": query_timestamp(),
            "change_kind": F.expr("if(outcome = 'opened', 'insert', 'update')"),
        }
    )
    # Commit the quarantine first: once the history has the batch, a retry would see all its sightings as late.
    quarantine_df = invalid_df.unionByName(rejected_df, allowMissingColumns=True).hint(
        "rebalance"
    )
    writes = {history.quarantine: quarantine_df, history.versions: changes_df}
    commit_in_order(
        (
            writes
            if should_mask
            else writes | {history.heads: changes_df.filter("is_current")}
        ),
        batch,
    )


def filter_suppressed_sightings(history: History, sightings: DataFrame) -> DataFrame:
    """Drop ``sightings`` whose day was withdrawn or whose identifier was erased from ``history``."""
    if history.withdrawn_days.exists():
        dated_df = sightings.withColumn("day", F.to_date("valid_from"))
        sightings = lookup_join(
            dated_df, history.withdrawn_days.read(), ["day"], "left_anti"
        ).drop("day")
    if history.erased and history.erased.exists():
        sightings = lookup_join(
            sightings, history.erased.read(), ["identifier"], "left_anti"
        )
    return sightings


def _read_latest_versions(history: History, identifiers: DataFrame) -> DataFrame:
    """Return the latest version of at least these identifiers, possibly with some superseded versions.

    The full history is read only if the heads table is stale, i.e. after a write other than a merge.
    """
    last_write = history.versions.last_write()
    if last_write and not history.heads.has(last_write):
        history.heads.rewrite(
            latest_per_key(history.versions.read(), ["identifier"], "valid_from"),
            last_write,
        )
    return history.heads.log(near=identifiers).select(
        *VERSION_KEY, "is_current", *history.values
    )


def quarantine_lines(
    warehouse: Warehouse, sightings: DataFrame, batch: Batch, options: BronzeOptions
) -> None:
    """Quarantine invalid input lines. Raw text cannot be masked, so it is omitted when pseudonymising."""
    invalid_df = sightings.filter("flaw is not null").selectExpr(
        "flaw as reason",
        "source as file_path",
        "identifier",
        "string(null) as body" if options.pseudonymise else "precedence as body",
    )
    if warehouse.erased.exists():
        invalid_df = redact_erased_bodies(invalid_df, warehouse.erased.read())
    warehouse.unusable_lines.commit(invalid_df.hint("rebalance"), batch)


def redact_erased_bodies(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """Set ``body`` to null where the identifier is in ``erased``, or is null and so cannot be ruled out."""
    flagged_df = lookup_join(
        lines, erased.withColumn("is_erased", F.lit(True)), ["identifier"]
    )
    return flagged_df.withColumn(
        "body", F.expr("if(identifier is null or is_erased, null, body)")
    ).drop("is_erased")


def is_evolving(warehouse: Warehouse, options: BronzeOptions) -> bool:
    return options.evolve_from is not None or warehouse.schemas.count() > 0


def parse_lines(
    lines: DataFrame, warehouse: Warehouse, options: BronzeOptions
) -> DataFrame:
    """Parse input lines into sightings. The raw text is retained only in the ``precedence`` column."""
    sightings = sighting_plans.from_lines(
        lines, options.salt, warehouse.document_schema, options.rescue_nested
    )
    return sightings.drop("body", "file_path", "modified_at")


def landing_to_bronze(
    landing: Landing, warehouse: Warehouse, options: BronzeOptions = DEFAULT_OPTIONS
) -> StreamJob:
    """Build the job that loads both histories from the landing folder."""
    lines = landing.stream()
    checkpoint = warehouse.checkpoint("bronze")
    if is_evolving(warehouse, options):
        return StreamJob(
            lines, checkpoint, partial(_load_evolving, warehouse, options=options)
        )
    return StreamJob(
        parse_lines(lines, warehouse, options),
        checkpoint,
        partial(_load, warehouse, options=options),
    )


def _load(
    warehouse: Warehouse,
    sightings: DataFrame,
    batch: Batch,
    options: BronzeOptions,
    *more_steps: BatchHandler,
) -> None:
    """Merge one batch of sightings into both histories, caching it so the input is parsed only once."""
    with cached(sightings):
        # Run this first to materialise the cache; otherwise each concurrent job would parse the lines itself.
        quarantine_lines(warehouse, sightings, batch, options)
        valid_df = sightings.filter("flaw is null")
        batch_metadata = {
            "batch_no": F.lit(batch.number),
            "is_masked": F.lit(options.pseudonymise),
        }
        files_df = (
            valid_df.select("file_uri", "stamp_time")
            .distinct()
            .withColumns(batch_metadata)
        )
        valid_df = sighting_plans.prune_unused_precedence(valid_df)
        run_concurrently(
            warehouse.spark,
            partial(merge_history, warehouse.attributes, valid_df, batch, options),
            partial(merge_history, warehouse.identities, valid_df, batch, options),
            partial(warehouse.loaded_files.commit, files_df, batch),
            *(partial(step, valid_df, batch) for step in more_steps),
        )


def _load_evolving(
    warehouse: Warehouse, lines: DataFrame, batch: Batch, options: BronzeOptions
) -> None:
    """Evolve the schema for a batch, then load it. New top-level fields are written to ``evolved_lines``.

    The schema is saved before any row that needs it, so a retried batch reuses it without adding a version.
    """
    if not warehouse.schemas.count():
        warehouse.schemas.add(options.evolve_from)
    stored_schema = warehouse.schemas.latest()
    schema = evolve_schema(stored_schema, lines)
    if schema != stored_schema:
        warehouse.schemas.add(schema)
    warehouse.use_schema(schema)

    def write_evolved_fields(sightings: DataFrame, batch: Batch) -> None:
        rescued_keys = (
            F.coalesce(F.json_object_keys(name), F.array())
            for name in ("rescued_data", "rescued_identity")
        )
        evolved_df = latest_per_key(
            filter_suppressed_sightings(warehouse.identities, sightings),
            VERSION_KEY,
            "precedence",
        ).withColumns(
            {
                "schema_version": F.lit(warehouse.schemas.count() - 1),
                "misfit_keys": F.concat(*rescued_keys),
            }
        )
        warehouse.evolved_lines.commit(evolved_df, batch)

    _load(
        warehouse,
        parse_lines(lines, warehouse, options),
        batch,
        options,
        write_evolved_fields,
    )


def snapshots_to_history(
    snapshots: DataFrame,
    history: History,
    checkpoint: str,
    options: BronzeOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Build the job that loads one history from a stream of typed snapshot rows."""
    sightings = sighting_plans.from_snapshots(snapshots, options.salt)
    projected_df = sightings.select(
        "batch_no", *VERSION_KEY, "precedence", "source", "flaw", *history.values
    )
    return StreamJob(
        projected_df,
        checkpoint,
        for_each_batch_no(partial(merge_history, history, options=options)),
    )
