"""The ETL from end to end."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.functions.states import state_struct
from histmart.jobs import privacy
from histmart.jobs.history import backfill_histories, merge_late_observations
from histmart.jobs.ingest import Ingest
from histmart.jobs.star import rebuild_from_bronze
from histmart.jobs.withdrawal import withdraw_snapshots
from histmart.model import MEASURE_FIELDS, STRING, VERSION_KEY, struct_type
from histmart.plans import reports, sightings
from histmart.plans.star import join_dimensions
from histmart.plans.star_checks import dangling_facts
from histmart.queries.common import (
    attribute_versions,
    identity_versions,
    union_with_labels,
    create_warehouse,
    load_recorded_service,
    replay_landing,
    valid_to_text,
    version_columns,
)
from histmart.runtime import run_concurrently
from histmart.sources.dataset import read_table
from histmart.sources.documents import DECLARED_FIELDS, column_types
from histmart.sources.landing import Landing
from histmart.sources.scratch import new_temp_path
from histmart.sources.tables import Batch, Table
from histmart.streaming.bronze import BronzeOptions
from histmart.streaming.etl import FreeRunningLayers, propagate_repairs, landing_to_star
from histmart.streaming.replay import run_replays
from histmart.warehouse import Star, StarFrames, Warehouse

# The declared fields as they were before the source had pictures from behind.
INITIAL_SCHEMA = struct_type(
    **DECLARED_FIELDS | {"sprites": struct_type(front_default=STRING)}
)
BAD_SNAPSHOT_DAY = date(2024, 7, 11)


class PlannedStop(Exception):
    """Ends a run in the middle of a batch, to rehearse recovery."""


def _read_denormalised_facts(star: Star) -> DataFrame:
    return join_dimensions(*star.read()).select(
        *version_columns(), "id", "name", "type1", "type2", "picture", *MEASURE_FIELDS
    )


def etl_landing_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers on the landed JSON, and read every fact with its members."""
    replay = replay_landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_replays(landing_to_star(replay.landing, warehouse), replay)
    return _read_denormalised_facts(warehouse.star)


def etl_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a warehouse from the past snapshots in one batch run, then let the ETL add the landed JSON."""
    replay = replay_landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    backfill_histories(warehouse, read_table(spark, data_dir, "creature_snapshots"))
    rebuild_from_bronze(warehouse)
    run_replays(landing_to_star(replay.landing, warehouse), replay)
    return _read_denormalised_facts(warehouse.star)


def etl_masking_switch(
    spark: SparkSession, data_dir: str, masked_batch: int = 3
) -> DataFrame:
    """The identity dimension after an ETL that ran with pseudonymisation on for one batch."""
    replay = replay_landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    for batch_no in replay.batch_numbers():
        replay.deliver(batch_no)
        landing_to_star(
            replay.landing,
            warehouse,
            BronzeOptions(pseudonymise=batch_no == masked_batch),
        ).run()
    return warehouse.star.identities.read().select(*version_columns(), "id", "name")


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the ETL off before its second batch's facts, restart it, and count all eight tables."""
    replay = replay_landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    job = landing_to_star(replay.landing, warehouse)
    batch_numbers = replay.batch_numbers()
    for batch_no in batch_numbers:
        replay.deliver(batch_no)
        if batch_no == max(batch_numbers[:2]):
            _run_until_facts(replay.landing, warehouse)
        job.run()
    # A start without new input must change nothing.
    job.run()
    return union_with_labels(
        "table_name",
        **{
            name: _count_table_rows(table) for name, table in warehouse.tables().items()
        },
    )


def _run_until_facts(landing: Landing, warehouse: Warehouse) -> None:
    def stop_after_dimensions(batch: Batch, layer: str) -> None:
        if layer == "dimensions":
            raise PlannedStop(f"batch {batch.number}")

    try:
        landing_to_star(landing, warehouse, on_progress=stop_after_dimensions).run()
    except StreamingQueryException as failure:
        if PlannedStop.__name__ not in str(failure):
            raise
    else:
        raise RuntimeError("the ETL ended without the planned stop")


def _count_table_rows(table: Table) -> DataFrame:
    counts = [F.count("*").alias("row_count")]
    if table.key:
        counts.append(F.count_if("is_current").alias("current_count"))
        counts.append(F.count_distinct("identifier").alias("creature_count"))
    return table.read().agg(*counts)


def etl_free_running_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream per table while files land, checking the star meanwhile; return the final facts."""
    replay = replay_landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    with FreeRunningLayers(
        replay.landing, warehouse, interval="500 milliseconds"
    ) as layers:
        for batch_no in replay.batch_numbers():
            replay.deliver(batch_no)
            if not dangling_facts(*warehouse.star.read()).isEmpty():
                raise RuntimeError("a reader saw a fact before its members")
            layers.catch_up("bronze")
        layers.catch_up()
    return _read_denormalised_facts(warehouse.star)


def etl_evolving_schema(
    spark: SparkSession, data_dir: str, first_schema: StructType = INITIAL_SCHEMA
) -> DataFrame:
    """Run the ETL on a schema that widens, and tell for each attribute version how its line was read."""
    replay = replay_landing(spark, data_dir)
    root = create_warehouse(spark).root
    for batch_no in replay.batch_numbers():
        replay.deliver(batch_no)
        landing_to_star(
            replay.landing,
            Warehouse(spark, root),
            BronzeOptions(evolve_from=first_schema),
        ).run()

    warehouse = Warehouse(spark, root)
    columns = zip(
        warehouse.document_schema.names, column_types(warehouse.document_schema)
    )
    added = F.array(
        [
            F.when(F.col(column).isNotNull(), key)
            for key, column in columns
            if key not in DECLARED_FIELDS
        ]
    )
    lines = warehouse.evolved_lines.changes().select(
        *VERSION_KEY,
        "batch_no",
        "schema_version",
        F.concat_ws(",", F.array_sort(added.cast("array<string>"))).alias(
            "added_fields"
        ),
        F.concat_ws(",", F.array_sort("misfit_keys")).alias("misfit_fields"),
    )
    opened = warehouse.attributes.versions.changes().filter("change_kind = 'insert'")
    back_picture = F.get_json_object(F.to_json("sprites"), "$.back_default").alias(
        "back_picture"
    )
    versions = lines.join(
        opened.select(*VERSION_KEY, "batch_no", back_picture),
        [*VERSION_KEY, "batch_no"],
    )
    facts = join_dimensions(*warehouse.star.read()).select(*VERSION_KEY, "name", "bmi")
    return versions.drop("batch_no").join(facts, list(VERSION_KEY), "left")


def etl_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice late snapshots into a loaded warehouse's history, carry that to the star, and compare its facts."""
    warehouse = create_warehouse(spark)
    run_concurrently(
        spark,
        partial(
            warehouse.attributes.versions.rewrite, attribute_versions(spark, data_dir)
        ),
        partial(
            warehouse.identities.versions.rewrite, identity_versions(spark, data_dir)
        ),
    )
    rebuild_from_bronze(warehouse)
    before = warehouse.star.read()
    merge_late_observations(
        warehouse.attributes,
        sightings.from_snapshots(read_table(spark, data_dir, "creature_snapshots")),
    )
    propagate_repairs(warehouse)
    return _diff_facts(
        before, warehouse.star.read(), compared=["valid_to", "is_current"]
    ).selectExpr(
        *(
            *VERSION_KEY,
            "change_kind",
            "valid_to",
            "is_current",
            "bmi",
            "type1",
            "type2",
            "picture",
            "identity_from",
        ),
        "old.type_id as old_type_id",
        "new.type_id",
        "old.picture_id as old_picture_id",
        "new.picture_id",
    )


def etl_snapshot_withdrawal(
    spark: SparkSession, data_dir: str, day: date = BAD_SNAPSHOT_DAY
) -> DataFrame:
    """Load all snapshots, take those of ``day`` back out, and compare the facts before and after."""
    replay = replay_landing(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_replays(landing_to_star(replay.landing, warehouse), replay)
    before = warehouse.star.read()
    withdraw_snapshots(replay.landing, Warehouse(spark, warehouse.root), day)
    compared = [
        "valid_to",
        "is_current",
        "name",
        "type1",
        "picture",
        "weight",
        "identity_from",
    ]
    return _diff_facts(before, warehouse.star.read(), compared).selectExpr(
        *VERSION_KEY,
        "change_kind",
        *compared,
        "old.identity_id as old_identity_id",
        "new.identity_id",
    )


def _diff_facts(
    before: StarFrames, after: StarFrames, compared: Sequence[str]
) -> DataFrame:
    """Each fact of either star as it last stood, with its ``change_kind`` and its ``old`` and ``new`` form."""

    def described(star: StarFrames, name: str) -> DataFrame:
        facts = join_dimensions(*star).withColumn("valid_to", valid_to_text())
        state = state_struct(compared).alias("state")
        return facts.select(
            *VERSION_KEY, F.struct(state, *facts.drop(*VERSION_KEY).columns).alias(name)
        )

    kind = """case when old is null then 'inserted' when new is null then 'deleted'
                   when old.state = new.state then 'kept' else 'updated' end as change_kind"""
    both = described(before, "old").join(
        described(after, "new"), list(VERSION_KEY), "full"
    )
    return both.withColumn("last", F.coalesce("new", "old")).selectExpr(
        *VERSION_KEY, kind, "last.*", "old", "new"
    )


def etl_lasting_erasure(
    spark: SparkSession, data_dir: str, erase_after_batch: int = 2
) -> DataFrame:
    """Erase creatures between two runs of the ETL, and list the identities that each layer has in the end."""
    replay = replay_landing(spark, data_dir)
    root = create_warehouse(spark).root

    def load(batch_numbers: list[int]) -> None:
        for batch_no in batch_numbers:
            replay.deliver(batch_no)
            landing_to_star(replay.landing, Warehouse(spark, root)).run()

    load(
        [
            batch_no
            for batch_no in replay.batch_numbers()
            if batch_no <= erase_after_batch
        ]
    )
    privacy.process_erasure_requests(
        Warehouse(spark, root), read_table(spark, data_dir, "erasure_requests")
    )
    load(
        [
            batch_no
            for batch_no in replay.batch_numbers()
            if batch_no > erase_after_batch
        ]
    )

    warehouse = Warehouse(spark, root)
    rows = union_with_labels(
        "table_name",
        bronze=warehouse.identities.versions.read(),
        silver=warehouse.silver_identities.read(),
        dimension=warehouse.star.identities.read(),
        fact=join_dimensions(*warehouse.star.read()),
    )
    return rows.select("table_name", *version_columns(), "id", "name")


def crawl_to_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl, land each snapshot, run the ETL on it, and return the creatures that are current."""
    landing = Landing(spark, new_temp_path(spark, "landing"))
    warehouse = create_warehouse(spark)
    ingest = Ingest(
        load_recorded_service(spark, data_dir),
        landing,
        new_temp_path(spark, "ingest"),
        one_per_creature=True,
    )
    etl = landing_to_star(landing, warehouse)
    ingest.fetch(read_table(spark, data_dir, "crawl_runs"))
    for _snapshot in ingest.release():
        etl.run()

    facts, *dimensions = warehouse.star.read()
    counts = facts.groupBy("identifier").agg(F.count("*").alias("fact_count"))
    catalogue = join_dimensions(
        reports.get_current_rows(facts).join(counts, "identifier"), *dimensions
    )
    return catalogue.select(
        "identifier",
        "id",
        "name",
        "valid_from",
        "type1",
        "type2",
        "picture",
        "height",
        "weight",
        "bmi",
        "fact_count",
    )
