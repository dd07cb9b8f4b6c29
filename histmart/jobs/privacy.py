"""Mask or erase personal data in stored tables, or rekey the tables with salted identifiers.

Masking and erasure restate their tables, so that neither a table nor its change stream serves the old
rows, and then purge the superseded files. Only files written in the same run are removed. Paths from
earlier runs are returned for the storage owner to delete. Run these jobs once the streams have
caught up and are stopped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.privacy import (
    MASKED_ID,
    hash_identifier,
    masked_identity_columns,
    masked_member_columns,
)
from histmart.operators.skew import lookup_join
from histmart.runtime import run_concurrently, create_local_df
from histmart.sources.documents import parse_creature_fields
from histmart.sources.files import FileSystem
from histmart.sources.scratch import save, scratch_scope, stage
from histmart.sources.tables import Batch, Table, commit_in_order
from histmart.streaming.bronze import redact_erased_bodies
from histmart.streaming.etl import propagate_repairs
from histmart.warehouse import Warehouse


def _rewrite_and_purge(
    warehouse: Warehouse, rewrites: dict[Table, DataFrame]
) -> list[str]:
    tables = [table for table in rewrites if table.exists()]
    run_concurrently(
        warehouse.spark, *(partial(table.restate, rewrites[table]) for table in tables)
    )
    return [
        folder for table in tables for folder in table.purge()
    ] + warehouse.superseded_stars()


def mask_all_identities(warehouse: Warehouse) -> list[str]:
    """Mask every identity in all layers. Keys and validity intervals are preserved, so facts still join."""
    propagate_repairs(warehouse)
    rewrites = {
        table: table.read().withColumns(masked_columns)
        for table, masked_columns in (
            *(
                (table, masked_identity_columns())
                for table in warehouse.identities.own_tables().values()
            ),
            (warehouse.unusable_lines, {"body": F.expr("string(null)")}),
            (warehouse.silver_identities, masked_member_columns()),
            (warehouse.star.identities, masked_member_columns()),
        )
    }
    return _rewrite_and_purge(warehouse, rewrites)


def process_erasure_requests(
    warehouse: Warehouse, requests: DataFrame, salt: str = ""
) -> list[str]:
    """Process erasure ``requests`` (request_id, id), and write a receipt for each new one.

    The creatures' identity versions are deleted. Their dimension members are masked instead, so
    that their facts stay usable. Their identifiers are recorded so that later snapshots cannot restore them.
    """
    propagate_repairs(warehouse)
    history = warehouse.identities.versions
    dimension = warehouse.star.identities
    batch = Batch.once()
    with scratch_scope(warehouse.spark):
        requests = requests.select(
            "request_id", hash_identifier(F.col("id"), salt).alias("identifier")
        )
        erased_keys = stage(
            requests.filter("identifier is not null").select("identifier").distinct()
        )

        pii_tables = (
            *warehouse.identities.own_tables().values(),
            warehouse.evolved_lines,
            warehouse.silver_identities,
        )
        rewrites = {
            table: lookup_join(table.read(), erased_keys, ["identifier"], "left_anti")
            for table in pii_tables
        }
        members = lookup_join(
            dimension.read(),
            erased_keys.withColumn("is_erased", F.lit(True)),
            ["identifier"],
        )
        rewrites[dimension] = members.withColumns(
            {
                name: F.when(F.col("is_erased"), mask).otherwise(F.col(name))
                for name, mask in masked_member_columns().items()
            }
        )
        lines = parse_creature_fields(warehouse.unusable_lines.read(), "id")
        lines = lines.withColumn("identifier", hash_identifier(F.col("id"), salt))
        rewrites[warehouse.unusable_lines] = redact_erased_bodies(lines, erased_keys)

        # Write receipts first, while the affected rows can still be counted. A rerun keeps existing receipts.
        new_receipts = requests.join(
            warehouse.erasure_receipts.read(), "request_id", "left_anti"
        )
        for table, count_col in (
            (history, "versions_deleted"),
            (dimension, "members_masked"),
        ):
            counts = (
                table.read(near=erased_keys)
                .groupBy("identifier")
                .agg(F.count("*").alias(count_col))
            )
            new_receipts = lookup_join(new_receipts, counts, ["identifier"]).fillna(
                0, [count_col]
            )
        folders = [
            folder for table in rewrites for folder in table.folders()
        ] + warehouse.superseded_stars()
        cleanup_table = warehouse.erasure_leftovers
        erasure_id = F.when(F.col("identifier").isNotNull(), batch.origin)
        writes = {
            warehouse.erased: erased_keys.subtract(warehouse.erased.read()),
            cleanup_table: create_local_df(
                warehouse.spark,
                [(batch.origin, folder) for folder in folders],
                cleanup_table.schema,
            ),
            warehouse.erasure_receipts: new_receipts.withColumn("erasure", erasure_id),
        }
        commit_in_order(writes, batch)
        return _rewrite_and_purge(warehouse, rewrites)


def read_erasure_receipts(warehouse: Warehouse) -> DataFrame:
    """Return the erasure receipts, with ``is_pending`` set while any ``folders`` holding the old rows still exist."""
    fs = FileSystem(warehouse.spark, warehouse.root)
    cleanup_table = warehouse.erasure_leftovers
    pending_rows = [
        row for row in cleanup_table.read().collect() if fs.exists(row.folder)
    ]
    pending_df = create_local_df(warehouse.spark, pending_rows, cleanup_table.schema)
    folders = pending_df.groupBy("erasure").agg(
        F.sort_array(F.collect_list("folder")).alias("folders")
    )
    receipts = lookup_join(
        warehouse.erasure_receipts.read(), folders, ["erasure"]
    ).drop("erasure")
    return receipts.withColumn("is_pending", F.col("folders").isNotNull())


def rekey_histories(
    attributes: DataFrame, identities: DataFrame, salt: str, target: Warehouse
) -> DataFrame:
    """Write both histories' versions to ``target`` under salted identifiers.

    The new key is derived from the id in an identifier's latest unmasked version. Versions without a
    new key, and the old-to-new key map, are written to the target's restricted area. Returns the
    map, with version counts for each old identifier.
    """
    all_versions = attributes.selectExpr(
        "identifier", "true as is_attribute"
    ).unionByName(
        identities.selectExpr(
            "identifier", "false as is_attribute", "valid_from", "id"
        ),
        allowMissingColumns=True,
    )
    latest_unmasked_id = F.max_by(
        "id", F.when(F.col("id") != MASKED_ID, F.col("valid_from"))
    )
    key_map = all_versions.groupBy("identifier").agg(
        hash_identifier(latest_unmasked_id, salt).alias("new_identifier"),
        F.count_if("is_attribute").alias("attribute_versions"),
        F.count_if(~F.col("is_attribute")).alias("identity_versions"),
    )
    folder = f"{target.root}/restricted/rekey"
    key_map = save(key_map, f"{folder}/key_map")

    writes = []
    for history, versions in (
        (target.attributes, attributes),
        (target.identities, identities),
    ):
        joined = lookup_join(
            versions, key_map.select("identifier", "new_identifier"), ["identifier"]
        )
        rekeyed = joined.filter("new_identifier is not null").withColumn(
            "identifier", F.col("new_identifier")
        )
        unmapped = joined.filter("new_identifier is null").drop("new_identifier")
        writes += [
            partial(history.versions.commit, rekeyed),
            partial(save, unmapped, f"{folder}/left_{history.side}"),
        ]
    run_concurrently(target.spark, *writes)
    return key_map
