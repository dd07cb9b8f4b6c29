"""Validate and compare typed snapshot rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histmart.functions.states import state_hash, state_struct
from histmart.model import ATTRIBUTE_FIELDS, DOCUMENT_FIELDS, IDENTITY_FIELDS
from histmart.operators.skew import latest_per_key, lookup_join, with_group_aggregates
from histmart.plans import sightings
from histmart.sources.scratch import stage


def sort_out(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and split rows into (accepted, rejected), adding copies, stamp_time, ``verdict`` and winner_id.

    Among valid rows with the same batch, creature and timestamp, the last to arrive is 'ok'. The others
    are 'repeat' if they match it and 'conflict' otherwise. Invalid rows are 'no_id' or 'bad_stamp'.
    """
    rows = sightings.from_snapshots(snapshots)
    # Most rows are valid and unique, so use the keys alone to find those that need a full comparison.
    dedup_keys = ["batch_no", "id", "valid_from"]
    arrivals = rows.groupBy("arrival_id", *dedup_keys, "flaw").agg(
        F.count("*").alias("copies")
    )
    arrivals = with_group_aggregates(
        arrivals, dedup_keys, last_id=F.max("arrival_id"), group_rows=F.sum("copies")
    )
    flagged_ids = arrivals.filter("group_rows > 1 or flaw is not null")
    flagged_ids = stage(
        flagged_ids.selectExpr(
            "arrival_id", "copies", "if(flaw is null, last_id, null) as winner_id"
        )
    )

    clean = lookup_join(rows, flagged_ids, ["arrival_id"], "left_anti")
    clean = clean.selectExpr(
        "*", "1L as copies", "arrival_id as winner_id", "'ok' as verdict"
    )
    flagged = stage(
        latest_per_key(
            lookup_join(rows, flagged_ids, ["arrival_id"], "inner"),
            ["arrival_id"],
            "batch_no",
        )
    )
    winners = flagged.filter("arrival_id = winner_id").select(
        "winner_id", state_struct(DOCUMENT_FIELDS).alias("winner")
    )
    reason = F.when(
        state_struct(DOCUMENT_FIELDS) == F.col("winner"), "repeat"
    ).otherwise(F.expr("coalesce(flaw, 'conflict')"))
    rejected = lookup_join(
        flagged.filter("arrival_id is distinct from winner_id"), winners, ["winner_id"]
    )
    accepted = clean.unionByName(
        flagged.filter("arrival_id = winner_id").withColumn("verdict", F.lit("ok"))
    )

    columns = [
        *snapshots.columns,
        "copies",
        "valid_from as stamp_time",
        "verdict",
        "winner_id",
    ]
    return accepted.selectExpr(*columns), rejected.withColumn(
        "verdict", reason
    ).selectExpr(*columns)


def preview_merge(snapshots: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Return the merge actions that each creature's latest sighting would trigger against ``latest_versions``."""
    state = state_hash(ATTRIBUTE_FIELDS).alias("state")
    target = latest_versions.select(
        "identifier",
        F.struct("valid_from", "weight", "is_current", state).alias("stored"),
    )
    source = sightings.get_latest_sightings(
        snapshots.select("id", "stamp", "arrival_id", "weight", state)
    )
    actions_sql = """case when stored is null then array('insert')
                      when valid_from <= stored.valid_from then array('late')
                      when not stored.is_current then array('insert')
                      when state != stored.state then array('close', 'insert') end"""
    actions = source.join(target, "identifier", "left").withColumn(
        "merge_action", F.explode(F.expr(actions_sql))
    )
    return actions.selectExpr(
        "identifier",
        "merge_action",
        "valid_from as stamp_time",
        "if(merge_action = 'close', stored.valid_from, valid_from) as valid_from",
        "if(merge_action = 'close', stored.weight, weight) as weight",
    )


def compute_monthly_diff(snapshots: DataFrame) -> DataFrame:
    """Find creatures added, removed or changed month over month, skipping months without sightings."""
    with_month = sightings.get_valid_sightings(snapshots).withColumn(
        "month", F.expr("trunc(date(valid_from), 'month')")
    )
    state = F.struct(
        state_hash(ATTRIBUTE_FIELDS).alias("attributes"),
        state_hash(IDENTITY_FIELDS).alias("identity"),
    )
    # Selecting the latest rows sorts each task's entire input, so hash the wide columns first.
    hashed = with_month.select(
        "id", "month", "valid_from", "arrival_id", state.alias("state")
    )
    states = stage(
        latest_per_key(hashed, ["id", "month"], "valid_from", "arrival_id").select(
            "id", "month", "state"
        )
    )

    # In both windows, a partition has at most one row per month.
    month_window = Window.orderBy("month")
    months = (
        states.select("month")
        .distinct()
        .withColumns(
            {
                "month_before": F.lag("month").over(month_window),
                "month_after": F.lead("month").over(month_window),
            }
        )
    )
    id_window = month_window.partitionBy("id")
    with_adjacent = states.join(months, "month").withColumns(
        {
            "before": F.lag(F.struct("month", "state")).over(id_window),
            "next_seen": F.lead("month").over(id_window),
        }
    )
    change_kind_sql = """case when month_before is null then null
                           when before.month is distinct from month_before then 'appeared'
                           when before.state = state then null
                           when before.state.identity = state.identity then 'attributes'
                           when before.state.attributes = state.attributes then 'identity'
                           else 'both' end"""
    removal_sql = "if(next_seen <=> month_after, null, 'vanished')"
    changes = with_adjacent.selectExpr(
        "id",
        f"stack(2, month, {change_kind_sql}, month_after, {removal_sql}) as (month_start, change_kind)",
    )
    return changes.filter("change_kind is not null").select(
        "month_start", "id", "change_kind"
    )


def find_missing_creatures(
    versions: DataFrame, snapshots: DataFrame, days: int = 30
) -> DataFrame:
    """Find creatures with a current version but no sighting within ``days`` of the latest snapshot timestamp."""
    valid_sightings = sightings.get_valid_sightings(snapshots)
    last_seen = valid_sightings.groupBy("identifier").agg(
        F.max("valid_from").alias("last_seen")
    )
    current = (
        versions.filter("is_current")
        .groupBy("identifier")
        .agg(F.max("valid_from").alias("current_from"))
    )
    latest_ts = valid_sightings.agg(F.max("valid_from")).scalar()
    absences = current.join(last_seen, "identifier", "left").withColumn(
        "absence", latest_ts - F.col("last_seen")
    )
    return absences.filter(
        latest_ts.isNotNull()
        & F.expr(f"last_seen is null or absence > interval {days} days")
    ).selectExpr(
        "identifier",
        "current_from",
        "last_seen",
        "int(absence div interval 1 day) as days_absent",
    )
