"""Reports built on the star schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histmart.functions import creatures
from histmart.model import MEASURE_FIELDS
from histmart.operators.skew import latest_per_key, lookup_join, top_n_per_key
from histmart.plans.star import join_dimensions


def get_current_rows(versions: DataFrame) -> DataFrame:
    """Return the current row for each identifier, using the latest valid_from if there are several."""
    return latest_per_key(versions.filter("is_current"), ["identifier"], "valid_from")


def _mean_bmi() -> Column:
    """Compute mean BMI from the decimal sum: Spark's decimal avg keeps only nine places, and double sums are inexact."""
    return F.try_divide(F.sum("bmi").cast("double"), F.count("bmi")).alias("avg_bmi")


def build_current_catalogue(
    facts: DataFrame, types: DataFrame, pictures: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return one denormalised row per current creature, with its name as of the fact and its current name."""
    names = get_current_rows(identities).selectExpr(
        "identifier", "name as current_name"
    )
    catalogue = join_dimensions(
        get_current_rows(facts), types, pictures, identities
    ).join(names, "identifier", "left")
    return catalogue.select(
        "identifier",
        "id",
        "name",
        "current_name",
        "type1",
        "type2",
        "picture",
        *MEASURE_FIELDS,
    )


def build_type_rollup(facts: DataFrame, types: DataFrame) -> DataFrame:
    """Aggregate current creatures by type pair, by primary type and overall."""
    with_types = lookup_join(get_current_rows(facts), types, ["type_id"], "inner")
    totals = with_types.rollup("type1", "type2").agg(
        F.expr(
            "case grouping_id() when 0 then 'pair' when 1 then 'type1' else 'all' end"
        ).alias("grain"),
        F.count("*").alias("creature_count"),
        _mean_bmi(),
        F.avg("weight").alias("avg_weight"),
        F.avg("base_experience").alias("avg_base_experience"),
        F.max("height").alias("max_height"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def get_top_bmi_by_type(
    facts: DataFrame, types: DataFrame, identities: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` current creatures by BMI per type. A creature is ranked under each of its types."""
    with_types = lookup_join(
        get_current_rows(facts).filter("bmi is not null"), types, ["type_id"], "inner"
    )
    exploded = with_types.withColumn(
        "type_name",
        F.expr("explode(array_distinct(array_compact(array(type1, type2))))"),
    )
    ranked = top_n_per_key(
        exploded, ["type_name"], [F.desc("bmi"), F.asc("identifier")], n
    )
    # Only a few members are needed, so filter the dimension with a semi join before the outer join.
    names = identities.join(
        ranked.select("identity_id"), "identity_id", "left_semi"
    ).select("identity_id", "name")
    return lookup_join(ranked, names, ["identity_id"]).select(
        "type_name", "rank_no", "identifier", "name", "bmi"
    )


def compute_monthly_population(facts: DataFrame, types: DataFrame) -> DataFrame:
    """Aggregate creatures by primary type as of each month start that follows a fact's valid_from."""
    next_month_start = F.expr("add_months(trunc(date(valid_from), 'month'), 1)")
    first_month, last_month = facts.agg(
        F.min(next_month_start), F.max(next_month_start)
    ).first()

    def month_start_before(bound_col: str) -> Column:
        """Return the latest month start strictly before ``bound_col``."""
        return F.expr(f"trunc(date({bound_col} - interval '0.000001' second), 'month')")

    month_ranges = facts.filter("valid_to is not null").withColumns(
        {
            "first_month": F.greatest(
                F.add_months(month_start_before("valid_from"), 1), F.lit(first_month)
            ),
            "last_month": F.least(month_start_before("valid_to"), F.lit(last_month)),
        }
    )
    exploded = month_ranges.filter("first_month <= last_month").withColumn(
        "month_start",
        F.expr("explode(sequence(first_month, last_month, interval 1 month))"),
    )
    monthly_facts = lookup_join(
        latest_per_key(exploded, ["identifier", "month_start"], "valid_from"),
        types,
        ["type_id"],
    )
    monthly_totals = monthly_facts.groupBy("month_start", "type1").agg(
        F.count("*").alias("creature_count"),
        F.sum("weight").alias("total_weight"),
        _mean_bmi(),
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("type1").orderBy(month_index).rangeBetween(-1, -1)
    )
    prev_count = F.zeroifnull(F.sum("creature_count").over(prev_month_window))
    return monthly_totals.withColumn(
        "count_change", F.col("creature_count") - prev_count
    )


def compute_game_coverage(latest_records: DataFrame) -> DataFrame:
    """Count each game's creatures, and those whose inclusion in the reports would depend on that game alone."""
    creature_games = latest_records.select(
        F.array_intersect(creatures.games(), creatures.target_games_array()).alias(
            "wanted"
        ),
        F.explode(F.array_distinct(F.array_compact(creatures.games()))).alias("game"),
    )
    counts = creature_games.groupBy(
        "game", F.col("game").isin(*creatures.TARGET_GAMES).alias("is_wanted")
    ).agg(
        F.count("*").alias("creature_count"),
        F.expr("count_if(size(array_remove(wanted, game)) = 0)").alias("swing_count"),
    )
    return counts.withColumn(
        "creature_share",
        F.col("creature_count") / latest_records.agg(F.count("*")).scalar(),
    )
