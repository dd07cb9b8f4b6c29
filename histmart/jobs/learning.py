"""Models that impute missing catalogue values and cluster creatures.

Each model is trained on one row per creature and saved to a folder, from which it is loaded to score
new rows. Creatures whose id is divisible by five are held out to evaluate the supervised models.
"""

import json
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.functions import creatures
from histmart.operators.skew import lookup_join
from histmart.sources.files import FileSystem
from histmart.sources.scratch import save


def assign_train_test_split(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``subset``: 'fill' for rows with a null label, otherwise 'test' or 'train'."""
    subset_sql = f"case when {label_col} is null then 'fill' when id % 5 = 0 then 'test' else 'train' end"
    return df.withColumn("subset", F.expr(subset_sql))


@dataclass(frozen=True)
class _SavedModel:
    spark: SparkSession
    folder: str

    def test_report(self) -> dict:
        """Return the model's evaluation metrics on the held-out test set."""
        return self._read("test_report")

    def _report(self, predictions: DataFrame, **metrics: Column) -> None:
        report = predictions.agg(
            F.count("*").alias("test_rows"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        self._write("test_report", report.first().asDict())

    def _write(self, name: str, content: dict) -> None:
        FileSystem(self.spark, self.folder).write_text(
            f"{self.folder}/{name}.json", json.dumps(content, indent=2)
        )

    def _read(self, name: str) -> dict:
        return json.loads(
            FileSystem(self.spark, self.folder).read_text(f"{self.folder}/{name}.json")
        )


class ExperienceModel(_SavedModel):
    """A linear regression model that predicts base experience from stats and size."""

    # Sizes span orders of magnitude, so they are log-transformed. Missing values are treated as 0.
    FEATURES = {
        "stat_total": "zeroifnull(aggregate(stats.base_stat, 0D, (total, stat) -> total + zeroifnull(stat)))",
        "stats_known": "double(zeroifnull(array_size(array_compact(stats.base_stat))))",
        "log_height": "log1p(greatest(height, 0))",
        "log_weight": "log1p(greatest(weight, 0))",
    }

    def train(self, df: DataFrame) -> None:
        """Fit on the 'train' rows, save the weights, and report the mean absolute error on the 'test' rows."""
        feature_exprs = (f"{sql} as {name}" for name, sql in self.FEATURES.items())
        train_df = df.filter("subset = 'train'").selectExpr(
            *feature_exprs, "double(base_experience) as label"
        )
        weights = {"intercept": None}
        if not train_df.isEmpty():
            vectors = VectorAssembler(
                inputCols=list(self.FEATURES), outputCol="features"
            ).transform(train_df)
            # Slight regularisation keeps the normal equations solvable when a feature is constant.
            model = LinearRegression(solver="normal", regParam=1e-9).fit(vectors)
            weights = {
                "intercept": model.intercept,
                **dict(zip(self.FEATURES, model.coefficients)),
            }
        self._write("weights", weights)
        mae = F.avg(F.abs(F.col("predicted") - F.col("base_experience")))
        self._report(self.score(df.filter("subset = 'test'")), mean_absolute_error=mae)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, which is null only if the training set was empty."""
        weights = self._read("weights")
        intercept = F.lit(weights.pop("intercept")).cast("double")
        terms = (
            F.expr(self.FEATURES[name]) * weight for name, weight in weights.items()
        )
        return df.withColumn("predicted", sum(terms, intercept))


class TypeModel(_SavedModel):
    """A naive Bayes classifier that predicts a creature's primary type from its move names.

    The model is stored as two tables, so neither the moves nor the types have to fit in memory.
    """

    SMOOTHING = 0.5

    def train(self, df: DataFrame) -> None:
        """Fit on the 'train' rows, save the tables, and report the accuracy on the 'test' rows."""
        train_df = df.filter("subset = 'train'")
        move_counts = (
            train_df.select("type1", _explode_moves()).groupBy("move", "type1").count()
        )
        move_counts = save(move_counts, f"{self.folder}/moves")
        vocab_size = move_counts.agg(F.count_distinct("move") + 1).scalar()
        type_stats = train_df.groupBy("type1").agg(
            F.log(F.count("*")).alias("prior"), F.sum(_move_count()).alias("move_total")
        )
        unseen_log_prob = F.log(
            self.SMOOTHING / (F.col("move_total") + self.SMOOTHING * vocab_size)
        )
        save(
            type_stats.select("type1", "prior", unseen_log_prob.alias("unseen_move")),
            f"{self.folder}/types",
        )
        accuracy = F.avg((F.col("predicted") == F.col("type1")).cast("double"))
        self._report(self.score(df.filter("subset = 'test'")), accuracy=accuracy)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``: the most probable type seen with any of the moves, or else the most frequent type."""
        move_counts, type_stats = (
            self.spark.read.parquet(f"{self.folder}/{name}")
            for name in ("moves", "types")
        )
        moves = df.select("id", _move_count().alias("move_total"), _explode_moves())
        evidence = lookup_join(moves, move_counts, ["move"], "inner").groupBy(
            "id", "move_total", "type1"
        )
        evidence = evidence.agg(
            F.sum(F.log1p(F.col("count") / self.SMOOTHING)).alias("evidence")
        )
        joint_log_prob = F.expr("prior + move_total * unseen_move + evidence")
        predictions = (
            lookup_join(evidence, type_stats, ["type1"])
            .groupBy("id")
            .agg(_top_scoring_type(joint_log_prob).alias("predicted"))
        )
        most_frequent_type = type_stats.agg(_top_scoring_type(F.col("prior"))).scalar()
        return df.join(predictions, "id", "left").withColumn(
            "predicted", F.coalesce("predicted", most_frequent_type)
        )


def _move_names() -> Column:
    return F.array_distinct(F.array_compact("moves.name"))


def _explode_moves() -> Column:
    return F.explode(_move_names()).alias("move")


def _move_count() -> Column:
    return F.zeroifnull(F.array_size(_move_names()))


def _top_scoring_type(score: Column) -> Column:
    return F.min_by("type1", F.struct(-score, "type1"))


def cluster_by_stats(
    df: DataFrame, dimension_path: str, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster the creatures that have all six stats, and write the centroids to ``dimension_path``.

    Returns every id with its cluster (``group_no``) and its ``distance`` from that cluster's centroid.
    """
    stat_names = creatures.STAT_NAMES
    points = df.selectExpr(
        "id",
        *(
            f"double(get(filter(stats, stat -> stat.name = '{name}'), 0).base_stat) as {name}"
            for name in stat_names
        ),
    )
    is_complete = " and ".join(f"{name} is not null" for name in stat_names)
    vectors = VectorAssembler(
        inputCols=list(stat_names), outputCol="features"
    ).transform(points.filter(is_complete))
    # Spark's k-means fails unless it has as many distinct points as clusters, and at least two.
    num_clusters = vectors.select(*stat_names).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered = vectors.withColumn("group_no", F.lit(0))
    else:
        clustered = (
            KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="group_no")
            .fit(vectors)
            .transform(vectors)
        )

    centroids = clustered.groupBy("group_no").agg(
        F.count("*").alias("creature_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in stat_names),
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in stat_names
    )
    assignments = lookup_join(
        clustered, save(centroids, dimension_path), ["group_no"]
    ).selectExpr("id", "group_no", f"sqrt({squared_distance_sql}) as distance")
    return assignments.unionByName(
        points.filter(f"not ({is_complete})").select("id"), allowMissingColumns=True
    )
