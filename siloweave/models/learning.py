"""The two MLlib learners that the models share."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from siloweave.session import concurrently
from siloweave.storage import materialize

_ROWS_PER_TASK = 25_000
_MAX_TASKS = 20_000


def fit_logistic_regression(
    examples: DataFrame, key: Sequence[str], features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression, and return its prediction as an expression over ``features``.

    ``features`` are SQL expressions. Without examples of both outcomes the prediction is constant.
    """
    values = [expr(f"double({feature})") for feature in features]
    table = examples.select(*key, array(*values), col(label).cast("double"))
    table = materialize(table.toDF(*key, "features", "label"), "examples")
    total, positive = table.selectExpr("count(*)", "count_if(label = 1)").first()
    if positive in (0, total):
        return lit((positive + 1) / (total + 2))

    training = _repartition_deterministically(table, key, total)
    training = training.withColumn("features", array_to_vector(col("features")))
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-5).fit(training)
    terms = (value * float(weight) for value, weight in zip(values, model.coefficients))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def cluster_profiles(
    profiles: DataFrame, axes: Column, clusters: int, starts: int = 1
) -> DataFrame:
    """Replace the map column ``weights`` by a ``cluster``, from 0, found by k-means.

    ``axes`` is the array of the map keys to measure distance along. An absent key weighs 0.
    Equal profiles are fitted as one point, weighted by their number. K-means can settle in a poor
    optimum, so the best of several ``starts`` is kept.
    """
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.drop("weights").withColumn("cluster", lit(0))

    point = expr("transform(axes, axis -> coalesce(weights[axis], 0D))")
    profiles = profiles.withColumn("axes", axes).withColumn("profile", point)
    profiles = materialize(profiles.drop("axes", "weights"), "points")
    distinct = materialize(profiles.groupBy("profile").count(), "distinct-points")
    as_vector = {"profile": array_to_vector(col("profile"))}
    training = _repartition_deterministically(
        distinct, ["profile"], distinct.count()
    ).withColumns(as_vector)

    def fit(seed: int) -> KMeansModel:
        learner = KMeans(k=clusters, seed=seed, maxIter=50, tol=1e-3, weightCol="count")
        return (
            learner.setFeaturesCol("profile").setPredictionCol("cluster").fit(training)
        )

    def shortfall(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    model = min(concurrently(profiles.sparkSession, fit, range(starts)), key=shortfall)
    return model.transform(profiles.withColumns(as_vector)).drop("profile")


def _repartition_deterministically(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Lay rows out by key, so that a fit does not depend on files or on the cluster's size."""
    tasks = min(math.ceil(row_count / _ROWS_PER_TASK), _MAX_TASKS)
    return rows.repartition(tasks, *key).sortWithinPartitions(*key)
