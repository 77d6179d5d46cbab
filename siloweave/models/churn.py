"""Churn prediction for recently active users."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, expr, lit

from siloweave.functions.times import truncate_to_day
from siloweave.models.learning import fit_logistic_regression
from siloweave.plans.activity import user_events
from siloweave.schema import USER_KEY
from siloweave.storage import materialize

# Cap tenure at three years so that placeholder dates in 1970 are not mistaken for long tenure.
_FEATURES = (
    "idle_days",
    "ln(idle_days)",
    "ln(least(tenure_days, 1095))",
    "log1p(days_last_month)",
    "log1p(days_last_quarter)",
    "ln(days_in_lookback)",
    "ln(days_ever)",
)


def predict_churn(
    activity_log: DataFrame,
    cutoff: date,
    lookback_days: int = 180,
    horizon_days: int = 90,
    training_periods: int = 6,
) -> DataFrame:
    """Predict churn for users who were active in the ``lookback_days`` before ``cutoff``.

    ``churned`` is true if the user had no activity in the following ``horizon_days``.
    ``churn_probability`` comes from a model trained on snapshots at earlier cutoffs, whose labels
    were all known by ``cutoff``.
    """
    snapshots = (
        user_events(activity_log)
        .select(
            *USER_KEY,
            datediff(lit(cutoff), truncate_to_day("date")).alias("days_before"),
        )
        .distinct()
        .withColumn("period", explode(lit(list(range(training_periods + 1)))))
        .withColumn("age", col("days_before") - col("period") * horizon_days)
        .filter(col("age") > -horizon_days)
        .groupBy(*USER_KEY, "period")
        .agg(
            expr("min(age) > 0 AS churned"),
            expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            expr("max(age) AS tenure_days"),
            expr("count_if(age BETWEEN 1 AND 30) AS days_last_month"),
            expr("count_if(age BETWEEN 1 AND 90) AS days_last_quarter"),
            expr(f"count_if(age BETWEEN 1 AND {lookback_days}) AS days_in_lookback"),
            expr("count_if(age > 0) AS days_ever"),
        )
        .filter("days_in_lookback > 0")
    )
    snapshots = materialize(snapshots, "churn-snapshots")
    training_df = snapshots.filter("period > 0")
    probability = fit_logistic_regression(
        training_df, [*USER_KEY, "period"], _FEATURES, "churned"
    )
    return snapshots.filter("period = 0").select(
        *USER_KEY, "churned", probability.alias("churn_probability")
    )
