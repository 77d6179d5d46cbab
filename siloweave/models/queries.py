"""Entry points that run the models on a directory of exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siloweave.models import churn, forecast, tastes, unusual_accounts
from siloweave.plans.inputs import load_action_modules, read_activity_log
from siloweave.sources.exports import ExportReader


def user_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 10, 1)
) -> DataFrame:
    """Predict the churn probability of each recently active user."""
    return churn.predict_churn(read_activity_log(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by their share of activity in each module."""
    reader = ExportReader(spark, data_dir)
    return tastes.segment_users(
        reader["users_actions_log"], load_action_modules(reader)
    )


def action_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Recommend five untried actions to each user, based on the activity of similar users."""
    reader = ExportReader(spark, data_dir)
    return tastes.recommend_actions(
        reader["users_actions_log"], reader["users_actions"], cutoff
    )


def installation_load_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 10, 3)
) -> DataFrame:
    """Forecast each installation's log volume for the next twelve weeks."""
    return forecast.forecast_weekly_volume(read_activity_log(spark, data_dir), cutoff)


def unusual_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that behave like scripts, shared logins or unflagged staff accounts."""
    reader = ExportReader(spark, data_dir)
    return unusual_accounts.score_account_anomalies(
        reader["users_actions_log"], reader["users"], reader["users_actions"]
    )
