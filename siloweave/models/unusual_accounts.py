"""Detect accounts to exclude from customer usage metrics: scripts, shared logins and staff."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, expr, least, when

from siloweave.functions.text import normalize_name
from siloweave.functions.times import time_bucket_index
from siloweave.models.learning import fit_logistic_regression
from siloweave.operators.idsets import count_distinct_ids
from siloweave.operators.joins import lookup_join
from siloweave.plans.activity import (
    select_action_attributes,
    select_user_attributes,
    user_events,
)
from siloweave.schema import (
    ACTION_KEY,
    INSTALLATION_COL,
    STAFF_ORGANIZATION_ID,
    USER_KEY,
)
from siloweave.storage import materialize

# Scripts have higher action rates than people. Shared logins span more hours and modules per day.
_ANOMALY_SIGNALS = {
    "script_score": ("ln(actions_per_minute)", "ln(busiest_minute)"),
    "shared_score": ("ln(hours_per_day)", "ln(modules_per_day)"),
}
_STAFF_FEATURES = (
    "ln(login_installations)",
    "is_admin",
    "ln(actions)",
    "ln(modules_per_day)",
)

# Z-score of the 95th percentile of a normal distribution.
_Z_95 = 1.645
_MIN_SPREAD = 0.1


def score_account_anomalies(
    log: DataFrame,
    users: DataFrame,
    actions: DataFrame,
    threshold: float = 3.5,
    staff_organization_id: int = STAFF_ORGANIZATION_ID,
) -> DataFrame:
    """Score each account that has timestamped log rows and classify it in ``verdict``.

    Scripts and shared logins are unlabelled, so they are scored with robust z-scores, whose
    location and scale are estimated from percentiles to resist outliers. Staff are labelled, so
    ``staff_probability`` comes from a model trained with the vendor's own accounts as positives.
    A customer account that resembles them is classified as ``unmarked_staff``.
    """
    accounts = (
        build_behavior_features(log, actions)
        .join(_build_identity_features(users), USER_KEY, "left")
        .fillna({"login_installations": 1, "is_admin": False})
        .withColumn("is_staff", col("organization_id") == staff_organization_id)
    )
    accounts = materialize(accounts, "accounts")
    training_df = accounts.filter("is_staff IS NOT NULL")
    staff_probability = fit_logistic_regression(
        training_df, USER_KEY, _STAFF_FEATURES, "is_staff"
    )
    verdict = (
        when(col("is_staff"), "staff")
        .when(col("script_score") >= threshold, "script")
        .when(col("staff_probability") > 0.5, "unmarked_staff")
        .when(col("shared_score") >= threshold, "shared_login")
        .otherwise("ordinary")
    )
    return accounts.withColumns(
        {**_outlier_scores(accounts), "staff_probability": staff_probability}
    ).select(
        *USER_KEY,
        "organization_id",
        "actions",
        "actions_per_minute",
        "hours_per_day",
        "login_installations",
        *_ANOMALY_SIGNALS,
        "staff_probability",
        verdict.alias("verdict"),
    )


def build_behavior_features(log: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute each account's action rates and its active hours and modules per day."""
    events = user_events(log).withColumn(
        "minute", time_bucket_index("date", timedelta(minutes=1))
    )
    minute_counts = count_distinct_ids(events, [*USER_KEY, "minute"], "actions")
    daily_stats = minute_counts.groupBy(*USER_KEY, expr("minute div 1440 AS day")).agg(
        expr("sum(actions) AS actions"),
        expr("count(*) AS minutes"),
        expr("max(actions) AS busiest_minute"),
        expr("bit_count(bit_or(shiftleft(1L, int(minute div 60 % 24)))) AS hours"),
    )
    module_events = lookup_join(
        events, select_action_attributes(actions, "appmod_id"), ACTION_KEY
    )
    module_stats = module_events.groupBy(USER_KEY).agg(
        expr("count(DISTINCT minute div 1440, appmod_id) AS module_days")
    )
    # Smooth with two low-activity pseudo-days so one long day does not flag an account as shared.
    account_stats = daily_stats.groupBy(USER_KEY).agg(
        expr("sum(actions) AS actions"),
        expr("sum(actions) / sum(minutes) AS actions_per_minute"),
        expr("max(busiest_minute) AS busiest_minute"),
        expr("(sum(hours) + 2) / (count(*) + 2) AS hours_per_day"),
        expr("count(*) AS days"),
    )
    return (
        account_stats.join(module_stats, USER_KEY, "left")
        .withColumn(
            "modules_per_day", expr("(coalesce(module_days, 0) + 2) / (days + 2)")
        )
        .drop("module_days", "days")
    )


def _build_identity_features(users: DataFrame) -> DataFrame:
    """Return each account's organization, admin flag and number of installations with its login."""
    login = normalize_name("name").alias("login")
    is_admin = expr("is_adminisrator <=> 1 AS is_admin")
    accounts = select_user_attributes(users, "organization_id", login, is_admin)
    installation_counts = (
        accounts.filter("login != ''")
        .groupBy("login")
        .agg(count_distinct(INSTALLATION_COL).alias("login_installations"))
    )
    return lookup_join(accounts, installation_counts, ["login"], "left").drop("login")


def _outlier_scores(accounts: DataFrame) -> dict[str, Column]:
    """Return the minimum robust z-score per signal group, so a single burst is not flagged."""
    signals = [signal for group in _ANOMALY_SIGNALS.values() for signal in group]
    percentiles_df = accounts.selectExpr(
        *[f"percentile_approx({s}, array(0.5, 0.95))" for s in signals]
    )
    z_scores = {}
    for signal, percentiles in zip(signals, percentiles_df.first()):
        p50, p95 = percentiles or (0.0, 0.0)
        z_scores[signal] = (expr(signal) - p50) / max((p95 - p50) / _Z_95, _MIN_SPREAD)
    return {
        name: least(*map(z_scores.get, group))
        for name, group in _ANOMALY_SIGNALS.items()
    }
