"""User engagement reports covering onboarding, retention and churn.

The log is first deduplicated to each user's active days or months, so per-user window partitions
hold at most one row per calendar period.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    year,
)

from siloweave.functions.times import (
    truncate_to_day,
    timestamp_lit,
    truncate_to_period,
    seconds_between,
)
from siloweave.operators.joins import lookup_join
from siloweave.operators.ranks import median, cumulative_histogram
from siloweave.plans.accounts import get_action_labels
from siloweave.plans.activity import (
    select_user_attributes,
    filter_customer_users,
    user_events,
)
from siloweave.schema import ACTION_KEY, INSTALLATION_COL, USER_KEY
from siloweave.storage import materialize


def compute_rolling_active_users(
    log: DataFrame, week_days: int = 7, month_days: int = 30
) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each day with activity.

    Each visit adds 1 to the count, then subtracts 1 when it leaves the window or the user returns.
    Running sums of these deltas avoid a distinct count over every rolling window.
    """
    next_visit = lead("day").over(Window.partitionBy(USER_KEY).orderBy("day"))
    visits = (
        user_events(log)
        .select(*USER_KEY, truncate_to_day("date").alias("day"))
        .distinct()
        .withColumn("lasts", least(datediff(next_visit, "day"), lit(month_days)))
        .groupBy(INSTALLATION_COL, "day", "lasts")
        .agg(count("*").alias("users"))
    )
    deltas = visits.selectExpr(
        INSTALLATION_COL,
        f"""stack(3,
            day, users, users, users,
            day + least(lasts, {week_days}), 0L, -users, 0L,
            day + lasts, 0L, 0L, -users
        ) AS (day, daily, weekly, monthly)""",
    )
    cumulative_window = Window.partitionBy(INSTALLATION_COL).orderBy("day")
    return (
        deltas.groupBy(INSTALLATION_COL, "day")
        .agg(
            F.sum("daily").alias("daily_users"),
            F.sum(F.sum("weekly")).over(cumulative_window).alias("weekly_users"),
            F.sum(F.sum("monthly")).over(cumulative_window).alias("monthly_users"),
        )
        .filter("daily_users > 0")
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def get_active_months(log: DataFrame) -> DataFrame:
    """Return one row per user and ``month`` with activity."""
    return (
        user_events(log)
        .select(*USER_KEY, truncate_to_period("date", "month").alias("month"))
        .distinct()
    )


def compute_monthly_lifecycle(log: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned users per installation and month."""
    month_key = [INSTALLATION_COL, "month"]
    previous_active_month = lag("month").over(
        Window.partitionBy(USER_KEY).orderBy("month")
    )
    monthly_counts = (
        get_active_months(log)
        .withColumn("last_active", previous_active_month)
        .groupBy(month_key)
        .agg(
            expr("count(*) AS users"),
            expr("count_if(last_active IS NULL) AS new_users"),
            expr("count_if(add_months(last_active, 1) = month) AS retained_users"),
        )
    )
    monthly_counts = materialize(monthly_counts, "lifecycle")
    previous_counts = monthly_counts.selectExpr(
        INSTALLATION_COL, "add_months(month, 1) AS month", "users AS previous_users"
    ).filter(col("month") <= monthly_counts.agg(F.max("month")).scalar())
    return (
        monthly_counts.join(previous_counts, month_key, "full")
        .fillna(0)
        .selectExpr(
            *month_key,
            "new_users",
            "retained_users",
            "users - new_users - retained_users AS returned_users",
            "previous_users - retained_users AS lost_users",
        )
    )


def compute_cohort_retention(users: DataFrame, log: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of customer accounts, grouped by creation month."""
    customers = filter_customer_users(users).filter("creation_date IS NOT NULL")
    cohort_users = select_user_attributes(
        customers, truncate_to_period("creation_date", "month").alias("cohort_month")
    )
    cohort_sizes = cohort_users.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    month_offset = expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        get_active_months(log)
        .join(cohort_users, USER_KEY)
        .filter("month >= cohort_month")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def compute_onboarding_funnel(
    users: DataFrame, log: DataFrame, actions: DataFrame, types: DataFrame
) -> DataFrame:
    """Count customer accounts reaching each funnel stage, per installation and creation year.

    The stages are first action, write and data transfer. Each must occur strictly after the previous one.
    """
    cohort_key = [INSTALLATION_COL, "year"]
    cohort_users = select_user_attributes(
        filter_customer_users(users).filter("creation_date IS NOT NULL"),
        "creation_date",
    )
    type_labels = get_action_labels(actions, types, "action_type_id", "kind")
    events = lookup_join(user_events(log), type_labels, ACTION_KEY, "left")
    events = events.select(*USER_KEY, "date", "kind")

    activated_users = (
        lookup_join(events, cohort_users, USER_KEY)
        .filter("date >= creation_date")
        .groupBy(*USER_KEY, "creation_date")
        .agg(
            expr("min(date) AS started_at"),
            expr("max(date) FILTER (WHERE kind = 'transfer') AS last_transfer"),
        )
    )
    activated_users = materialize(activated_users, "starters")
    first_writes = (
        lookup_join(events.filter("kind = 'write'"), activated_users, USER_KEY)
        .filter("date > started_at")
        .groupBy(USER_KEY)
        .agg(expr("min(date) AS wrote_at"))
    )
    stage_counts = (
        cohort_users.join(activated_users.drop("creation_date"), USER_KEY, "left")
        .join(first_writes, USER_KEY, "left")
        .groupBy(INSTALLATION_COL, year("creation_date").alias("year"))
        .agg(
            expr("count(*) AS created"),
            expr("count(started_at) AS started"),
            expr("count(wrote_at) AS wrote"),
            expr("count_if(last_transfer > wrote_at) AS transferred"),
        )
    )
    activation_delays = activated_users.withColumns(
        {
            "year": year("creation_date"),
            "wait": seconds_between("creation_date", "started_at"),
        }
    )
    histogram = cumulative_histogram(activation_delays, cohort_key, "wait")
    medians = histogram.groupBy(cohort_key).agg(
        median("wait").alias("median_seconds_to_start")
    )
    return stage_counts.join(medians, cohort_key, "left")


def dormant_accounts(
    users: DataFrame,
    log: DataFrame,
    as_of: datetime,
    idle_threshold: timedelta = timedelta(days=90),
) -> DataFrame:
    """Return enabled customer accounts whose age and inactivity both exceed ``idle_threshold``."""
    cutoff = timestamp_lit(as_of - idle_threshold)
    is_established = col("creation_date").isNull() | (col("creation_date") < cutoff)
    candidates = (
        filter_customer_users(users).filter("active = 1").filter(is_established)
    )
    latest_activity = (
        log.filter(col("date") < timestamp_lit(as_of))
        .groupBy(USER_KEY)
        .agg(F.max("date").alias("last_activity"))
    )
    return (
        select_user_attributes(candidates, "organization_id")
        .join(latest_activity, USER_KEY, "left")
        .filter(col("last_activity").isNull() | (col("last_activity") < cutoff))
        .withColumn(
            "idle_days", datediff(lit(as_of.date()), truncate_to_day("last_activity"))
        )
    )
