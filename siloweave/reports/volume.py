"""Activity volume and anomaly reports per installation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    hour,
    lead,
    lit,
    stddev_samp,
    weekday,
)

from siloweave.functions.times import truncate_to_day
from siloweave.operators.idsets import count_distinct_ids
from siloweave.plans.activity import is_on_or_after
from siloweave.schema import INSTALLATION_COL, USER_KEY

_HOURS_PER_WEEK = 7 * 24


def compute_weekday_hour_load(log: DataFrame) -> DataFrame:
    """Count actions and users per installation for all 168 hours of the week (Monday = 1)."""
    week_hour = weekday(truncate_to_day("date")) * 24 + hour("date")
    events = log.filter("date IS NOT NULL").withColumn("week_hour", week_hour)
    return (
        count_distinct_ids(events, [*USER_KEY, "week_hour"], "actions")
        .groupBy(INSTALLATION_COL, "week_hour")
        .agg(expr("struct(sum(actions) AS actions, count(user_id) AS users) AS load"))
        .groupBy(INSTALLATION_COL)
        .agg(
            expr("map_from_entries(collect_list((week_hour, load))) AS loads"),
            expr("sum(load.actions) AS total"),
        )
        .selectExpr("*", f"explode(sequence(0, {_HOURS_PER_WEEK - 1})) AS week_hour")
        .selectExpr(
            INSTALLATION_COL,
            "int(week_hour div 24 + 1) AS weekday",
            "week_hour % 24 AS hour",
            "coalesce(loads[week_hour].actions, 0) AS actions",
            "coalesce(loads[week_hour].users, 0) AS user_count",
            "coalesce(loads[week_hour].actions, 0) / total AS share",
        )
    )


def compute_daily_volume(log: DataFrame) -> DataFrame:
    """Count ``actions`` per installation and active ``day`` in the consolidated history."""
    recent_events = log.filter(is_on_or_after()).withColumn(
        "day", truncate_to_day("date")
    )
    return count_distinct_ids(recent_events, [INSTALLATION_COL, "day"], "actions")


def score_volume_anomalies(log: DataFrame, lookback_weeks: int = 8) -> DataFrame:
    """Compute daily volume z-scores against the same weekday in the prior ``lookback_weeks``.

    Missing days are filled with 0, so outages are detected as well as spikes.
    """
    next_day = lead("day").over(Window.partitionBy(INSTALLATION_COL).orderBy("day"))
    daily_volume = (
        compute_daily_volume(log)
        .withColumn("silent_days", coalesce(datediff(next_day, "day") - 1, lit(0)))
        .selectExpr("*", "explode(sequence(0, silent_days)) AS later")
        .selectExpr(
            INSTALLATION_COL,
            "day + later AS day",
            "IF(later = 0, actions, 0) AS actions",
        )
    )
    baseline_window = (
        Window.partitionBy(INSTALLATION_COL, weekday("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    return (
        daily_volume.select(
            "*",
            count("*").over(baseline_window).alias("weeks_seen"),
            avg("actions").over(baseline_window).alias("baseline"),
            stddev_samp("actions").over(baseline_window).alias("spread"),
        )
        .filter(col("weeks_seen") == lookback_weeks)
        .withColumn("score", expr("try_divide(actions - baseline, spread)"))
        .drop("weeks_seen")
    )
