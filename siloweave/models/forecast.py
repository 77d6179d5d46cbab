"""Weekly log volume forecasts per installation."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    lit,
    percentile,
)

from siloweave.reports.volume import compute_daily_volume
from siloweave.schema import INSTALLATION_COL
from siloweave.storage import materialize

_LOOKBACK_WEEKS = (13, 26, 52)
_BACKTEST_WEEKS = 52
# An estimate whose backtest error is 10% above the best gets about 1/20 of the best one's weight.
_SHARPNESS = 30


def forecast_weekly_volume(
    activity_log: DataFrame, cutoff: date, horizon_weeks: int = 12
) -> DataFrame:
    """Return forecast and actual volume for the ``horizon_weeks`` starting at ``cutoff``.

    The forecast is a weighted ensemble of rolling means and medians over 13, 26 and 52 weeks.
    Medians suit sparse, bursty logs and short windows suit growing ones, so the weights are learned
    from a weekly rolling-origin backtest over the year before the cutoff.
    """
    weekly_window = Window.partitionBy(INSTALLATION_COL).orderBy("week")
    estimates = {}
    for lookback in _LOOKBACK_WEEKS:
        trailing_window = weekly_window.rowsBetween(-lookback, -1)
        estimates[f"mean_{lookback}"] = avg("actual").over(trailing_window)
        estimates[f"median_{lookback}"] = percentile("actual", 0.5).over(
            trailing_window
        )
    future_actuals = collect_list("actual").over(
        weekly_window.rowsBetween(0, horizon_weeks - 1)
    )
    weekly_counts = _count_weekly_rows(
        activity_log, cutoff, -_BACKTEST_WEEKS - max(_LOOKBACK_WEEKS), horizon_weeks - 1
    )
    origins = materialize(
        weekly_counts.withColumns({**estimates, "ahead": future_actuals}),
        "forecast-origins",
    )

    errors = (
        origins.filter(col("week").between(-_BACKTEST_WEEKS, -horizon_weeks))
        .withColumn("outcome", explode("ahead"))
        .selectExpr(
            *[f"coalesce(sum(abs(outcome - {name})), 0) + 1" for name in estimates]
        )
        .first()
    )
    weights = [math.exp(-_SHARPNESS * (error / min(errors) - 1)) for error in errors]
    ensemble = sum(
        col(name) * (weight / sum(weights)) for name, weight in zip(estimates, weights)
    )
    return (
        origins.filter("week = 0")
        .withColumn("forecast", ensemble)
        .selectExpr(INSTALLATION_COL, "forecast", "posexplode(ahead) AS (week, actual)")
        .withColumn("week_start", date_add(lit(cutoff), 7 * col("week")))
        .select(INSTALLATION_COL, "week_start", "actual", "forecast")
    )


def _count_weekly_rows(
    activity_log: DataFrame, cutoff: date, first_week: int, last_week: int
) -> DataFrame:
    """Count rows per week, relative to ``cutoff``, for each installation active before it."""
    return (
        compute_daily_volume(activity_log)
        .groupBy(
            INSTALLATION_COL, floor(datediff("day", lit(cutoff)) / 7).alias("week")
        )
        .agg(F.sum("actions").alias("actions"))
        .groupBy(INSTALLATION_COL)
        .agg(
            expr("map_from_entries(collect_list((week, actions))) AS volume"),
            expr("min(week) < 0 AS has_history"),
        )
        .filter("has_history")
        .selectExpr("*", f"explode(sequence({first_week}L, {last_week}L)) AS week")
        .selectExpr(INSTALLATION_COL, "week", "coalesce(volume[week], 0) AS actual")
    )
