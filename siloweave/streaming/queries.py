"""Entry points that run the streaming jobs over all available files in an export folder.

Reuse the same ``state_dir`` to resume from the checkpoint and process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from siloweave.plans.activity import ActivityRules
from siloweave.plans.inputs import load_watermarks
from siloweave.sinks.warehouse import FolderWarehouse
from siloweave.sources.exports import ExportReader
from siloweave.storage import join_path, new_scratch_path
from siloweave.streaming import activity


def activity_stream_sync(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Copy qualifying rows from incoming log files to the activity table."""
    exports = ExportReader(spark, data_dir)
    warehouse = FolderWarehouse(
        spark, state_dir or new_scratch_path(spark, "warehouse")
    )
    users = warehouse.erasures.without_erased(exports["users"], "id")
    job = activity.build_activity_copy_job(
        exports.stream("users_actions_log"),
        load_watermarks(exports),
        ActivityRules(exports["users_actions"], users),
        warehouse.activity,
        join_path(warehouse.root, "checkpoint"),
    )
    return job.catch_up()


def stream_daily_module_usage(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily action counts per installation and module."""
    exports = ExportReader(spark, data_dir)
    log = exports.stream("users_actions_log")
    path = state_dir or new_scratch_path(spark, "module-usage")
    return activity.build_daily_module_usage_job(
        log, exports["users_actions"], path
    ).catch_up()


def stream_user_last_seen(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's first and latest activity."""
    log = ExportReader(spark, data_dir).stream("users_actions_log")
    return activity.build_last_seen_job(
        log, state_dir or new_scratch_path(spark, "last-seen")
    ).catch_up()


def stream_session_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's session count and time spent in the application."""
    log = ExportReader(spark, data_dir).stream("users_actions_log")
    return activity.build_session_totals_job(
        log, state_dir or new_scratch_path(spark, "sessions")
    ).catch_up()


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a user performs 20 or more actions within a clock minute."""
    log = ExportReader(spark, data_dir).stream("users_actions_log")
    return activity.build_burst_alerts_job(
        log, state_dir or new_scratch_path(spark, "bursts")
    ).catch_up()
