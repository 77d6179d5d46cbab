"""SCD Type 2 history of each user's organization, role and flags, with activity per version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lag,
    lead,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from siloweave.operators.idsets import count_distinct_ids
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.operators.stacking import conform_to_schema
from siloweave.plans.accounts import USER_COLUMNS
from siloweave.plans.activity import user_events
from siloweave.schema import (
    BIGINT,
    INSTALLATION_COL,
    INT,
    TEXT,
    TIME,
    USER_KEY,
    columns,
)
from siloweave.sinks.tables import Table
from siloweave.sinks.warehouse import Warehouse

TRACKED_COLUMNS = columns(
    organization_id=BIGINT,
    user_role=TEXT,
    admin=INT,
    active=INT,
    create_rg=INT,
    varieties=INT,
)
_USER_HISTORY_SCHEMA = StructType(
    [
        *columns(installation_id=BIGINT, user_id=BIGINT, version=INT),
        *TRACKED_COLUMNS,
        *columns(valid_from=TIME, valid_to=TIME, last_listed=TIME),
    ]
)


def get_user_history_table(warehouse: Warehouse) -> Table:
    """Return the history table, one row per user version (consecutive unchanged snapshots)."""
    return warehouse.table("user_history", _USER_HISTORY_SCHEMA)


def merge_user_snapshots(table: Table, snapshots_df: DataFrame) -> DataFrame:
    """Merge user snapshots, timestamped by ``refreshed_at``, into the history table and return it.

    The merge is incremental, so earlier snapshots are not needed. Snapshots at or before an
    installation's last merged refresh are ignored, and an installation with no new snapshot keeps
    its open versions.
    """
    history_df = table.read()
    watermarks_df = materialize_if_large(
        history_df.groupBy(INSTALLATION_COL).agg(
            F.max("last_listed").alias("merged_to")
        )
    )
    updates_df = (
        lookup_join(snapshots_df, watermarks_df, [INSTALLATION_COL], "left")
        .filter("merged_to IS NULL OR refreshed_at > merged_to")
        .selectExpr(
            INSTALLATION_COL,
            *(
                f"{USER_COLUMNS[name]} AS {name}"
                for name in ("user_id", *TRACKED_COLUMNS.names)
            ),
            "refreshed_at AS valid_from",
            "refreshed_at AS last_listed",
        )
    )
    refresh_key = [INSTALLATION_COL, "last_listed"]
    refreshes_df = (
        watermarks_df.toDF(*refresh_key)
        .union(updates_df.select(refresh_key))
        .distinct()
    )
    next_refresh = lead("last_listed").over(
        Window.partitionBy(INSTALLATION_COL).orderBy("last_listed")
    )
    refreshes_df = materialize_if_large(
        refreshes_df.withColumn("next_refresh", next_refresh)
    )

    intervals_df = history_df.drop("version").unionByName(
        updates_df.distinct(), allowMissingColumns=True
    )
    user_window = Window.partitionBy(USER_KEY).orderBy("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS.names)
    is_contiguous = lag("valid_to").over(user_window) == col("valid_from")
    is_same_version = is_contiguous & (
        lag(tracked_values).over(user_window) == tracked_values
    )
    versions_df = (
        lookup_join(intervals_df, refreshes_df, refresh_key, "left")
        .withColumn("valid_to", coalesce("valid_to", "next_refresh"))
        .withColumn("opens", when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("opens").over(user_window))
        .groupBy(*USER_KEY, "version", *TRACKED_COLUMNS.names)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.max("last_listed").alias("last_listed"),
        )
    )
    return table.replace(conform_to_schema(versions_df, _USER_HISTORY_SCHEMA))


def add_action_counts(history_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add an ``actions`` column counting the events in each version's validity interval.

    Events before a user's first version count toward that version. The log is pre-aggregated
    between each installation's version boundaries, so only counts are joined to the history,
    however many events a user has.
    """
    boundaries_df = history_df.select(
        INSTALLATION_COL, explode(array("valid_from", "valid_to")).alias("at")
    )
    boundaries_df = materialize_if_large(
        boundaries_df.groupBy(INSTALLATION_COL).agg(collect_set("at").alias("changes"))
    )
    events_df = lookup_join(user_events(log_df), boundaries_df, [INSTALLATION_COL])
    events_df = events_df.withColumn(
        "since", expr("array_max(filter(changes, c -> c <= date))")
    )
    action_counts_df = (
        count_distinct_ids(events_df, [*USER_KEY, "since"], "actions")
        .join(history_df, USER_KEY)
        .filter(
            "(version = 1 OR since >= valid_from) AND (since >= valid_to) IS NOT TRUE"
        )
        .groupBy(*USER_KEY, "version")
        .agg(F.sum("actions").alias("actions"))
    )
    versions_df = history_df.drop("last_listed").join(
        action_counts_df, [*USER_KEY, "version"], "left"
    )
    return versions_df.fillna(0, "actions")
