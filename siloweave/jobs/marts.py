"""Data marts derived from the activity data for analytical queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_distinct, lit

from siloweave.functions.times import truncate_to_day
from siloweave.operators.idsets import id_bit, id_word, count_set_bits
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.plans.accounts import consolidate_organizations, with_name
from siloweave.plans.activity import (
    activity_tail,
    select_user_attributes,
    filter_visible_actions,
)
from siloweave.schema import (
    ACTIVITY_SCHEMA,
    CATALOG_SOURCE_ID,
    INSTALLATION_COL,
    ORGANIZATION_KEY,
    USER_KEY,
)
from siloweave.sinks.rollups import Rollup, RollupTable

_DAY_KEY = [INSTALLATION_COL, "day"]


def enrich_activity(
    activity_df: DataFrame,
    installations_df: DataFrame,
    users_df: DataFrame,
    organizations_df: DataFrame,
    countries_df: DataFrame,
    actions_df: DataFrame,
    modules_df: DataFrame,
) -> DataFrame:
    """Join distinct activity rows to their dimension names. Actions use the master catalog.

    Users are joined to their organization and country first, so the activity is joined to only one
    large table.
    """
    org_dim_df = consolidate_organizations(organizations_df, countries_df, "left")
    user_dim_df = select_user_attributes(
        users_df, col("name").alias("username"), "organization_id"
    )
    user_dim_df = materialize_if_large(
        lookup_join(
            user_dim_df, materialize_if_large(org_dim_df), ORGANIZATION_KEY, "left"
        )
    )
    catalog_df = filter_visible_actions(actions_df).filter(
        col(INSTALLATION_COL) == CATALOG_SOURCE_ID
    )
    action_dim_df = with_name(catalog_df, modules_df, "appmod_id", "appmod")
    action_dim_df = materialize_if_large(
        action_dim_df.selectExpr("id AS action_id", "name AS action", "appmod")
    )
    installation_dim_df = installations_df.selectExpr(
        f"id AS {INSTALLATION_COL}", "name AS installation"
    )

    enriched_df = lookup_join(
        activity_df.distinct(), user_dim_df, USER_KEY, "left", sample_from=activity_df
    )
    enriched_df = lookup_join(
        enriched_df, action_dim_df, ["action_id"], "left", sample_from=activity_df
    )
    return lookup_join(
        enriched_df,
        installation_dim_df,
        [INSTALLATION_COL],
        "left",
        sample_from=activity_df,
    ).select(
        *ACTIVITY_SCHEMA.names,
        "installation",
        "username",
        "organization_id",
        "organization",
        "country",
        "action",
        "appmod",
    )


def _aggregate_daily_totals(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(_DAY_KEY).agg(
        count_set_bits("bits").alias("actions"),
        count_distinct("user_id").alias("active_users"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


DAILY_USAGE = Rollup(
    key=_DAY_KEY,
    grain=["user_id", "word"],
    measures={"bits": bit_or, "first_load": F.min, "last_load": F.max},
    finish=_aggregate_daily_totals,
    time="day",
)


def merge_daily_usage(path: str, log_df: DataFrame, load_no: int) -> DataFrame:
    """Upsert log rows into the daily usage table at ``path`` and return that table.

    Each day records ``actions``, ``active_users``, and the first and last load that affected it.
    Only affected days are written, and merging the same rows again does not change the counts.
    """
    updates_df = log_df.filter("date IS NOT NULL").select(
        *USER_KEY,
        truncate_to_day("date").alias("day"),
        id_word().alias("word"),
        id_bit().alias("bits"),
        lit(load_no).alias("first_load"),
        lit(load_no).alias("last_load"),
    )
    table = RollupTable(log_df.sparkSession, path, DAILY_USAGE, updates_df.schema)
    table.merge(updates_df)
    return table.read()


def filter_past_watermarks(
    log_df: DataFrame, watermarks: Mapping[int, int]
) -> DataFrame:
    """Return the rows above each watermark, plus all rows of installations without a watermark."""
    no_watermark_df = log_df.filter(~col(INSTALLATION_COL).isin(list(watermarks)))
    return activity_tail(log_df, watermarks).unionByName(no_watermark_df)
