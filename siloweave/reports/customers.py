"""Application usage reports for customer organizations.

Log rows are pre-aggregated per user before joining to users to avoid skew: a service account with
a third of the log contributes only a few rows to the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    row_number,
    when,
    year,
)

from siloweave.functions.text import normalize_name
from siloweave.functions.times import truncate_to_period
from siloweave.operators.idsets import AggregateSpec, count_distinct_ids
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.plans.accounts import consolidate_organizations
from siloweave.plans.activity import (
    ActivityRules,
    select_user_attributes,
    is_on_or_after,
)
from siloweave.plans.research import select_group_attributes, compute_group_sizes
from siloweave.schema import (
    ACTION_KEY,
    GROUP_KEY,
    INSTALLATION_COL,
    ORGANIZATION_KEY,
    RECORD_TABLES,
    STAFF_ORGANIZATION_ID,
    USER_KEY,
)
from siloweave.storage import materialize


def aggregate_customer_usage(
    log: DataFrame,
    rules: ActivityRules,
    group_cols: Sequence[str],
    **aggregates: AggregateSpec
) -> DataFrame:
    """Count qualifying ``actions`` per user and ``group_cols``, adding the user's ``organization_id``.

    ``group_cols`` may include log columns and the action's ``appmod_id``.
    """
    events = lookup_join(
        log.filter(is_on_or_after(rules.start)), rules.shown("appmod_id"), ACTION_KEY
    )
    counts = count_distinct_ids(
        events, [*USER_KEY, *group_cols], "actions", **aggregates
    )
    return counts.join(rules.customers("organization_id"), USER_KEY)


def aggregate_user_activity(log: DataFrame) -> DataFrame:
    """Return each user's unfiltered ``actions`` count and ``last_activity`` timestamp."""
    return count_distinct_ids(log, USER_KEY, "actions", last_activity=(F.max, "date"))


def compute_monthly_usage(log: DataFrame, rules: ActivityRules) -> DataFrame:
    """Count actions, active users, active days and distinct actions per organization and month."""
    group_cols = [*ORGANIZATION_KEY, "month"]
    usage = aggregate_customer_usage(
        log.withColumn("month", truncate_to_period("date", "month")),
        rules,
        ["month", "action_id"],
        days=(bit_or, expr("shiftleft(1L, day(date))")),
    )
    user_and_action_totals = usage.groupingSets(
        [[*group_cols, "user_id"], [*group_cols, "action_id"]],
        *group_cols,
        "user_id",
        "action_id",
    ).agg(F.sum("actions").alias("uses"), bit_or("days").alias("days"))
    user_action_count = when(col("user_id").isNotNull(), col("uses"))
    return user_and_action_totals.groupBy(group_cols).agg(
        F.sum(user_action_count).alias("actions"),
        count("user_id").alias("active_users"),
        bit_count(bit_or("days")).cast("bigint").alias("active_days"),
        count("action_id").alias("distinct_actions"),
        (F.max(user_action_count) / F.sum(user_action_count)).alias(
            "busiest_user_share"
        ),
    )


def compute_quarterly_change(log: DataFrame, rules: ActivityRules) -> DataFrame:
    """Compute quarter-over-quarter growth in actions per organization, including drops to zero."""
    quarter_key = [*ORGANIZATION_KEY, "quarter"]
    log_with_quarter = log.withColumn("quarter", truncate_to_period("date", "quarter"))
    usage = aggregate_customer_usage(log_with_quarter, rules, ["quarter"])
    quarterly_totals = materialize(
        usage.groupBy(quarter_key).agg(F.sum("actions").alias("actions")), "quarters"
    )
    previous_totals = quarterly_totals.selectExpr(
        *ORGANIZATION_KEY,
        "add_months(quarter, 3) AS quarter",
        "actions AS previous_actions",
    ).filter(col("quarter") <= quarterly_totals.agg(F.max("quarter")).scalar())
    return (
        quarterly_totals.join(previous_totals, quarter_key, "full")
        .fillna(0, ["actions", "previous_actions"])
        .withColumn(
            "growth", expr("try_divide(actions - previous_actions, previous_actions)")
        )
    )


def compute_country_rollup(
    log: DataFrame, rules: ActivityRules, organizations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate usage by country and year, with country subtotals and a grand total."""
    org_countries = consolidate_organizations(
        organizations, countries.filter("name IS NOT NULL")
    )
    org_countries = org_countries.select(
        *ORGANIZATION_KEY, normalize_name("country").alias("country")
    )
    user_countries = lookup_join(
        rules.customers("organization_id"),
        materialize_if_large(org_countries),
        ORGANIZATION_KEY,
    )
    usage = aggregate_customer_usage(
        log.withColumn("year", year("date")), rules, ["year"]
    )
    level_expr = "IF(country IS NULL, 'total', IF(year IS NULL, 'country', 'year'))"
    # Each user belongs to one organization, so distinct user counts are additive across organizations.
    return (
        usage.join(user_countries.drop("organization_id"), USER_KEY)
        .groupingSets(
            [
                [*ORGANIZATION_KEY, *dimensions]
                for dimensions in (["country", "year"], ["country"], [])
            ],
            *ORGANIZATION_KEY,
            "country",
            "year",
        )
        .agg(
            F.sum("actions").alias("actions"), count_distinct("user_id").alias("users")
        )
        .groupBy(expr(level_expr).alias("level"), "country", "year")
        .agg(
            F.sum("actions").alias("actions"),
            F.sum("users").alias("active_users"),
            count("*").alias("active_organizations"),
        )
    )


def module_adoption(
    log: DataFrame, rules: ActivityRules, modules: DataFrame
) -> DataFrame:
    """Compute the share of each installation's active customer users who used each module."""
    module_key = [INSTALLATION_COL, "appmod_id"]
    usage = aggregate_customer_usage(
        log, rules, ["appmod_id"], first_used=(F.min, "date")
    )
    totals = usage.groupingSets([module_key, [INSTALLATION_COL]], *module_key).agg(
        (grouping("appmod_id") == 1).alias("is_overall"),
        F.sum("actions").alias("actions"),
        count_distinct("user_id").alias("user_count"),
        F.min("first_used").alias("first_used"),
    )
    totals = materialize(totals, "module-totals")
    installation_totals = totals.filter("is_overall").selectExpr(
        INSTALLATION_COL, "user_count AS all_users"
    )
    return (
        modules.selectExpr(INSTALLATION_COL, "id AS appmod_id", "name AS appmod")
        .join(installation_totals, INSTALLATION_COL)
        .join(totals, module_key, "left")
        .fillna(0, ["actions", "user_count"])
        .selectExpr(
            *module_key,
            "appmod",
            "actions",
            "user_count",
            "first_used",
            "user_count / all_users AS adoption",
        )
    )


def get_top_actions(log: DataFrame, rules: ActivityRules, top_n: int = 5) -> DataFrame:
    """Return each organization's ``top_n`` most used actions.

    Each window partition holds at most one row per action in the catalog.
    """
    org_window = Window.partitionBy(ORGANIZATION_KEY)
    position = row_number().over(org_window.orderBy(desc("uses"), "action_id"))
    share = col("uses") / F.sum("uses").over(org_window)
    top_actions = (
        aggregate_customer_usage(log, rules, ["action_id"])
        .groupBy(*ORGANIZATION_KEY, "action_id")
        .agg(F.sum("actions").alias("uses"))
        .withColumns({"position": position, "share": share})
        .filter(col("position") <= top_n)
    )
    return top_actions.join(
        rules.shown(col("name").alias("action")), ACTION_KEY
    ).select(*ORGANIZATION_KEY, "position", "action_id", "action", "uses", "share")


def organization_overview(
    organizations: DataFrame,
    users: DataFrame,
    groups: DataFrame,
    records: DataFrame,
    log: DataFrame,
    staff_organization: int = STAFF_ORGANIZATION_ID,
) -> DataFrame:
    """Return one row per customer organization with user, research record and activity metrics."""
    user_stats = (
        select_user_attributes(users, "organization_id", "active", "is_adminisrator")
        .join(aggregate_user_activity(log), USER_KEY, "left")
        .groupBy(ORGANIZATION_KEY)
        .agg(
            expr("count(*) AS user_count"),
            expr("count_if(active = 1) AS enabled_users"),
            expr("count_if(is_adminisrator = 1) AS admins"),
            expr("sum(actions) AS actions"),
            expr("max(last_activity) AS last_activity"),
        )
    )
    research_stats = (
        select_group_attributes(groups, "organization_id")
        .join(compute_group_sizes(records), GROUP_KEY, "left")
        .groupBy(ORGANIZATION_KEY)
        .agg(
            count("*").alias("group_count"),
            *[F.sum(table).alias(table) for table in RECORD_TABLES],
        )
    )
    count_cols = [
        "user_count",
        "enabled_users",
        "admins",
        "group_count",
        *RECORD_TABLES,
        "actions",
    ]
    return (
        organizations.filter(col("id") != staff_organization)
        .selectExpr(INSTALLATION_COL, "id AS organization_id", "name AS organization")
        .join(user_stats, ORGANIZATION_KEY, "left")
        .join(research_stats, ORGANIZATION_KEY, "left")
        .fillna(0, count_cols)
        .select(*ORGANIZATION_KEY, "organization", *count_cols, "last_activity")
    )
