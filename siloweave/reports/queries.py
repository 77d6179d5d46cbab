"""Entry points for running usage reports on a directory of exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siloweave.plans.inputs import (
    load_action_modules,
    read_activity_log,
    load_activity_rules,
)
from siloweave.reports import (
    customers,
    engagement,
    identity,
    navigation,
    research,
    sessions,
    sketches,
    volume,
)
from siloweave.sinks.warehouse import FolderWarehouse
from siloweave.sources.exports import ExportReader

REPORT_DATE = datetime(2023, 1, 1)


def organization_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly actions, active users and active days per customer organization."""
    exports = ExportReader(spark, data_dir)
    return customers.compute_monthly_usage(
        exports["users_actions_log"], load_activity_rules(exports)
    )


def organization_usage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter usage change per customer, including newly inactive ones."""
    exports = ExportReader(spark, data_dir)
    return customers.compute_quarterly_change(
        exports["users_actions_log"], load_activity_rules(exports)
    )


def organization_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts, research data and activity per customer organization."""
    exports = ExportReader(spark, data_dir)
    return customers.organization_overview(
        exports["organizations"],
        exports["users"],
        exports["research_groups"],
        exports["research_records"],
        exports["users_actions_log"],
    )


def country_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer usage by country and year, with subtotals and a grand total."""
    exports = ExportReader(spark, data_dir)
    return customers.compute_country_rollup(
        exports["users_actions_log"],
        load_activity_rules(exports),
        exports["organizations"],
        exports["countries"],
    )


def module_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer users who have used each application module."""
    exports = ExportReader(spark, data_dir)
    modules = exports["application_modules"]
    return customers.module_adoption(
        exports["users_actions_log"], load_activity_rules(exports), modules
    )


def top_actions_per_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most used actions per customer organization."""
    exports = ExportReader(spark, data_dir)
    return customers.get_top_actions(
        exports["users_actions_log"], load_activity_rules(exports)
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 30-day active users per installation."""
    return engagement.compute_rolling_active_users(read_activity_log(spark, data_dir))


def user_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per installation and month."""
    return engagement.compute_monthly_lifecycle(read_activity_log(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates of customer accounts by signup month."""
    exports = ExportReader(spark, data_dir)
    return engagement.compute_cohort_retention(
        exports["users"], exports["users_actions_log"]
    )


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customer accounts that act, write and transfer data, with time to first action."""
    exports = ExportReader(spark, data_dir)
    return engagement.compute_onboarding_funnel(
        exports["users"],
        exports["users_actions_log"],
        exports["users_actions"],
        exports["users_actions_types"],
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Find enabled customer accounts that have been inactive for 90 days."""
    exports = ExportReader(spark, data_dir)
    return engagement.dormant_accounts(
        exports["users"], exports["users_actions_log"], as_of
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity with a 30-minute inactivity timeout."""
    return sessions.user_sessions(read_activity_log(spark, data_dir))


def peak_concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent users per installation and month."""
    return sessions.compute_peak_concurrency(read_activity_log(spark, data_dir))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutive actions."""
    return navigation.action_transitions(read_activity_log(spark, data_dir))


def action_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action's PageRank in its installation's navigation graph."""
    return navigation.compute_action_pagerank(read_activity_log(spark, data_dir))


def frequent_action_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four actions that co-occur on at least 1% of user-days."""
    return navigation.find_frequent_action_sets(read_activity_log(spark, data_dir))


def unused_actions(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Find visible actions that have not been used in their installation for a year."""
    exports = ExportReader(spark, data_dir)
    return navigation.unused_actions(
        exports["users_actions"], exports["users_actions_log"], as_of
    )


def usage_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each installation's load by weekday and hour."""
    return volume.compute_weekday_hour_load(read_activity_log(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's log volume against the same weekday in previous weeks."""
    return volume.score_volume_anomalies(read_activity_log(spark, data_dir))


def cross_installation_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins that exist in multiple installations, with their combined activity."""
    exports = ExportReader(spark, data_dir)
    return identity.find_shared_logins(exports["users"], exports["users_actions_log"])


def organization_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and fuzzy organization name matches across installations."""
    return identity.match_organization_names(
        ExportReader(spark, data_dir)["organizations"]
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster organizations into customers by shared names and logins."""
    exports = ExportReader(spark, data_dir)
    return identity.cluster_customers(exports["organizations"], exports["users"])


def research_group_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of research group sizes."""
    exports = ExportReader(spark, data_dir)
    return research.compute_group_size_distribution(
        exports["research_groups"], exports["research_records"]
    )


def configuration_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage of each configuration key, ignoring case and accents."""
    return research.configuration_key_usage(
        ExportReader(spark, data_dir)["system_configuration"]
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per month, per year and overall from stored monthly sketches."""
    table = FolderWarehouse.fresh(spark).table("user_sketches")
    stored_sketches = table.replace(
        sketches.build_monthly_user_sketches(read_activity_log(spark, data_dir))
    )
    return sketches.estimate_active_users(stored_sketches)


def approx_action_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between a user's consecutive actions."""
    return sketches.estimate_gap_quantiles(read_activity_log(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with a disproportionate estimated share of all log rows."""
    return sketches.find_heavy_users(read_activity_log(spark, data_dir))


def approx_module_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of application modules."""
    exports = ExportReader(spark, data_dir)
    return sketches.estimate_module_overlap(
        exports["users_actions_log"], load_action_modules(exports)
    )
