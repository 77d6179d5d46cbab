"""Navigation reports: action transitions, PageRank, frequent itemsets and unused actions."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siloweave.functions.times import truncate_to_day, interval_lit, timestamp_lit
from siloweave.operators.idsets import count_distinct_ids
from siloweave.operators.itemsets import find_frequent_itemsets
from siloweave.operators.pagerank import pagerank
from siloweave.operators.sequences import count_rows_and_keys, with_previous_row
from siloweave.plans.activity import (
    select_action_attributes,
    user_events,
    filter_visible_actions,
)
from siloweave.reports.sessions import SESSION_TIMEOUT
from siloweave.schema import ACTION_KEY, CATALOG_SOURCE_ID, INSTALLATION_COL, USER_KEY


def filter_user_actions(log: DataFrame) -> DataFrame:
    """Return log rows with a non-null user, date and action."""
    return user_events(log).filter("action_id IS NOT NULL")


def extract_transitions(
    log: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return one row per pair of a user's consecutive actions at most ``timeout`` apart."""
    return (
        with_previous_row(filter_user_actions(log), USER_KEY, "date", ["action_id"])
        .filter(col("date") - col("previous_date") <= interval_lit(timeout))
        .selectExpr(
            *USER_KEY,
            "previous_action_id AS from_action_id",
            "action_id AS to_action_id"
        )
    )


def action_transitions(log: DataFrame) -> DataFrame:
    """Compute the count, distinct users and probability of each action transition."""
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy(INSTALLATION_COL, "from_action_id")
    )
    transition_key = [INSTALLATION_COL, "from_action_id", "to_action_id"]
    return (
        count_rows_and_keys(
            extract_transitions(log),
            transition_key,
            USER_KEY,
            sample_from=filter_user_actions(log),
        )
        .toDF(*transition_key, "transitions", "user_count")
        .withColumn("probability", col("transitions") / outgoing_total)
    )


def compute_action_pagerank(log: DataFrame) -> DataFrame:
    """Compute each action's PageRank within its installation, ignoring self-transitions."""
    transition_counts = (
        extract_transitions(log)
        .filter("from_action_id != to_action_id")
        .groupBy(INSTALLATION_COL, "from_action_id", "to_action_id")
        .count()
    )
    used_actions = filter_user_actions(log).select(ACTION_KEY).distinct()
    edges = transition_counts.union(
        used_actions.selectExpr(*ACTION_KEY, "action_id", "0L")
    )
    return pagerank(edges.toDF("graph", "source", "target", "weight")).toDF(
        *ACTION_KEY, "score"
    )


def find_frequent_action_sets(
    log: DataFrame, min_support: Fraction = Fraction(1, 100), max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of actions across installations, with one basket per user and day."""
    events = filter_user_actions(log).withColumn("day", truncate_to_day("date"))
    itemsets = find_frequent_itemsets(
        events, [*USER_KEY, "day"], "action_id", min_support, max_size
    )
    return itemsets.withColumnRenamed("items", "action_ids")


def unused_actions(
    actions: DataFrame,
    log: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=365),
) -> DataFrame:
    """Return visible actions unused in their installation for ``lookback`` before ``as_of``."""
    visible_actions = filter_visible_actions(actions).filter(
        col(INSTALLATION_COL) != CATALOG_SOURCE_ID
    )
    prior_events = log.filter(col("date") < timestamp_lit(as_of))
    usage = count_distinct_ids(
        prior_events, ACTION_KEY, "earlier_uses", last_used=(F.max, "date")
    )
    return (
        select_action_attributes(visible_actions, col("name").alias("action"))
        .join(usage, ACTION_KEY, "left")
        .filter(
            col("last_used").isNull()
            | (col("last_used") < timestamp_lit(as_of - lookback))
        )
        .fillna(0, "earlier_uses")
    )
