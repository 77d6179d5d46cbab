"""User segmentation and cluster-based action recommendations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sort_array,
)

from siloweave.functions.times import timestamp_lit
from siloweave.models.learning import cluster_profiles
from siloweave.operators.idsets import count_distinct_ids
from siloweave.operators.joins import lookup_join
from siloweave.plans.activity import (
    select_action_attributes,
    user_events,
    filter_visible_actions,
)
from siloweave.schema import ACTION_KEY, INSTALLATION_COL, USER_KEY
from siloweave.storage import materialize


def segment_users(
    activity_log: DataFrame, action_modules: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Cluster users across all installations by their share of activity in each module."""
    modules = action_modules.agg(sort_array(collect_set("module"))).scalar()
    events = lookup_join(
        activity_log.filter("user_id IS NOT NULL"), action_modules, ACTION_KEY
    )
    profiles = _compute_action_shares(
        count_distinct_ids(events, [*USER_KEY, "module"], "uses"), "module"
    )
    user_clusters = cluster_profiles(profiles, modules, num_segments, starts=6)
    return user_clusters.selectExpr(*USER_KEY, "actions", "cluster AS segment")


def recommend_actions(
    activity_log: DataFrame,
    actions: DataFrame,
    cutoff: date,
    top_k: int = 5,
    num_clusters: int = 10,
) -> DataFrame:
    """Recommend visible actions that each user had not tried before ``cutoff``.

    Users across all installations are clustered by the square roots of their action shares, and an
    action's ``score`` is the fraction of the cluster's users who used it. Matrix factorization
    would shuffle all users of a popular action to one task, whereas cluster scores need only a
    simple aggregation.
    """
    visible_actions = select_action_attributes(filter_visible_actions(actions))
    prior_events = user_events(activity_log).filter(col("date") < timestamp_lit(cutoff))
    prior_events = lookup_join(prior_events, visible_actions, ACTION_KEY, "left_semi")
    usage_counts = count_distinct_ids(prior_events, [*USER_KEY, "action_id"], "uses")
    profiles = _compute_action_shares(usage_counts, "action_id").selectExpr(
        *USER_KEY,
        "map_keys(weights) AS tried",
        "transform_values(weights, (action, share) -> sqrt(share)) AS weights",
    )
    action_ids = visible_actions.agg(sort_array(collect_set("action_id"))).scalar()
    user_clusters = cluster_profiles(profiles, action_ids, num_clusters)
    user_clusters = materialize(user_clusters, "cluster-members")

    cluster_sizes = user_clusters.groupBy("cluster").agg(count("*").alias("size"))
    scores = (
        user_clusters.select("cluster", explode("tried").alias("action_id"))
        .groupBy("cluster", "action_id")
        .agg(count("*").alias("users"))
        .join(cluster_sizes, "cluster")
        .selectExpr("cluster", "action_id", "users / size AS score")
    )
    rankings = (
        visible_actions.withColumn("cluster", explode(lit(list(range(num_clusters)))))
        .join(scores, ["cluster", "action_id"], "left")
        .fillna(0, "score")
        .groupBy(INSTALLATION_COL, "cluster")
        .agg(
            expr(
                "sort_array(collect_list((-score AS lack, action_id, score))) AS ranking"
            )
        )
    )
    top_untried_expr = f"slice(filter(ranking, it -> NOT array_contains(tried, it.action_id)), 1, {top_k})"
    return (
        lookup_join(
            user_clusters,
            materialize(rankings, "rankings"),
            [INSTALLATION_COL, "cluster"],
        )
        .selectExpr(*USER_KEY, f"posexplode({top_untried_expr}) AS (place, pick)")
        .selectExpr(*USER_KEY, "place + 1 AS position", "pick.action_id", "pick.score")
    )


def _compute_action_shares(usage_counts: DataFrame, category_col: str) -> DataFrame:
    """Return each user's total ``actions`` and a ``weights`` map of shares by ``category_col``."""
    return (
        usage_counts.groupBy(USER_KEY)
        .agg(
            expr("sum(uses) AS actions"),
            expr(f"map_from_entries(collect_list(({category_col}, uses))) AS weights"),
        )
        .withColumn(
            "weights", expr("transform_values(weights, (kind, uses) -> uses / actions)")
        )
    )
