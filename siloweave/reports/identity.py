"""Identity resolution for users and customers across installations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    struct,
)

from siloweave.functions.text import normalize_name
from siloweave.operators.components import connected_components
from siloweave.operators.joins import lookup_join, tiled_join
from siloweave.operators.similarity import find_similar_text_pairs
from siloweave.plans.activity import select_user_attributes
from siloweave.reports.customers import aggregate_user_activity
from siloweave.schema import (
    INSTALLATION_COL,
    ORGANIZATION_KEY,
    STAFF_ORGANIZATION_ID,
    USER_KEY,
)
from siloweave.storage import materialize


def find_shared_logins(
    users: DataFrame, log: DataFrame, staff_organization_id: int = STAFF_ORGANIZATION_ID
) -> DataFrame:
    """Return logins that exist in at least two installations, with their combined activity."""
    return (
        select_user_attributes(
            users, normalize_name("name").alias("login"), "organization_id"
        )
        .filter("login != ''")
        .join(aggregate_user_activity(log), USER_KEY, "left")
        .groupBy("login")
        .agg(
            count_distinct(INSTALLATION_COL).alias("installation_count"),
            count("*").alias("accounts"),
            count_if(col("organization_id") == staff_organization_id).alias(
                "staff_accounts"
            ),
            coalesce(F.sum("actions"), lit(0)).alias("actions"),
            F.max("last_activity").alias("last_activity"),
        )
        .filter("installation_count >= 2")
    )


def normalize_customer_names(
    organizations: DataFrame, staff_organization_id: int
) -> DataFrame:
    """Return each customer's ``ORGANIZATION_KEY`` and its normalized name as ``text``."""
    return organizations.filter(col("id") != staff_organization_id).select(
        INSTALLATION_COL,
        col("id").alias("organization_id"),
        normalize_name("name").alias("text"),
    )


def match_organization_names(
    organizations: DataFrame,
    max_distance: int = 2,
    min_length: int = 5,
    staff_organization_id: int = STAFF_ORGANIZATION_ID,
) -> DataFrame:
    """Fuzzy-match organizations across installations by name, within ``max_distance`` edits.

    Distinct names are matched first, then expanded to installation pairs. Organizations are joined
    last, so every row produced by that join is part of the result.
    """
    customers = normalize_customer_names(organizations, staff_organization_id).filter(
        length("text") >= min_length
    )
    name_counts = materialize(
        customers.groupBy("text", INSTALLATION_COL).count(), "name-sites"
    )

    fuzzy_pairs = find_similar_text_pairs(name_counts.select("text"), max_distance)
    symmetric_pairs = fuzzy_pairs.selectExpr(
        "stack(2, text, other, other, text) AS (text_a, text_b)", "distance"
    )
    exact_pairs = (
        name_counts.groupBy("text")
        .count()
        .filter("count > 1")
        .selectExpr("text", "text", "0")
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(*[f"{name}_{suffix}" for name in df.columns])

    installation_pairs = (
        symmetric_pairs.union(exact_pairs)
        .join(add_suffix(name_counts, "a"), "text_a")
        .join(add_suffix(name_counts, "b"), "text_b")
        .filter("installation_id_a < installation_id_b")
        .withColumnsRenamed({"count_a": "left_rows", "count_b": "right_rows"})
    )
    installation_pairs = materialize(installation_pairs, "site-pairs")
    left_key = ["text_a", "installation_id_a"]
    right_key = ["text_b", "installation_id_b"]
    left = lookup_join(add_suffix(customers, "a"), installation_pairs, left_key)
    right = lookup_join(
        add_suffix(customers, "b"), installation_pairs.drop("distance"), right_key
    )
    return tiled_join(left, right, [*left_key, *right_key]).select(
        "installation_id_a",
        "organization_id_a",
        "installation_id_b",
        "organization_id_b",
        "distance",
    )


def cluster_customers(
    organizations: DataFrame,
    users: DataFrame,
    staff_organization_id: int = STAFF_ORGANIZATION_ID,
) -> DataFrame:
    """Cluster organizations into connected components linked by shared names or logins.

    Each cluster is identified by its member with the lowest installation ID and organization ID.
    """
    item = struct(*ORGANIZATION_KEY).alias("item")
    customers = normalize_customer_names(organizations, staff_organization_id)
    logins = users.select(*ORGANIZATION_KEY, normalize_name("name").alias("text"))
    logins = lookup_join(
        logins, customers.select(ORGANIZATION_KEY), ORGANIZATION_KEY, "left_semi"
    )

    def build_tokens(df: DataFrame, prefix: str) -> DataFrame:
        return df.filter("text != ''").select(
            item, concat(lit(prefix), "text").alias("token")
        )

    components = connected_components(
        build_tokens(customers, "name:").union(build_tokens(logins, "login:"))
    )
    clusters = components.groupBy("component").agg(
        F.min("item").alias("lowest"), count("*").alias("members")
    )
    return (
        customers.select(item)
        .join(lookup_join(components, clusters, ["component"]), "item", "left")
        .selectExpr(
            "item.*",
            "coalesce(lowest, item).installation_id AS cluster_installation_id",
            "coalesce(lowest, item).organization_id AS cluster_organization_id",
            "coalesce(members, 1) AS cluster_size",
        )
    )
