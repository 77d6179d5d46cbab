"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so the large daily baskets of one high-volume account would
produce exponentially many itemsets. This implementation extends itemsets one item at a time, using
only items that are known to keep them frequent.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    sort_array,
    try_divide,
)

from siloweave.operators.joins import lookup_join
from siloweave.storage import materialize


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support: Fraction,
    max_size: int,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` integer items with support of at least ``min_support``.

    Returns ``items`` (ascending, comma-separated), ``baskets`` (the basket count) and ``support``.
    """
    basket_items = materialize(
        df.select(*basket_cols, col(item_col).alias("item")).distinct(), "baskets"
    )
    num_baskets = basket_items.select(*basket_cols).distinct().count()
    is_frequent = col("baskets") >= math.ceil(num_baskets * min_support)

    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )
    basket_counts = (
        lookup_join(
            basket_items, materialize(frequent_items, "itemsets"), ["item"], "left_semi"
        )
        .groupBy(*basket_cols)
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter("size(rest) > 1")
        .groupBy("rest")
        .agg(count("*").alias("baskets"))
    )
    projected_baskets = materialize(basket_counts, "baskets").withColumn(
        "prefix", lit(None).cast("string")
    )

    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        projected_baskets = _extend_prefix(projected_baskets)
        candidate_counts = (
            projected_baskets.select("prefix", explode("rest").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
        )
        itemsets_by_size.append(
            materialize(candidate_counts.filter(is_frequent), "itemsets")
        )
        extensions = (
            itemsets_by_size[-1]
            .groupBy("prefix")
            .agg(collect_list("item").alias("viable"))
        )
        projected_baskets = lookup_join(
            projected_baskets, extensions, ["prefix"]
        ).selectExpr("prefix", "array_intersect(rest, viable) AS rest", "baskets")

    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        concat_ws(",", "prefix", "item").alias("items"),
        "baskets",
        try_divide("baskets", lit(num_baskets)).alias("support"),
    )


def _extend_prefix(projected_baskets: DataFrame) -> DataFrame:
    """Explode ``rest``, appending each item to ``prefix`` and keeping only the items after it."""
    return (
        projected_baskets.filter("size(rest) > 1")
        .selectExpr("*", "posexplode(rest) AS (place, item)")
        .selectExpr(
            "concat_ws(',', prefix, item) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
            "baskets",
        )
    )
