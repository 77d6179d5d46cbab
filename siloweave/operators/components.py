"""Connected components of items that are linked through shared tokens."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from siloweave.operators.joins import lookup_join
from siloweave.storage import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``item`` that shares a ``token`` with another item.

    The label is an arbitrary item in the component. Isolated items are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020) with tokens as hyperedges, which avoids generating item pairs. Each iteration
    merges every item into its neighbour with the lowest hash. This removes a constant fraction of
    the items, so even long chains converge in a logarithmic number of iterations.
    """
    mappings = []
    remaining = memberships.select("item", "token")
    for iteration in count():
        shared = materialize(
            _add_token_representative(remaining.distinct(), iteration), "components"
        )
        if shared.isEmpty():
            break
        mapping = shared.groupBy("item").agg(F.min("leader")["item"].alias("component"))
        mappings.append(mapping)
        contracted = lookup_join(shared.select("item", "token"), mapping, ["item"])
        remaining = contracted.select(col("component").alias("item"), "token")

    if not mappings:
        return shared.select("item", col("item").alias("component"))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "_final"), ["component"], "left"
        )
        labels = resolved.select(
            "item", coalesce("_final", "component").alias("component")
        )
        labels = materialize(labels, "components")
    return labels


def _add_token_representative(memberships: DataFrame, seed: int) -> DataFrame:
    """Add each token's minimum-hash item as ``leader``, dropping tokens with only one item."""
    hashed_item = struct(xxhash64(lit(seed), "item").alias("hash"), "item")
    representatives = (
        memberships.groupBy("token")
        .agg(F.min(hashed_item).alias("leader"), F.count("*").alias("items"))
        .filter("items > 1")
        .drop("items")
    )
    return lookup_join(memberships, representatives, ["token"])
