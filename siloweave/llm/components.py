"""Connected components of the near-duplicate graph, using iterative per-partition edge contraction.

The root and label tables are never broadcast: they grow with the number of duplicates and take
many times their on-disk size in memory.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, min_by

from siloweave.llm.tasks import map_batches
from siloweave.operators.joins import lookup_join
from siloweave.storage import materialize

# Maximum number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CHUNK = 100


def with_component_id(
    df: DataFrame, node: str, id_column: str, links: DataFrame
) -> DataFrame:
    """Add ``component_id``: the minimum id among rows whose ``node`` is in the same component.

    ``df`` is scanned several times, so it should be materialized.
    """
    nodes = df.groupBy(node).agg(
        F.min(id_column).alias("first"), F.count("*").alias("rows")
    )
    node_roots = nodes.join(
        connected_roots(links).toDF(node, "root").hint("merge"), node, "left"
    )
    duplicates = node_roots.filter("rows > 1 OR root IS NOT NULL")
    duplicates = materialize(
        duplicates.withColumn("root", coalesce("root", node)), "components"
    )
    # Spark can split a skewed join partition only if no aggregation shares the join's shuffle.
    min_ids = materialize(
        duplicates.groupBy("root").agg(F.min("first").alias("component_id")), "firsts"
    )
    labels = lookup_join(duplicates, min_ids, ["root"], may_broadcast=False).select(
        node, "component_id"
    )
    return lookup_join(df, labels, [node], "left", may_broadcast=False).select(
        *df.columns, coalesce("component_id", id_column).alias("component_id")
    )


def connected_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between integers ``a`` and ``b``.

    In each iteration, tasks compute the components of their local edges, and each node is merged
    into the lowest-ranked root found by any task. Conflicting roots become edges for the next
    iteration. The result is correct for any partitioning, so the edges of a high-degree node can be
    split across tasks. Roots are ranked by a hash that is reseeded every iteration. This converges
    in a logarithmic number of iterations even for a path graph, and makes the final root an
    arbitrary member of its component.
    """
    mappings = []
    for step in count():
        # Sort so that a retried task splits its edges into the same chunks.
        rebalanced = (
            links.select("a", "b").hint("rebalance", "a").sortWithinPartitions("a", "b")
        )
        local_roots = map_batches(
            rebalanced,
            partial(_contract_edges, step),
            "node long, root long, rank long",
        )
        mapping = local_roots.groupBy("node").agg(
            min_by("root", "rank").alias("root"), collect_set("root").alias("proposed")
        )
        mapping = materialize(mapping, "components")
        mappings.append(mapping.select("node", "root"))
        links = mapping.selectExpr(
            "root AS a", "explode(array_remove(proposed, root)) AS b"
        )
        if links.isEmpty():
            break

    roots = mappings.pop()
    for mapping in reversed(mappings):
        final_roots = roots.toDF("root", "final")
        resolved = lookup_join(
            mapping, final_roots, ["root"], "left", may_broadcast=False
        )
        roots = resolved.select("node", coalesce("final", "root").alias("root"))
    return roots


def find_local_roots(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, ...]:
    """Return an edge list's nodes, the lowest-ranked node reachable from each, and its rank."""
    endpoints = np.concatenate([a, b])
    ranks, first_idx, inverse = np.unique(
        _hash_int64(endpoints, seed), return_index=True, return_inverse=True
    )
    left, right = np.split(inverse, 2)
    parent = np.arange(len(ranks))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    nodes = endpoints[first_idx]
    return nodes, nodes[parent], ranks[parent]


def _contract_edges(step: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        links = pa.Table.from_batches(chunk)
        yield find_local_roots(links["a"].to_numpy(), links["b"].to_numpy(), step)


def _hash_int64(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit integers with a pseudo-random permutation, so there are no collisions."""
    mixed = values.view(np.uint64) + np.uint64(seed)
    for _ in range(2):
        mixed = mixed * np.uint64(
            0x9E3779B97F4A7C15
        )  # 2**64 / golden ratio; odd, so invertible
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)
