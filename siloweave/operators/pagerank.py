"""Weighted PageRank over many independent graphs at once.

Teleports and dangling nodes both lead to a uniformly random node. Scores are therefore proportional
to the visits from propagating one unit of flow per node, losing ``1 - damping`` at each step.

Uses block Jacobi iteration, with nodes hash-partitioned into blocks of bounded size. In each
iteration, every block propagates its incoming flow along its own edges and passes outgoing flow to
the other blocks. Iteration stops when the residual flow is within the convergence threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, explode, lit, pmod, xxhash64

from siloweave.operators.joins import lookup_join
from siloweave.storage import materialize

EDGES_PER_BLOCK = 1_000_000

_NODE = ["graph", "node"]
_BLOCK = ["graph", "block"]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Compute PageRank from ``edges`` with ``graph``, ``source``, ``target`` and ``weight``.

    A zero-weight edge only adds its nodes to the graph. Returns ``graph``, ``node`` and ``score``.
    Each graph's scores sum to 1, with a total error of about ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    flow_threshold = tolerance * (1 - damping)
    edges = materialize(edges, "edges")
    block_counts = edges.groupBy("graph").agg(
        ceil(count("*") / edges_per_block).alias("blocks")
    )
    edges = lookup_join(edges, block_counts, ["graph"])

    out_edges = edges.filter("weight > 0").withColumnRenamed("source", "node")
    out_weights = out_edges.groupBy(_NODE).agg(F.sum("weight").alias("leaving"))
    probability = (damping * col("weight") / col("leaving")).alias("chance")
    transitions = lookup_join(out_edges, out_weights, _NODE).select(
        *_NODE, _block(), "target", probability
    )
    transitions = materialize(transitions, "moves")

    def propagate_flow(block_state: pa.Table, block_edges: pa.Table) -> pa.Table:
        node_arrays = [block_state["node"], block_edges["node"], block_edges["target"]]
        nodes, indices = np.unique(np.concatenate(node_arrays), return_inverse=True)
        local_idx, src_idx, dst_idx = np.split(
            indices, [len(block_state), len(block_state) + len(block_edges)]
        )
        probabilities = block_edges["chance"].to_numpy()
        is_local = np.isin(nodes, nodes[local_idx])
        visits, flow = (
            np.bincount(local_idx, block_state[name], len(nodes))
            for name in ("visits", "flow")
        )
        while (local_flow := flow * is_local).max() > flow_threshold:
            visits += local_flow
            flow += (
                np.bincount(dst_idx, local_flow[src_idx] * probabilities, len(nodes))
                - local_flow
            )
        graph_cols = {
            name: pa.repeat(block_state[name][0], len(nodes))
            for name in ("graph", "blocks")
        }
        return pa.table({**graph_cols, "node": nodes, "visits": visits, "flow": flow})

    state = edges.select(
        "graph", "blocks", explode(array("source", "target")).alias("node")
    )
    state = state.distinct().withColumns({"visits": lit(0.0), "flow": lit(1.0)})
    while True:
        blocks = (
            state.select("*", _block())
            .groupBy(_BLOCK)
            .cogroup(transitions.groupBy(_BLOCK))
        )
        propagated = blocks.applyInArrow(propagate_flow, state.schema.simpleString())
        sums = F.sum("visits").alias("visits"), F.sum("flow").alias("flow")
        state = materialize(propagated.groupBy(*_NODE, "blocks").agg(*sums), "visits")
        if state.filter(col("flow") > flow_threshold).isEmpty():
            break

    totals = state.groupBy("graph").agg(F.sum("visits").alias("total"))
    return lookup_join(state, totals, ["graph"]).selectExpr(
        *_NODE, "visits / total AS score"
    )


def _block() -> Column:
    return pmod(xxhash64("node"), "blocks").alias("block")
