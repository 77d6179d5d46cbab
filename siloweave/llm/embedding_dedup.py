"""Find near-duplicate embeddings by collision counting, verified with exact cosine similarity.

A dense cluster of duplicates would produce a quadratic number of candidate pairs. To avoid this,
dense clusters are grouped into *cliques*: vectors within half the threshold angle of an anchor. By
the triangle inequality, every pair in a clique is linked, so those links are counted without being
enumerated. Clique members are still included in the search for links to all other vectors.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    expr,
    lit,
    nullif,
    try_divide,
    when,
    zip_with,
)

from siloweave.llm.components import connected_roots, with_component_id
from siloweave.llm.projections import (
    ProjectionParams,
    calibrate_projections,
    colliding_pairs,
    project_vectors,
)
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.storage import materialize

COSINE_THRESHOLD = 0.9
TARGET_RECALL = 0.999
# A cell is dense if it has at least CROWD vectors. Detection uses a few projections, with cells
# 64 times finer than random collisions could fill.
CROWD, CROWD_LINES, CROWD_EXTRA_BITS = 16, 12, 6


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the minimum connected id) and ``kept`` per ``vec_id``.

    Pairs with cosine similarity below ``threshold`` are never linked. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability.
    Similarity is computed in double precision.

    An ``embedding`` is never linked if it is null, empty or zero, contains a null or non-finite
    value, or has a null id. Embeddings of different dimensions are never linked to each other. Rows
    with the same id, including null, are deduplicated by keeping the maximum valid embedding.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    squared_norm = _dot_product("embedding", "embedding")
    is_valid = col("vec_id").isNotNull() & (nullif(squared_norm, lit(0.0)) < math.inf)
    vectors = (
        embeddings.select(
            col("vec_id").cast("bigint"), when(is_valid, col("embedding"))
        )
        .toDF("id", "vector")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumns(
            {
                "norm": _dot_product("vector", "vector"),
                "clique": col("id"),
                "mates": lit(0),
            }
        )
    )
    vectors = materialize(vectors, "vectors")
    n_vectors = vectors.count()
    vectors = _assign_cliques(vectors, n_vectors, threshold)

    valid = vectors.filter("vector IS NOT NULL")
    candidates = materialize(
        colliding_pairs(valid, calibrate_projections(n_vectors, threshold, recall)),
        "pairs",
    )
    links = materialize(_verify_candidate_pairs(candidates, valid, threshold), "links")

    degrees = links.select(explode(array("a", "b")).alias("id")).groupBy("id").count()
    clique_links = links.selectExpr("a_clique AS a", "b_clique AS b")
    components = with_component_id(
        vectors.drop("vector", "norm"), "clique", "id", clique_links
    )
    return components.join(degrees, "id", "left").selectExpr(
        "id AS vec_id",
        "mates + coalesce(count, 0) AS n_links",
        "component_id",
        "id <=> component_id AS kept",
    )


def _dot_product(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _verify_candidate_pairs(
    pairs: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs ``a``, ``b`` with cosine similarity >= ``threshold``, and their clique ids."""
    joined = pairs
    for side in "ab":
        aliases = (
            f"{column} AS {side}_{column}" for column in ("vector", "norm", "clique")
        )
        side_vectors = vectors.selectExpr(f"id AS {side}", *aliases)
        joined = lookup_join(joined, side_vectors, [side], sample_from=pairs)
    cosine = try_divide(
        _dot_product("a_vector", "b_vector"), expr("sqrt(a_norm * b_norm)")
    )
    return joined.filter(cosine >= threshold).select("a", "b", "a_clique", "b_clique")


def _assign_cliques(vectors: DataFrame, n_vectors: int, threshold: float) -> DataFrame:
    """Set ``clique`` and ``mates`` (the number of other members) for vectors in dense clusters.

    Dense cells that share vectors get the same anchor. Vectors too far from the anchor are retried
    in the next iteration. This is only an optimization and does not change the search result.
    """
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    for attempt in count(1):
        unassigned = vectors.filter("vector IS NOT NULL AND mates = 0")
        params = ProjectionParams(
            CROWD_LINES, n_vectors.bit_length() + CROWD_EXTRA_BITS, seed=attempt
        )
        cells = project_vectors(unassigned, params).selectExpr("cell", "id AS b")
        dense_cells = cells.groupBy("cell").agg(
            F.min("b").alias("a"), F.count("*").alias("vectors")
        )
        dense_cells = materialize(
            dense_cells.filter(f"vectors >= {CROWD}").drop("vectors"), "crowds"
        )
        if dense_cells.isEmpty():
            return vectors
        anchor_pairs = connected_roots(lookup_join(cells, dense_cells, ["cell"])).toDF(
            "b", "a"
        )
        members = materialize(
            _verify_candidate_pairs(anchor_pairs, unassigned, half_angle_cosine),
            "cliques",
        )
        clique_sizes = materialize_if_large(
            members.groupBy("a").count().filter(f"count >= {CROWD}")
        )
        if clique_sizes.isEmpty():
            return vectors
        assignments = lookup_join(members, clique_sizes, ["a"]).selectExpr(
            "b AS id", "a", "count"
        )
        vectors = vectors.join(assignments, "id", "left").selectExpr(
            "id",
            "vector",
            "norm",
            "nvl(a, clique) AS clique",
            "nvl(count - 1, mates) AS mates",
        )
        vectors = materialize(vectors, "vectors")
