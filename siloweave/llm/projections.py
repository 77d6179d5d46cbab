"""Find candidate pairs of similar vectors by counting collisions on sorted random projections.

Unit vectors are projected onto many random *lines* and sorted along each. A vector collides with
those inside a window centred on it, and pairs that collide on enough lines become candidates
(Huang et al., "Query-aware locality-sensitive hashing", 2015).

On its own, a window would contain a fixed fraction of the table. Each line is therefore partitioned
into *cells* by its own random hyperplanes and sorted within each cell. The number of hyperplanes
grows with the table so that a window contains about one unrelated vector.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, lit, max_by, pmod, xxhash64

from siloweave.llm.tasks import slice_by_cost, expand_counts, map_batches
from siloweave.operators.joins import lookup_join, materialize_if_large

MIN_COLLISIONS = 3
# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
WINDOW = 1.3
# Skewed cells are split into tiles with about this many vectors per role (query and target).
TILE_ROWS = 512
# One in this many vectors is sampled and projected up front, only to detect skewed cells.
LAYOUT_SAMPLE = 32
MAX_VALUES_PER_BATCH = 1 << 20


class ProjectionParams(NamedTuple):
    """LSH parameters: the number of lines, hyperplanes per line and window half-width."""

    lines: int
    cell_bits: int
    half_width: float = 0.0
    seed: int = 0


def calibrate_projections(
    num_vectors: int, threshold: float, recall: float
) -> ProjectionParams:
    """Return parameters with the fewest lines that achieve ``recall`` for pairs at ``threshold``.

    The difference between a pair's projections is normally distributed, and a hyperplane separates
    the pair with probability angle / pi. Lines are independent, so the collision count is binomial.
    More similar pairs collide more often.
    """
    half_width = WINDOW * math.sqrt(2 - 2 * threshold) + 1e-5
    random_collisions = num_vectors * math.erf(half_width / 2)
    cell_bits = math.ceil(math.log2(max(random_collisions, 1)))
    collision_prob = (
        math.erf(WINDOW / math.sqrt(2))
        * (1 - math.acos(threshold) / math.pi) ** cell_bits
    )

    def miss_probability(num_lines: int) -> float:
        miss_counts = range(MIN_COLLISIONS)
        return sum(
            math.comb(num_lines, n)
            * collision_prob**n
            * (1 - collision_prob) ** (num_lines - n)
            for n in miss_counts
        )

    num_lines = next(
        n for n in count(MIN_COLLISIONS) if miss_probability(n) <= 1 - recall
    )
    return ProjectionParams(num_lines, cell_bits, half_width)


def project_vectors(vectors: DataFrame, projections: ProjectionParams) -> DataFrame:
    """Return ``id``, ``clique``, ``cell`` and ``position`` for each ``vector`` on every line."""
    return map_batches(
        vectors.select("id", "clique", "vector"),
        partial(_project_batches, projections),
        "id long, clique long, cell long, position float",
    )


def colliding_pairs(vectors: DataFrame, projections: ProjectionParams) -> DataFrame:
    """Return cross-clique id pairs ``a < b`` that collide at least ``MIN_COLLISIONS`` times."""
    sample = vectors.filter(pmod(xxhash64("id"), lit(LAYOUT_SAMPLE)) == 0)
    entries = _assign_tiles(
        project_vectors(vectors, projections),
        _find_skewed_cells(project_vectors(sample, projections)),
    )
    sorted_entries = entries.repartition("tile").sortWithinPartitions(
        "tile", "position"
    )
    collisions = map_batches(
        sorted_entries,
        partial(_find_collisions, projections.half_width),
        "a long, b long",
    )
    return (
        collisions.groupBy("a", "b")
        .count()
        .filter(f"count >= {MIN_COLLISIONS}")
        .drop("count")
    )


def _find_skewed_cells(sampled: DataFrame) -> DataFrame:
    """Return the cells to split, each with its largest clique (``host``) and tile grid size."""
    tiles_per_row = LAYOUT_SAMPLE / TILE_ROWS
    clique_counts = sampled.groupBy("cell", "clique").count()
    cells = clique_counts.groupBy("cell").agg(
        max_by("clique", "count").alias("host"),
        ceil(F.sum("count") * tiles_per_row).alias("columns"),
        ceil((F.sum("count") - F.max("count") + 1) * tiles_per_row).alias("rows"),
    )
    return materialize_if_large(cells.filter("columns > 1"))


def _assign_tiles(entries: DataFrame, skewed_cells: DataFrame) -> DataFrame:
    """Assign entries to tiles as queries (``asks``, the window centres) or targets (``answers``).

    An unskewed cell is a single tile. In a skewed cell, each vector is replicated as a target down
    one grid column and as a query along one row, so every pair shares a tile. Members of the
    largest clique (``host``) are never queries, which keeps the work linear in that clique's size.
    Their collisions are emitted by the other vector in the pair.
    """
    role_sql = "named_struct('part', {}, 'asks', {}, 'answers', {})".format
    row = "pmod(hash(id), rows)"
    column = "pmod(hash(id), columns)"
    roles_sql = f"""if(host IS NULL, array({role_sql("0L", True, True)}), concat(
        transform(sequence(0, rows - 1), r -> {role_sql(f"r * columns + {column}", False, True)}),
        if(clique = host, array(),
           transform(sequence(0, columns - 1),
                     c -> {role_sql(f"{row} * columns + c", True, False)}))))"""
    return (
        lookup_join(entries, skewed_cells, ["cell"], "left")
        .selectExpr("*", f"inline({roles_sql})")
        .withColumns(
            {"tile": xxhash64("cell", "part"), "silent": expr("clique <=> host")}
        )
        .select("tile", "position", "id", "clique", "asks", "answers", "silent")
    )


@lru_cache(maxsize=4)
def _generate_directions(
    projections: ProjectionParams, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate each line's direction followed by its hyperplane normals, plus a salt per line."""
    rng = np.random.default_rng([projections.seed, dimensions])
    shape = dimensions, projections.lines * (1 + projections.cell_bits)
    return rng.standard_normal(shape, np.float32), rng.integers(
        2**63, size=projections.lines
    )


def _project_batches(
    projections: ProjectionParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    num_lines = projections.lines
    bit_values = 1 << np.arange(projections.cell_bits)
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths).tolist():
            directions, line_salts = _generate_directions(projections, dimensions)
            dim_batch = batch.filter(lengths == dimensions)
            for row_slice in slice_by_cost(
                np.full(len(dim_batch), sum(directions.shape)), MAX_VALUES_PER_BATCH
            ):
                vectors = (
                    dim_batch["vector"][row_slice]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, dimensions)
                )
                unit_vectors = vectors / np.linalg.norm(
                    vectors.astype(float), axis=1, keepdims=True
                )
                projected = (unit_vectors.astype(np.float32) @ directions).reshape(
                    len(unit_vectors), num_lines, -1
                )
                cells = (projected[:, :, 1:] > 0) @ bit_values ^ line_salts
                ids = (
                    np.repeat(dim_batch[name][row_slice].to_numpy(), num_lines)
                    for name in ("id", "clique")
                )
                yield *ids, cells.ravel(), projected[:, :, 0].ravel()


def _find_collisions(
    half_width: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each pair once per line on which one vector falls within the other's window."""
    for entries in _rebatch_by_tile(batches):
        tile, position, ids, clique, is_query, is_target, is_target_only = map(
            np.asarray, entries.columns
        )
        # Offset the tiles along a single axis, far enough apart that no window spans two tiles.
        spacing = float(np.ptp(position)) + 2 * half_width + 1
        axis = np.cumsum(tile != np.roll(tile, 1)) * spacing + position
        queries = np.flatnonzero(is_query)
        targets = np.flatnonzero(is_target)
        window_starts = np.searchsorted(axis[targets], axis[queries] - half_width)
        window_sizes = (
            np.searchsorted(axis[targets], axis[queries] + half_width, "right")
            - window_starts
        )
        for query_slice in slice_by_cost(window_sizes, MAX_VALUES_PER_BATCH):
            window_idx, offset = expand_counts(window_sizes[query_slice])
            a = queries[query_slice][window_idx]
            b = targets[window_starts[query_slice][window_idx] + offset]
            should_emit = (clique[a] != clique[b]) & (
                is_target_only[b] | (ids[a] < ids[b])
            )
            a, b = ids[a[should_emit]], ids[b[should_emit]]
            yield np.minimum(a, b), np.maximum(a, b)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        entries = pa.Table.from_batches([*pending, batch])
        tiles = entries["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        pending = entries[last_tile_start:].to_batches()
        if last_tile_start:
            yield entries[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)
