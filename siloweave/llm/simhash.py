"""Near-duplicate detection using SimHash, with deletion variants for candidate generation.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs in at most one bit. Those segments match exactly, or match once that bit is
replaced by a wildcard. An equi-join on the wildcard variants therefore finds every near-duplicate
pair, with segments twice as long (and so far more selective) than exact matching would allow.

Fingerprints are deduplicated before the search, and those sharing a segment are bucketed into cells
of bounded size to avoid key skew. Edges in dense clusters are immediately reduced to a spanning
forest.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, monotonically_increasing_id
from xxhash import xxh64_intdigest

from siloweave.llm.components import find_local_roots, with_component_id
from siloweave.llm.documents import (
    fill_missing_doc_ids,
    exclude_documents,
    select_documents,
    text_bytes,
)
from siloweave.llm.tasks import (
    slice_by_cost,
    expand_counts,
    map_batches,
    make_scalar_udf,
)
from siloweave.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
FINGERPRINT_BITS = 64
CELL_SIZE = 512
MAX_COMPARISONS_PER_BATCH = 1 << 19


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest ID in the connected component. Null, empty and blank texts have fingerprint 0, which is
    matched like any other. Long texts are not truncated, and tied bit votes resolve to 0. Duplicate
    rows and null IDs are preserved; a component with only null IDs has a null ``component_id``.
    """
    fingerprint_col = make_scalar_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )(text_bytes())
    fingerprints = materialize(
        docs.select("doc_id", fingerprint_col.alias("fingerprint")), "fingerprints"
    )
    return with_component_id(
        fingerprints,
        "fingerprint",
        "doc_id",
        find_near_duplicate_edges(fingerprints, max_distance),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each component, preserving all columns.

    A row with a null ID is kept only if its component has no non-null ID. If the retained ID
    appears in several rows, one row is kept per distinct text.
    """
    components = group_by_simhash(
        fill_missing_doc_ids(docs), shingle_words, max_distance
    )
    id_stats = components.groupBy("doc_id").agg(
        expr("count(*) AS rows"), expr("bool_or(doc_id = component_id) AS is_first")
    )
    duplicates = materialize(id_stats.filter("rows > 1 OR NOT is_first"), "duplicates")
    unique_docs = exclude_documents(docs, duplicates)
    repeated_ids = duplicates.filter("is_first").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        select_documents(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with too few words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) between values of ``fingerprint``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    cells = _build_segment_cells(
        fingerprints.select("fingerprint").distinct(), max_distance // 2 + 1
    )

    # Segments one bit apart match once, with the 0 bit on the left. Equal segments match unmasked.
    left = _generate_wildcard_variants(cells, 0, "left_cell")
    right = _generate_wildcard_variants(cells, 1, "right_cell")
    # Force sort-merge joins: Spark estimates the size of variants and members from the compressed
    # cells, so it would broadcast tables that need up to 100x that much memory on a single node.
    cell_pairs = left.join(right.hint("merge"), ["wildcard", "variant"]).filter(
        "wildcard >= 0 OR left_cell < right_cell"
    )
    members = cells.select("cell", "members").hint("merge")
    inter_cell = cell_pairs.join(members.toDF("left_cell", "a"), "left_cell")
    inter_cell = inter_cell.join(members.toDF("right_cell", "b"), "right_cell")
    # The spanning forest depends on pair order, which must be deterministic across task retries.
    inter_cell = inter_cell.sortWithinPartitions("right_cell", "left_cell").select(
        "a", "b"
    )
    intra_cell = members.filter("size(members) > 1").selectExpr(
        "members AS a", "members AS b"
    )
    return map_batches(
        inter_cell.union(intra_cell),
        partial(_verify_candidates, max_distance),
        "a long, b long",
    )


def _build_segment_cells(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Bucket fingerprints by ``segment`` into cells of at most ``CELL_SIZE`` ``members``."""
    segment_exprs = [
        f"named_struct('low', {low}, 'high', {high}, 'segment',"
        f" fingerprint & shiftleft(shiftrightunsigned(-1L, {FINGERPRINT_BITS - (high - low)}), {low}))"
        for low, high in pairwise(
            FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    segments = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(segment_exprs)}))"
    )
    # Sorting spreads a skewed segment across partitions and numbers its fingerprints consecutively.
    sorted_segments = segments.orderBy("low", "segment", "fingerprint")
    cells = (
        sorted_segments.withColumn("place", monotonically_increasing_id())
        .groupBy("low", "high", "segment", expr(f"place DIV {CELL_SIZE}").alias("run"))
        .agg(F.min("place").alias("cell"), collect_list("fingerprint").alias("members"))
    )
    return materialize(cells.drop("run"), "cells")


def _generate_wildcard_variants(
    cells: DataFrame, bit_value: int, cell_alias: str
) -> DataFrame:
    """Return each segment unmasked, plus one wildcard variant per bit equal to ``bit_value``.

    ``wildcard`` is the masked bit's position. For the unmasked variant it is a negative value that
    identifies the segment's bit range.
    """
    bit_positions = cells.selectExpr(
        "*", "explode(sequence(low - 1, high - 1)) AS place"
    )
    return bit_positions.filter(
        f"place < low OR shiftright(segment, place) & 1 = {bit_value}"
    ).selectExpr(
        "if(place < low, -1 - low, place) AS wildcard",
        "if(place < low, segment, segment & ~shiftleft(1L, place)) AS variant",
        f"cell AS {cell_alias}",
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Compare the members of paired cells and yield edges linking each match to its local root."""
    for batch in batches:
        a_sizes, b_sizes = (batch[side].value_lengths().to_numpy() for side in "ab")
        for chunk in slice_by_cost(a_sizes * b_sizes, MAX_COMPARISONS_PER_BATCH):
            a_cells = batch["a"][chunk]
            b_cells = batch["b"][chunk]
            pair_index, comparison_index = expand_counts(
                a_sizes[chunk] * b_sizes[chunk]
            )
            a_index, b_index = np.divmod(comparison_index, b_sizes[chunk][pair_index])
            a = a_cells.values.to_numpy()[
                a_cells.offsets.to_numpy()[pair_index] + a_index
            ]
            b = b_cells.values.to_numpy()[
                b_cells.offsets.to_numpy()[pair_index] + b_index
            ]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            nodes, roots, _ = find_local_roots(a[is_match], b[is_match])
            yield roots[nodes != roots], nodes[nodes != roots]
