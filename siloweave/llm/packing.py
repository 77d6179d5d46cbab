"""Pack tokenized documents into as few training sequences as possible.

``split_into_pieces`` tokenizes, ``pack_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` concatenates the token ids. Packing passes its input columns through, so
callers that need only the layout can drop ``ids`` first to avoid shuffling tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    least,
    lit,
    struct,
)

from siloweave.llm.bins import assign_bins, compute_size_histogram
from siloweave.llm.documents import text_bytes
from siloweave.llm.linear_grouping import GROUPS, plan_by_linear_grouping
from siloweave.llm.tasks import expand_counts, map_batches
from siloweave.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    binary_array,
    encoder_for,
    broadcast_tokenizer,
    iter_text_batches,
)
from siloweave.storage import materialize

CAPACITY = 2048
EOS_TOKEN_ID = 0
# Small-piece thresholds, as fractions of the capacity. Rounding fewer pieces wastes less space, but
# optimising more of them finds better combinations, so both are tried and the best plan is used.
SMALL_ITEM_FRACTIONS = (1 / 4, 1 / 3)


def split_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the rest
    are full. Duplicate rows and rows with null ids each get their own pieces.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = encoder_for(tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in iter_text_batches(batch["text"]):
                ids, token_counts = encoder.encode(batch["text"][row_slice].to_pylist())
                ids = np.insert(ids, np.cumsum(token_counts), end_id)
                doc_idx, piece_idx = expand_counts(token_counts // capacity + 1)
                end = token_counts[doc_idx] % capacity + 1 + piece_idx * capacity
                length = np.minimum(end, capacity)
                byte_offsets = np.cumsum([0, *length]) * TOKEN_ID_DTYPE.itemsize
                doc_id = batch["doc_id"][row_slice].take(doc_idx)
                yield doc_id, piece_idx, end - length, length, binary_array(
                    ids, byte_offsets
                )

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, num_groups: int = GROUPS
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and contiguous.

    The whole corpus is solved as one bin-packing problem, using linear grouping on a histogram of
    at most ``capacity`` lengths. Equal-length pieces are placed in ``doc_id`` and ``piece`` order.
    """
    row = struct("*").alias("row")
    items = pieces.drop("sequence_id", "offset").select(
        col("length").alias("size"), row
    )
    items = materialize(items, "pieces")
    histogram = compute_size_histogram(
        items.select(least("size", lit(capacity + 1)).alias("size"))
    )
    if capacity + 1 in histogram:
        raise ValueError(f"Some pieces are longer than {capacity}")
    plans = (
        plan_by_linear_grouping(histogram, capacity, num_groups, fraction)
        for fraction in SMALL_ITEM_FRACTIONS
    )
    best_plan = min(plans, key=lambda plan: plan.bins)
    assigned = assign_bins(items, ["row.doc_id", "row.piece"], best_plan.placements)
    return assigned.select("row.*", col("bin").alias("sequence_id"), "offset")


def build_packing_layout(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the packed pieces of ``docs``, with ``ids`` replaced by the ``ids_crc32`` checksum."""
    pieces = split_into_pieces(docs, capacity, tokenizer_path)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
