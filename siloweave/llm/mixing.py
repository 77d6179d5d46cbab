"""Weighted source mixing, ordered so that every range of the output follows the target weights.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
Slot ``i`` of the schedule maps to the ``i``-th van der Corput point and is assigned to the source
whose cumulative weight interval contains that point. A source's ``n``-th slot gets its ``n``-th
block. The first ``2**k`` points form a uniform grid, so every source gets exactly one slot per
block, and any prefix of the schedule is within O(k) blocks of the target weights.

Only DataFrame operations are used, and they shuffle word counts, never text. No task holds all
documents or slots of a source, nor all sources, so a source may be a whole crawl or a single host.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    when,
    xxhash64,
)

from siloweave.llm.documents import (
    fill_missing_doc_ids,
    select_documents,
    text_or_empty,
)
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.operators.running import (
    add_sorted_row_numbers,
    add_exclusive_running_sum,
)
from siloweave.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
# Grid points per cell. Binning turns the point-to-interval range join into an equi-join.
CELL_POINTS = 1024
# Running sums are bucketed into 4,096 hash ranges per source, or ranges of 2**18 slots or sources.
HASH_RANGE_BITS, STRETCH_BITS = 52, 18


class MixConfig(NamedTuple):
    """Configuration for source mixing.

    ``weights`` is either a mapping from source name to weight (missing sources get 0) or a list
    that is cycled over the sources in code-point order, nulls last. The target size is ``share``
    times the corpus word count. Each source is capped at ``max_epochs`` epochs, and any excess is
    redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.5
    max_epochs: float = 2
    block_words: int = BLOCK_WORDS
    seed: int = 0


class MixPlan(NamedTuple):
    """A mixing plan. ``row`` uniquely identifies an input row, even with null or duplicate ids."""

    documents: DataFrame  # row, doc_id, size, source, source_size, target
    schedule: DataFrame  # slot, offset, source, row, doc_id, size, epoch, start, length

    def taken_words(self) -> DataFrame:
        """Return every document with ``taken``, the words sampled from it across all epochs."""
        word_counts = self.schedule.groupBy("row").agg(F.sum("length").alias("taken"))
        return (
            self.documents.join(word_counts, "row", "left")
            .fillna(0, "taken")
            .drop("row")
        )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Build a mixing plan for ``docs`` (``doc_id``, ``text``, ``source``).

    Read the schedule in ``slot`` and ``offset`` order. Each row selects ``length`` words of a
    document, starting at word ``start``. Slot numbers may have gaps. Each source contributes its
    target word count, rounded to an integer.

    Null is treated as a separate source. Null or blank texts have no words and are never scheduled,
    and long texts span multiple blocks. Duplicate rows and rows with null ids count as separate
    documents. The result depends on the seed but not on the input partitioning.
    """
    doc_sizes = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        "source",
        coalesce(concat(lit("0"), "source"), lit("1")).alias("key"),  # null sorts last
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = materialize(_compute_source_targets(doc_sizes, config), "targets")
    documents = lookup_join(doc_sizes, sources, ["key"])
    blocks = _build_blocks(documents, config)
    slots = _assign_slots(sources)
    return MixPlan(
        documents.select("row", "doc_id", "size", "source", "source_size", "target"),
        blocks.join(slots, ["source_no", "block"]).select(
            "slot",
            "offset",
            "source",
            "row",
            "doc_id",
            "size",
            "epoch",
            "start",
            "length",
        ),
    )


def select_mixed_documents(
    docs: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each full row of ``docs`` once per epoch that samples at least half of its words.

    Rows that share an id are all returned for every epoch that selects any of them.
    """
    schedule = mix_sources(fill_missing_doc_ids(docs), config).schedule
    doc_epochs = schedule.groupBy("row", "doc_id", "size", "epoch").agg(
        F.sum("length").alias("taken")
    )
    return select_documents(
        docs, doc_epochs.filter("2 * taken >= size").select("doc_id", "epoch")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``target`` and grid interval (one point per block)."""
    source_sizes = doc_sizes.groupBy("key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = (
        add_sorted_row_numbers(source_sizes, [], ["key"], "source_no")
        .withColumn("weight", _source_weight(config.weights))
        .withColumn(
            "cap", expr("if(weight > 0, source_size, 0)") * float(config.max_epochs)
        )
    )
    sources = materialize(sources, "sources")
    uncapped_target = col("weight") * _solve_words_per_weight(sources, config.share)
    targets = (
        sources.withColumn("target", least("cap", uncapped_target))
        .withColumn("quota", expr("least(bigint(round(target)), floor(cap))"))
        .withColumn("blocks", ceil(col("quota") / config.block_words))
        .select("key", "source_no", "source_size", "target", "quota", "blocks")
    )
    return add_exclusive_running_sum(
        targets, [], ["source_no"], col("blocks"), "first_point", [STRETCH_BITS]
    )


def _solve_words_per_weight(sources: DataFrame, size_ratio: float) -> float:
    """Compute the words per unit of weight after redistributing the excess from capped sources.

    Each iteration redistributes the previous one's excess. This at least halves either the excess
    or the uncapped weight, so few iterations are needed regardless of the number of sources.
    """
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        flagged = sources.withColumn(
            "is_capped", col("cap") <= words_per_weight * col("weight")
        )
        total_words, num_capped, capped_words, uncapped_weight = flagged.selectExpr(
            "sum(source_size)",
            "count_if(is_capped)",
            "sum(if(is_capped, cap, 0))",
            "sum(if(is_capped, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (size_ratio * total_words - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            (col("source").eqNullSafe(name), weight) for name, weight in weights.items()
        ]
    else:
        cases = [
            (col("source_no") % len(weights) == i, w) for i, w in enumerate(weights)
        ]
    if any(weight < 0 for _, weight in cases):
        raise ValueError("Weights must not be negative")
    return coalesce(
        *(when(condition, float(weight)) for condition, weight in cases), lit(0.0)
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Return each used ``slot`` with its source and its rank within that source as ``block``."""
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    num_bits = max(total_blocks - 1, 1).bit_length()
    points = sources.sparkSession.range(2**num_bits).selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {num_bits}, '0')), 2, 10)) AS point",
        f"point DIV {CELL_POINTS} AS cell",
    )
    intervals = sources.filter("blocks > 0").selectExpr(
        "source_no",
        "first_point",
        "first_point + blocks - 1 AS last_point",
        f"explode(sequence(first_point DIV {CELL_POINTS},"
        f" (first_point + blocks - 1) DIV {CELL_POINTS})) AS cell",
    )
    candidates = points.join(materialize_if_large(intervals), "cell")
    slots = candidates.filter("point BETWEEN first_point AND last_point").select(
        "source_no", "slot"
    )
    return add_exclusive_running_sum(
        slots, ["source_no"], ["slot"], lit(1), "block", [STRETCH_BITS]
    )


def _build_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document spans in each ``block``, reshuffling the documents for every epoch."""
    doc_epochs = (
        documents.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", expr("explode(sequence(0, int((quota - 1) DIV source_size)))")
        )
        .withColumn("ticket", xxhash64(lit(config.seed), "epoch", "doc_id", "size"))
    )
    # Duplicate rows hash to the same sort key, so break ties by row to stay stable on task retries.
    partition_cols = ["source_no", "epoch"]
    size = col("size")
    with_offsets = add_exclusive_running_sum(
        doc_epochs,
        partition_cols,
        ["ticket"],
        size,
        "earlier",
        [HASH_RANGE_BITS],
        ["row"],
    )
    block_words = config.block_words
    block_ids = expr(
        f"sequence(begins DIV {block_words}, (ends - 1) DIV {block_words})"
    )
    return (
        with_offsets.withColumn("begins", expr("epoch * source_size + earlier"))
        .filter("begins < quota")
        .withColumn("ends", expr("least(begins + size, quota)"))
        .withColumn("block", explode(block_ids))
        .withColumns(
            {
                "offset": expr(f"greatest(begins - block * {block_words}, 0)"),
                "start": expr(f"greatest(block * {block_words} - begins, 0)"),
            }
        )
        .withColumn(
            "length", expr(f"least(ends - begins - start, {block_words} - offset)")
        )
    )
