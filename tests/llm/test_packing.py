"""Tests for bin packing by linear grouping and for lossless sequence packing."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siloweave.llm.bins import BinPlan
from siloweave.llm.linear_grouping import plan_by_linear_grouping
from siloweave.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    build_packing_layout,
)
from siloweave.llm.queries import packed_pieces
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


def assert_valid_packing(
    pieces: list, tokenized_docs: list[tuple[int, list[int]]], capacity: int
) -> int:
    expected = []
    for doc_id, token_ids in tokenized_docs:
        end_offsets = sorted(range(len(token_ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            checksum = zlib.crc32(np.array(token_ids[start:end], "<u4").tobytes())
            expected.append((doc_id, piece, start, end - start, checksum))
    assert_same_rows([piece[:5] for piece in pieces], expected)

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(
    counts=st.dictionaries(
        st.integers(1, 60), st.sampled_from([1, 2, 7, 1000, 10**11])
    ),
    groups=st.sampled_from([1, 3, 50]),
)
def test_every_item_is_placed_once_and_no_bin_overflows(counts, groups):
    plan = plan_by_linear_grouping(counts, 60, groups, small_share=1 / 6)
    placed_counts = Counter()
    for placement in plan.placements:
        assert placement.first_rank == placed_counts[placement.size]
        placed_counts[placement.size] += placement.bins * placement.per_bin
    assert placed_counts == counts and all(0 <= run.room < 60 for run in plan.runs)


def test_linear_grouping_beats_best_fit_decreasing_worst_case():
    counts = {510: 600, 270: 600, 260: 600, 230: 1200}
    greedy_plan = BinPlan(1000)
    greedy_plan.best_fit_decreasing(counts)
    assert (plan_by_linear_grouping(counts, 1000, 5, 0.2).bins, greedy_plan.bins) == (
        900,
        1100,
    )


def test_packs_sample_into_minimum_number_of_sequences(
    spark, sample_dir, sample_texts, plain_ids
):
    tokenized_docs = [
        (doc_id, [*plain_ids(text), 0]) for doc_id, text in sample_texts.items()
    ]
    num_sequences = assert_valid_packing(
        packed_pieces(spark, sample_dir).collect(), tokenized_docs, 2048
    )
    assert num_sequences == math.ceil(
        sum(len(token_ids) for _, token_ids in tokenized_docs) / 2048
    )


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, plain_ids, as_if_huge
):
    tokenized_docs = [(row[0], [*plain_ids(row[1]), 0]) for row in EDGE_CASE_ROWS]
    assert_valid_packing(build_packing_layout(odd_docs).collect(), tokenized_docs, 2048)
    assert build_packing_layout(no_docs).collect() == []


def test_documents_round_trip_through_assembled_sequences(spark, plain_ids):
    rng = random.Random(0)
    texts = [" a" * n for n in (30, 31, 32, 63)] + [
        generate_text(n, rng.randint(0, 30)) for n in range(80)
    ]
    packed_df = pack_pieces(
        split_into_pieces(create_documents_df(spark, texts), 32, end_id=50256), 32
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    restored_ids = [[] for _ in texts]
    for piece in packed_df.orderBy("piece").collect():
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored_ids == [[*plain_ids(text), 50256] for text in texts]
    with pytest.raises(ValueError, match="longer"):
        pack_pieces(packed_df, 31)
