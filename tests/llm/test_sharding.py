"""Tests for histogram-based best-fit decreasing and the resulting shard assignments."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, octet_length

from siloweave.llm.queries import shard_manifest
from siloweave.llm.search_tree import SearchTree
from siloweave.llm.sharding import (
    assign_shards,
    plan_equal_shards,
    plan_shards,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

SIZES = st.lists(st.integers(1, 12) | st.integers(1, 130), max_size=80)


def group_by_bin(placements) -> dict[int, list[int]]:
    bins = defaultdict(list)
    ranks_by_size = defaultdict(list)
    for size, first_rank, first_bin, num_bins, per_bin, _ in placements:
        for offset in range(num_bins * per_bin):
            bins[first_bin + offset // per_bin].append(size)
            ranks_by_size[size].append(first_rank + offset)
    assert all(
        sorted(ranks) == list(range(len(ranks))) for ranks in ranks_by_size.values()
    )
    return bins


def sum_bytes_per_shard(rows) -> Counter:
    shard_bytes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_bytes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_bytes


def test_search_tree_stays_balanced_on_sorted_keys():
    tree = SearchTree()
    for key in range(4000):
        tree.add((key,))
    assert [tree.take_at_least((999.5,)) for _ in range(2000)] == [
        (k,) for k in range(1000, 3000)
    ]
    assert tree.take_at_least((4000,)) is None and len(list(tree)) == 2000
    assert tree.height <= 1.45 * math.log2(2000)


@settings(deadline=None, database=None)
@given(SIZES)
def test_shard_plan_matches_naive_best_fit_decreasing(sizes):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= 100]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    assert group_by_bin(plan_shards(Counter(sizes), 100)) == dict(enumerate(bins))


@settings(deadline=None, database=None, max_examples=300)
@given(SIZES, st.integers(1, 9))
@example([1] * 5, 4)
def test_fixed_shard_count_bounds_skew_by_largest_group(sizes, num_shards):
    bins = group_by_bin(plan_equal_shards(Counter(sizes), num_shards))
    assert set(bins) <= set(range(num_shards)) and sorted(
        sum(bins.values(), [])
    ) == sorted(sizes)
    loads = [sum(bins[shard]) for shard in range(num_shards)]
    assert max(loads) - min(loads) <= max(sizes, default=0)


def test_splits_sample_into_eight_balanced_shards(spark, sample_dir, sample_texts):
    rows = shard_manifest(spark, sample_dir).collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert len({(encoded_texts[row.doc_id], row.shard) for row in rows}) == len(
        set(encoded_texts.values())
    )
    shard_bytes = sum_bytes_per_shard(rows)
    assert sorted(shard_bytes) == list(range(8)) and max(
        shard_bytes.values()
    ) < 1.002 * min(shard_bytes.values())


def test_oversized_group_gets_own_shard_and_others_stay_balanced(spark, as_if_huge):
    texts = [generate_text(0, 20)] * 200 + [
        generate_text(n, 5 + n % 30) for n in range(1, 400)
    ]
    shard_bytes = sum_bytes_per_shard(
        assign_shards(create_documents_df(spark, texts), shards=8).collect()
    )
    assert shard_bytes.pop(0) == 200 * (len(texts[0].encode()) + 1)
    assert len(shard_bytes) == 7 and max(shard_bytes.values()) < 1.02 * min(
        shard_bytes.values()
    )


def test_write_shards_respects_capacity_and_preserves_columns(spark, tmp_path):
    docs = create_documents_df(
        spark, [generate_text(n, 30 * (n % 40)) for n in range(200)]
    )
    write_shards(
        docs, str(tmp_path / "shards"), capacity=100_000, group=col("doc_id") % 50
    )
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(shards_df.select("document.*"), docs)
    sized_df = shards_df.withColumn("size", octet_length("document.text") + 1)
    shard_bytes = sum_bytes_per_shard(sized_df.collect())
    assert max(shard_bytes.values()) <= 100_000 and len(shard_bytes) == math.ceil(
        shard_bytes.total() / 100_000
    )
    assert (
        shards_df.select(col("document.doc_id") % 50, "shard").distinct().count() == 50
    )


def test_assigns_slot_to_every_edge_case_row(odd_docs, no_docs):
    rows = assign_shards(odd_docs, shards=3).collect()
    expected = [(row[0], len((row[1] or "").encode()) + 1) for row in EDGE_CASE_ROWS]
    assert_same_rows([row[:2] for row in rows], expected)
    assert sorted(sum_bytes_per_shard(rows)) == [0, 1, 2]
    assert assign_shards(no_docs, shards=3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(odd_docs)
