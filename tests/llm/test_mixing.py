"""Tests for source mixing: per-source targets, scheduling and document sampling."""

import random
from collections import Counter, defaultdict

import pytest

from siloweave.llm.mixing import MixConfig, mix_sources, select_mixed_documents
from siloweave.llm.queries import source_mix
from tests.comparison import sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def reference_targets(source_sizes: dict, share: float = 1.5) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            share * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_targets_are_met(rows) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(source_sizes)
    for row in rows:
        assert (
            row.source_size == source_sizes[row.source]
            and 0 <= row.taken <= 2 * row.size
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(["a", "B", "é", None], [6, 1, 2, 1], k=600)
    rows = [
        (n, "w " * rng.randint(0, 90), "en", source, 0)
        for n, source in enumerate(sources)
    ]
    return documents(spark, rows)


def test_query_meets_targets_without_python_udfs(
    spark, sample_dir, sample_texts, capsys
):
    result_df = source_mix(spark, sample_dir)
    rows = result_df.collect()
    assert_targets_are_met(rows)
    word_counts = [
        (doc_id, len(text.encode().split())) for doc_id, text in sample_texts.items()
    ]
    assert sort_rows(row[:2] for row in rows) == sort_rows(word_counts)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_treats_edge_case_rows_as_separate_documents(odd_docs, no_docs, as_if_huge):
    rows = mix_sources(odd_docs).taken_words().collect()
    word_counts = [
        (row[0], len((row[1] or "").encode().split())) for row in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, row.size) for row in rows) == sort_rows(word_counts)
    assert_targets_are_met(rows)
    assert mix_sources(no_docs).taken_words().collect() == []


def test_schedules_many_skewed_sources_across_ranges(spark, monkeypatch):
    monkeypatch.setattr("siloweave.llm.mixing.STRETCH_BITS", 4)
    rows = [(n, "w " * (2000 // (n + 1) - 3), "en", f"host-{n}", 0) for n in range(600)]
    mix = mix_sources(documents(spark, rows), MixConfig(block_words=8))
    assert_targets_are_met(mix.taken_words().collect())
    slot_sources = mix.schedule.select("slot", "source").distinct().collect()
    assert len(slot_sources) == len(dict(slot_sources))


def test_oversized_share_samples_every_source_to_its_cap(docs):
    rows = mix_sources(docs, MixConfig(share=5)).taken_words().collect()
    assert all(
        (row.target, row.taken) == (2 * row.source_size, 2 * row.size) for row in rows
    )


def test_every_schedule_prefix_preserves_source_proportions(docs):
    config = MixConfig(block_words=20)
    schedule = sort_rows(mix_sources(docs, config).schedule.drop("row"))
    assert schedule == sort_rows(
        mix_sources(docs.repartition(5), config).schedule.drop("row")
    )

    words_by_slot = Counter()
    source_by_slot = {}
    read_offsets = defaultdict(int)
    for slot, offset, source, doc_id, size, epoch, start, length in schedule:
        assert (
            offset == words_by_slot[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        assert start == read_offsets[doc_id, epoch] and 0 < length <= size - start
        words_by_slot[slot] += length
        read_offsets[doc_id, epoch] += length
    assert (
        max(words_by_slot.values()) == 20
        and sum(words < 20 for words in words_by_slot.values()) <= 4
    )

    total_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for num_slots, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - num_slots * total_counts[s] / len(source_by_slot))
            < 5
            for s in total_counts
        )


def test_source_weights_and_seed_control_sampling(docs):
    def count_sampled_documents(seed: int) -> Counter:
        config = MixConfig({"a": 1, None: 9}, share=0.5, max_epochs=3, seed=seed)
        mixed_df = select_mixed_documents(docs, config)
        assert mixed_df.columns == docs.columns
        return Counter((row.source, row.doc_id) for row in mixed_df.collect())

    first = count_sampled_documents(1)
    second = count_sampled_documents(2)
    assert {(source, copies) for (source, _), copies in first.items()} == {
        ("a", 1),
        (None, 3),
    }
    assert first != second
