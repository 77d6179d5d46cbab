"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from siloweave.llm.documents import read_table
from siloweave.session import concurrently
from tests.comparison import sort_rows


@pytest.fixture
def each_stage(spark, sample_dir):
    def run_stages(docs) -> dict[str, list]:
        names, stages = zip(*corpus_pipeline.STAGES)
        results = concurrently(
            spark, lambda stage: stage(spark, docs, sample_dir).collect(), stages
        )
        return dict(zip(names, results))

    return run_stages


def test_pipeline_applies_every_stage(spark, sample_dir, monkeypatch):
    stage_outputs = []
    original_materialize = corpus_pipeline.materialize

    def spy_materialize(df, label):
        stage_outputs.append(original_materialize(df, label))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])

    raw, rule_filtered, classifier_filtered, deduplicated, mixed = (
        df.collect() for df in [docs, *stage_outputs[:-1]]
    )
    assert (
        set(raw)
        > set(rule_filtered)
        >= set(classifier_filtered)
        > set(deduplicated)
        > set(mixed)
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    assert set(Counter(mixed).values()) == {1, 2}
    assert sort_rows(pieces_df.filter("piece = 0").select("doc_id")) == sort_rows(
        row[:1] for row in mixed
    )

    retained_ids = {row.doc_id for row in classifier_filtered}
    confusion_matrix = Counter(
        (row.quality, row.doc_id in retained_ids) for row in labels_df.collect()
    )
    assert (
        confusion_matrix[1, False] < 0.05 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    )


def test_near_duplicate_search_avoids_broadcast_join(
    spark, sample_dir, odd_docs, link_plans
):
    corpus_pipeline.remove_near_duplicates(spark, odd_docs, sample_dir)
    (plan,) = link_plans
    assert "Join" in plan and "Broadcast" not in plan


def test_each_stage_handles_edge_case_rows(each_stage, odd_docs):
    *filtered_outputs, pieces = each_stage(odd_docs).values()
    input_rows = odd_docs.collect()
    assert all(rows and set(rows) <= set(input_rows) for rows in filtered_outputs)
    assert [row[0] for row in sort_rows(filtered_outputs[0])] == [
        None,
        None,
        -5,
        -5,
        -5,
        10,
        11,
        12,
    ]
    assert set(filtered_outputs[0]) <= set(filtered_outputs[1])
    assert sum(piece.piece == 0 for piece in pieces) == len(input_rows)


def test_each_stage_handles_empty_input(each_stage, no_docs):
    assert list(each_stage(no_docs).values()) == [[]] * 5
