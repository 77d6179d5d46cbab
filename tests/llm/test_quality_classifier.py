"""Tests for the text quality classifier on held-out labels, and for host and path priors."""

import pytest
from pyspark.sql.functions import col, expr

from siloweave.llm.documents import read_table
from siloweave.llm.quality_classifier import (
    drop_low_quality,
    fit_text_model,
    score_quality,
    parse_host_and_path,
)
from siloweave.llm.queries import quality_scores
from tests.comparison import assert_same_rows, create_df, sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def score_by_source(docs, model, labels_df=None):
    return score_quality(docs, model, col("source"), col("lang"), labels_df)


@pytest.fixture(scope="module")
def neutral(spark):
    return fit_text_model(documents(spark, []), create_df(spark, LABEL_SCHEMA, []))


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    train_df = labels_df.filter("doc_id % 2 = 0")
    held_out_df = labels_df.filter("doc_id % 2 = 1")
    scores_df = score_by_source(
        docs, fit_text_model(docs, train_df, max_training_rows=150), train_df
    )
    predictions_by_label = (
        scores_df.select("doc_id", "kept")
        .join(held_out_df, "doc_id")
        .groupBy("quality")
    )
    retention_rates = dict(predictions_by_label.agg(expr("avg(int(kept))")).collect())
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_query_scores_every_document(spark, sample_dir, sample_texts):
    scores = quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scores) == sorted(sample_texts)
    assert all(
        0 <= row.quality <= 1 and row.kept == (row.quality >= 0.5) for row in scores
    )


def test_neutral_model_uses_site_priors_with_shrinkage_for_sparse_sites(spark, neutral):
    # (positive, negative) label counts per host and path. Each site also gets one unlabelled document.
    site_label_counts = {
        ("news", "a"): (38, 2),
        ("news", "b"): (36, 4),
        ("news", "forum"): (12, 28),
        ("news", "new"): (0, 0),
        ("wiki", "a"): (39, 1),
        ("wiki", "b"): (38, 2),
        ("spam", "a"): (2, 38),
        ("spam", "b"): (3, 37),
        ("spam", "new"): (0, 0),
        ("tiny", "a"): (0, 1),
        ("unknown", "a"): (0, 0),
    }
    rows = [
        (*site, quality)
        for site, (positives, negatives) in site_label_counts.items()
        for quality in [1] * positives + [0] * negatives + [None]
    ]
    docs = documents(
        spark, [(n, "text", path, host, 4) for n, (host, path, _) in enumerate(rows)]
    )
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, row[2]) for n, row in enumerate(rows)]
    )
    scores = score_by_source(docs, neutral, labels_df).collect()
    unlabelled_scores = {
        rows[s.doc_id][:2]: s.quality for s in scores if rows[s.doc_id][2] is None
    }

    global_prior = (
        sum(positives for positives, _ in site_label_counts.values())
        + len(site_label_counts) / 2
        + 1
    ) / (len(rows) + 2)
    assert unlabelled_scores["unknown", "a"] == pytest.approx(global_prior)
    assert (
        unlabelled_scores["spam", "a"] < unlabelled_scores["tiny", "a"] < global_prior
    )
    assert (
        unlabelled_scores["spam", "new"] < 0.2
        and unlabelled_scores["news", "new"] > 0.65
    )
    assert (
        unlabelled_scores["news", "forum"] < 0.5 < 0.85 < unlabelled_scores["news", "a"]
    )


def test_retains_all_documents_with_neutral_score_without_labels(odd_docs, neutral):
    scores_df = score_by_source(odd_docs, neutral).select("quality", "kept")
    assert sort_rows(scores_df) == [(0.5, True)] * len(EDGE_CASE_ROWS)


def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(0, 0), (0, 0), (7, 0), (10, 1), (-5, 1), (3, None), (None, 1)],
    )
    model = fit_text_model(odd_docs, labels_df)
    scores = score_by_source(odd_docs, model, labels_df).collect()
    assert sort_rows((row.doc_id,) for row in scores) == sort_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    predictions = {row.doc_id: row.kept for row in scores}
    assert (predictions[0], predictions[1], predictions[11]) == (False, False, True)
    assert score_by_source(no_docs, model, labels_df).collect() == []


def test_drops_low_quality_documents_and_leaves_others_unchanged(spark):
    high_quality_rows = [
        (n, generate_text(seed, 60), "en", "a", 1)
        for seed, n in enumerate([*range(8), None])
    ]
    spam_rows = [
        (n, "$$$ WIN ### " * 20, "en", "a", 1) for n in [*range(100, 108), None]
    ]
    docs = documents(spark, high_quality_rows + spam_rows)
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n < 100)) for n in [*range(5), *range(100, 105)]]
    )
    filtered_df = drop_low_quality(
        docs, fit_text_model(docs, labels_df), col("source"), col("lang")
    )
    assert_same_rows(filtered_df, documents(spark, high_quality_rows).collect())


def test_parses_host_and_first_path_segment_from_url(spark):
    urls_df = create_df(
        spark, "url string", [("https://A.example.com/en/1?x",), ("no url",), (None,)]
    )
    sites_df = urls_df.select(*parse_host_and_path(col("url")))
    assert sort_rows(sites_df) == [(None, None), (None, None), ("a.example.com", "en")]
