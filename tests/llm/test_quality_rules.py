"""Tests for quality rule results, filtering policies and rule ablations."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siloweave.llm import quality_rules as rules
from siloweave.llm.queries import quality_verdicts
from siloweave.plain_sql import load_sql_for_query
from tests.comparison import assert_matches_sql, sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

# Synthetic texts that deliberately violate quality rules.
UPPERCASE_TEXT = generate_text(1, 50).replace("é", "e").upper()
PIPE_SEPARATED_TEXT = generate_text(2, 50).replace(" ", " | ")
EXCLAMATION_TEXT = generate_text(3, 50).replace(" ", "! ")


@settings(deadline=None, database=None)
@given(st.text(" \n\t\r\x0bab#é🌱\u00a0", max_size=120))
def test_text_metrics_match_naive_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    ngrams = [words[n : n + 5] for n in range(len(words) - 4)]
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(5)
    }
    metrics = rules.measure(text.encode())
    assert (metrics.n_words, metrics.word_chars) == (len(words), len("".join(words)))
    assert (metrics.n_symbols, metrics.n_repeat_words) == (
        text.count("#"),
        len(repeated_positions),
    )
    assert metrics.n_dup_lines == sum(line in lines[:n] for n, line in enumerate(lines))


def test_overlapping_ngrams_count_each_word_once():
    assert rules.measure(b"a a a a a").n_repeat_words == 0
    assert rules.measure(b"b a a a a a a b").n_repeat_words == 6
    assert rules.measure(b"a b c d e x a b c d e").n_repeat_words == 10


def test_query_matches_reference_sql(spark, sample_dir, odd_docs, no_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "odd" / "documents.parquet"))
    no_docs.write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    for data_dir in (sample_dir, str(tmp_path / "odd"), str(tmp_path / "empty")):
        assert_matches_sql(
            quality_verdicts(spark, data_dir),
            load_sql_for_query(quality_verdicts),
            data_dir,
        )


def test_rule_results_cover_all_rows_and_empty_text_fails_one_rule(odd_docs):
    rule_results_df = rules.write_rule_results(odd_docs)
    assert rule_results_df.count() == len(EDGE_CASE_ROWS)
    assert sort_rows(
        rule_results_df.filter("n_words = 0").select("failures").distinct()
    ) == [(1,)]


def test_ratio_at_threshold_passes(spark):
    passage = "uno dos tres cuatro cinco "
    texts = [passage + generate_text(1, num_words) + passage for num_words in (40, 39)]
    texts += [generate_text(2, 10), generate_text(2, 9)]
    result_df = rules.apply_policy(
        rules.write_rule_results(create_documents_df(spark, texts))
    )
    assert [kept for _, kept in sort_rows(result_df.select("doc_id", "kept"))] == [
        True,
        False,
    ] * 2


def test_policies_and_ablations_need_only_stored_rule_results(spark, tmp_path):
    path = str(tmp_path / "ledger")
    rules.write_rule_results(
        create_documents_df(
            spark,
            [
                generate_text(0, 50),
                UPPERCASE_TEXT,
                PIPE_SEPARATED_TEXT,
                EXCLAMATION_TEXT,
                "NO WAY OUT",
            ],
        ),
        path,
    )
    rule_results_df = spark.read.parquet(path)

    comparison_df = rules.compare_policies(
        rule_results_df, rules.BASE_POLICY, rules.CURRENT_POLICY
    )
    assert sort_rows(comparison_df.drop("words")) == [
        (False, False, 1),
        (True, False, 2),
        (True, True, 2),
    ]
    ablations = {
        rule: tuple(counts)
        for rule, *counts in rules.compute_rule_ablations(rule_results_df).collect()
    }
    assert ablations["mostly_capitals"] == (2, 1, 50)
    assert ablations["too_few_words"] == ablations["many_exclamations"] == (1, 0, 0)
    strict_policy = rules.Policy(3, fatal=(), minor=["many_exclamations"], tolerated=0)
    assert sort_rows(
        rules.apply_policy(rule_results_df, strict_policy)
        .filter("NOT kept")
        .select("doc_id")
    ) == [(3,)]


def test_rejects_unknown_rule():
    with pytest.raises(ValueError):
        rules.rule_mask(["misspelt"])
