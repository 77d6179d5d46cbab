"""Tests for cached encoding and incremental token counts against full-text tokenization."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, expr, lit
from tokenizers import Tokenizer

from siloweave.llm.token_counts import apply_edits, count_tokens
from siloweave.llm.tokenizer import Encoder, broadcast_tokenizer
from tests.comparison import assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, length: long, replacement: string>>"
)
TEXT_FRAGMENTS = [
    *"  \n\t\r'st.,!a1é種🌱\u00a0\u2003\u3000\x85\x1c",
    "'ll",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> Encoder:
    return Encoder(tokenizer_file.read_text(encoding="utf-8"))


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_chunked_encoding_matches_full_text_tokenization(encoder, plain_ids, texts):
    token_ids, counts = encoder.encode([text.encode() for text in texts])
    assert token_ids.tolist() == [token for text in texts for token in plain_ids(text)]
    assert counts.tolist() == [len(plain_ids(text)) for text in texts]


def test_unicode_characters_create_no_invalid_split_boundaries(encoder, plain_ids):
    characters = [chr(code_point) for code_point in (*range(0x3100), 0xFEFF)]
    text = "".join(f"a {c}{c} {c}\n\n{c}." for c in characters)
    assert encoder.encode([text.encode()])[0].tolist() == plain_ids(text)


def test_batch_encoding_matches_per_word_encoding_across_scripts(encoder, plain_ids):
    texts = [
        template.format(chr(code_point))
        for code_point in range(0x530)
        for template in ("{}", " {}s", "th{}re")
    ]
    token_ids, counts = encoder.encode([text.encode() for text in texts])
    assert token_ids.tolist() == [token for text in texts for token in plain_ids(text)]
    assert counts.tolist() == [len(plain_ids(text)) for text in texts]


def test_falls_back_to_per_word_encoding_if_separator_can_merge(tokenizer_file):
    # Add a synthetic BPE merge of "a" with the separator byte 0xFF.
    config = json.loads(tokenizer_file.read_text(encoding="utf-8"))
    vocabulary = config["model"]["vocab"]
    merges = config["model"]["merges"]
    vocabulary["aÿ"] = len(vocabulary)
    merges.insert(0, "a ÿ" if isinstance(merges[0], str) else ["a", "ÿ"])
    tokenizer_json = json.dumps(config)
    text = generate_text(2, 300)
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert Encoder(tokenizer_json).encode([text.encode()])[0].tolist() == expected


def test_cache_eviction_preserves_token_ids(tokenizer_file, plain_ids, monkeypatch):
    monkeypatch.setattr("siloweave.llm.tokenizer.CACHED_PARTS", 100)
    small_cache_encoder = Encoder(tokenizer_file.read_text(encoding="utf-8"))
    text = generate_text(1, 2000)
    assert (
        small_cache_encoder.encode([text.encode()])[0].tolist() == plain_ids(text)
        and len(small_cache_encoder) <= 100
    )


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(spark, str(tokenizer_file.with_name("word_bpe_49k.json")))


def test_token_counts_stay_exact_across_edit_batches_on_stored_trees(
    spark, plain_ids, tmp_path
):
    rng = random.Random(5)
    texts = [generate_text(n, rng.choice([0, 3, 100, 700])) for n in range(60)]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=600)) for _ in range(60)]
    counts_df = count_tokens(create_documents_df(spark, texts))

    def apply_random_edit(doc_id: int) -> dict:
        start = rng.randint(0, len(texts[doc_id]) + 2)
        length = rng.choice([0, 1, 2, 300, 10**6])
        replacement = rng.choice(
            ["", generate_text(doc_id, 250), *rng.choices(TEXT_FRAGMENTS, k=5)]
        )
        texts[doc_id] = (
            texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
        )
        return dict(start=start, length=length, replacement=replacement)

    for version in range(3):
        counts_df.write.parquet(str(tmp_path / str(version)))
        edits = [
            (n, [apply_random_edit(n) for _ in range(rng.randint(0, 8))])
            for n in range(len(texts))
        ]
        stored_df = spark.read.parquet(str(tmp_path / str(version)))
        counts_df = apply_edits(
            stored_df.join(create_df(spark, EDITS_SCHEMA, edits), "doc_id"),
            col("edits"),
        )
        expected = [(n, text, len(plain_ids(text))) for n, text in enumerate(texts)]
        assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_edit_at_any_offset_reencodes_only_nearby_text(spark, plain_ids):
    text = generate_text(1, 400)
    docs = (
        spark.range(len(text)).selectExpr("id AS doc_id").withColumn("text", lit(text))
    )
    edited_rows = apply_edits(
        count_tokens(docs), expr("array((doc_id, 1, ''))")
    ).collect()
    for row in edited_rows:
        assert row.n_tokens == len(
            plain_ids(text[: row.doc_id] + text[row.doc_id + 1 :])
        )
        assert 0 < row.reencoded_bytes < 600


def test_handles_edge_case_rows_and_edits(odd_docs, no_docs, plain_ids):
    counts_df = with_conflicting_columns(count_tokens(odd_docs))
    format_edit = "named_struct('start', {}, 'length', {}, 'replacement', {})".format
    edge_case_edits = [
        "NULL",
        format_edit("NULL", 5, "'x'"),
        format_edit(-9, "NULL", "'so '"),
        format_edit(3, -1, "NULL"),
    ]
    edited_df = apply_edits(
        counts_df, expr(f"if(doc_id = 3, NULL, array({', '.join(edge_case_edits)}))")
    )
    expected = [
        (
            doc_id,
            len(plain_ids(text)),
            len(plain_ids("so " * (doc_id != 3) + (text or ""))),
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        edited_df.select("doc_id", "previous_tokens", "n_tokens"), expected
    )
    assert apply_edits(count_tokens(no_docs), array()).collect() == []


def test_rejects_stale_token_count_tree(spark):
    stale_df = count_tokens(create_documents_df(spark, ["one"])).withColumn(
        "text", lit("one more")
    )
    with pytest.raises(Exception, match="without its tree"):
        apply_edits(stale_df, array()).collect()
