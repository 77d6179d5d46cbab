"""Tests for license phrase matching, and for the containment join against a brute-force scan."""

import random
import re

import pytest

from siloweave.llm.licenses import TEMPLATES, block_width, scan_licenses
from siloweave.llm.queries import license_findings
from tests.comparison import sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_matches(text: str, threshold: float) -> list[tuple]:
    words, matches = reference_tokenize(text), set()
    for label, template in TEMPLATES:
        template_words = set(reference_tokenize(template))
        width = block_width(len(reference_tokenize(template)))
        for start in range(0, len(words), width // 2):
            containment = len(
                template_words.intersection(words[start : start + width])
            ) / len(template_words)
            if containment >= threshold:
                matches.add((start, width, label, containment))
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def corrupt_notice(template: str) -> str:
        # Replace random words to build a synthetic, deliberately corrupted notice.
        return (
            " ".join(
                word if rng.random() < 0.85 else "xx\n" for word in template.split()
            )
            + " "
        )

    fragments = [
        *(corrupt_notice(text) for _, text in TEMPLATES * 4),
        *(generate_text(n, n) for n in range(40)),
    ]
    texts = ["".join(rng.choices(fragments, k=4)) for _ in range(150)]
    rows = scan_licenses(
        create_documents_df(spark, texts), min_containment=threshold
    ).collect()
    notices = {row.doc_id: list(map(tuple, row.notices)) for row in rows}
    assert notices == {
        n: brute_force_matches(text, threshold) for n, text in enumerate(texts)
    }
    assert any(notices.values())


def test_query_returns_expected_findings(spark, tmp_path):
    texts = [
        "Licensed under CC BY-NC 4.0. ALL rights\nreserved; cc_by",
        "general public licenses, écc by, cc bý",
        "Licensed\nunder the Apache (tm) License, Version 2.0",
        generate_text(1, 50_000) + "all rights reserved",
        None,
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_rows(license_findings(spark, str(tmp_path))) == [
        (0, 12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (1, 7, 0, None, None, "", "", 0.0),
        (2, 9, 0, None, None, "", "apache-2.0", 1.0),
        (3, 50_003, 1, 50_000, 50_000, "reserved", "reserved", 1.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]


def test_labels_sample_documents_with_license_notices(spark, sample_dir, sample_texts):
    labelled_df = (
        license_findings(spark, sample_dir).filter("labels != ''").select("doc_id")
    )
    expected = [
        (doc_id,)
        for doc_id, text in sample_texts.items()
        if brute_force_matches(text, 0.9)
    ]
    assert (
        set(expected) <= set(sort_rows(labelled_df))
        and len(expected) >= labelled_df.count() - 2
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [
        (row[0], len(reference_tokenize(row[1])), [], []) for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(scan_licenses(odd_docs)) == sort_rows(expected)
    assert scan_licenses(no_docs).collect() == []
