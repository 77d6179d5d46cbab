"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from siloweave.llm import components
from siloweave.llm.tokenizer import DEFAULT_TOKENIZER_FILE
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls in every column, empty and very long texts, duplicates and conflicting columns."""
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    """An empty documents DataFrame."""
    return documents(spark, [])


@pytest.fixture
def link_plans(monkeypatch, capsys) -> list[str]:
    """Capture the executed plan of each edge DataFrame passed to ``connected_roots``."""
    plans = []
    connected_roots = components.connected_roots

    def connected_roots_spy(edges):
        edges.collect()
        edges.explain()
        plans.append(capsys.readouterr().out)
        return connected_roots(edges)

    monkeypatch.setattr(components, "connected_roots", connected_roots_spy)
    return plans


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Sample document texts keyed by ``doc_id``."""
    table = pq.read_table(Path(sample_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    """Path to the default tokenizer file."""
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a function that computes reference token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
