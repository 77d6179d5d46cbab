"""Tests for selecting and excluding documents by ID."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from siloweave.llm.documents import exclude_documents, select_documents
from siloweave.storage import materialize
from tests.comparison import assert_same_rows, create_df


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("ids", [[], [-5, -5, 0, 3, 64 + 4, 2**62]])
def test_select_and_exclude_return_complementary_rows(
    spark, odd_docs, session_settings, threshold, ids
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    ids_df = create_df(spark, "doc_id long", [(doc_id,) for doc_id in ids])
    input_rows = odd_docs.collect()
    assert_same_rows(
        select_documents(odd_docs, ids_df), [r for r in input_rows if r.doc_id in ids]
    )
    assert_same_rows(
        exclude_documents(odd_docs, ids_df),
        [r for r in input_rows if r.doc_id not in ids],
    )


def test_excluding_few_documents_avoids_shuffle(spark, session_settings, capsys):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    sparse_ids_df = spark.range(20_000).select(
        xxhash64("id").alias("doc_id"), F.hex("id")
    )
    docs = materialize(sparse_ids_df.toDF("doc_id", "text"), "documents")
    is_excluded = col("doc_id") % 1000 == 0

    select_documents(docs, docs.filter(~is_excluded).select("doc_id")).explain()
    assert "Exchange hashpartitioning" in capsys.readouterr().out
    exclude_documents(docs, docs.filter(is_excluded)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
