"""Turn raw documents into packed training sequences in five stages.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` unchanged,
including any extra columns. Null text is treated as empty, text is never truncated, and empty input
produces empty output. A row without ``doc_id`` is identified by its text. Rows that share an id are
filtered together: all are kept if any of them passes. Each operator documents its tie-breaking.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siloweave.llm.documents import fill_missing_doc_ids, select_documents, read_table
from siloweave.llm.mixing import select_mixed_documents
from siloweave.llm.packing import build_packing_layout
from siloweave.llm.quality_classifier import drop_low_quality, fit_text_model
from siloweave.llm.quality_rules import apply_policy, write_rule_results
from siloweave.llm.simhash import drop_near_duplicates
from siloweave.session import build_session
from siloweave.storage import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including empty documents."""
    policy_results = apply_policy(write_rule_results(fill_missing_doc_ids(docs)))
    return select_documents(docs, policy_results.filter("kept").select("doc_id"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the classifier scores as more likely low quality than high quality.

    The model is trained on the unfiltered corpus, because few low-quality examples pass the rules.
    """
    labels = read_table(spark, sf_dir, "labels")
    model = fit_text_model(read_table(spark, sf_dir, "documents"), labels)
    return drop_low_quality(docs, model, col("source"), col("lang"), labels)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group and drop duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the words."""
    return select_mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences of 2,048 tokens."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
