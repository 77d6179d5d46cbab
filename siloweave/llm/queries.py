"""Corpus operators with production settings. Each takes a SparkSession and a table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from siloweave.llm.documents import read_table, text_bytes
from siloweave.llm.embedding_dedup import group_similar_embeddings
from siloweave.llm.licenses import scan_licenses
from siloweave.llm.mixing import mix_sources
from siloweave.llm.packing import build_packing_layout
from siloweave.llm.quality_classifier import fit_text_model, score_quality
from siloweave.llm.quality_rules import BASE_POLICY, apply_policy, write_rule_results
from siloweave.llm.sharding import assign_shards
from siloweave.llm.simhash import group_by_simhash

SHARDS = 8


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted source mix."""
    word_counts = mix_sources(read_table(spark, sf_dir, "documents")).taken_words()
    return word_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report license phrases and notices per document. ``score`` is the max containment, or 0."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality model and score documents, with ``source`` as host and ``lang`` as path."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return score_quality(
        docs, fit_text_model(docs, labels), col("source"), col("lang"), labels
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's similarity links and near-duplicate group."""
    return group_similar_embeddings(read_table(spark, sf_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules and result under the current policy."""
    return apply_policy(
        write_rule_results(read_table(spark, sf_dir, "documents"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.accepts(col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts.

    Shards are balanced by bytes, so changing their count needs a new plan; ``grown_shard`` is null.
    """
    passthrough_cols = crc32(text_bytes()).alias("text_crc32"), lit("bytes").alias(
        "law"
    )
    assignments = assign_shards(
        read_table(spark, sf_dir, "documents"), shards=SHARDS, carried=passthrough_cols
    )
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return build_packing_layout(read_table(spark, sf_dir, "documents"))
