"""Helpers for reading corpus tables and filtering documents by id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from siloweave.operators.idsets import id_bit, id_word, pack_ids
from siloweave.operators.joins import materialize_if_large
from siloweave.storage import join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, which Python splits only on the six ASCII whitespace characters."""
    return text_or_empty().cast("binary")


def fill_missing_doc_ids(docs: DataFrame) -> DataFrame:
    """Fill null ``doc_id`` values with a hash of the document text."""
    return docs.withColumn("doc_id", _doc_id_or_hash())


def select_documents(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per distinct row of ``selected_ids`` with its id.

    Ids are matched against ``fill_missing_doc_ids(docs)``. They are packed into a bitmap of 64-bit
    words, so document text is shuffled only if the bitmap exceeds the session's broadcast threshold.
    """
    return (
        _flag_listed_documents(docs, selected_ids, "inner")
        .filter("is_listed")
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``select_documents`` would not select, unchanged.

    Prefer this for filters that drop few documents: the excluded ids can still be broadcast when
    joining on the retained ids would shuffle all document text.
    """
    return (
        _flag_listed_documents(docs, excluded_ids.select("doc_id"), "left")
        .filter("NOT is_listed")
        .select("row.*")
    )


def _flag_listed_documents(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    group_columns = [column for column in ids.columns if column != "doc_id"]
    bitmap = pack_ids(ids.withColumnRenamed("doc_id", "id"), group_columns).select(
        "word", "bits"
    )
    keyed_docs = docs.select(_doc_id_or_hash().alias("id"), struct("*").alias("row"))
    joined = keyed_docs.withColumn("word", id_word()).join(
        materialize_if_large(bitmap), "word", how
    )
    return joined.withColumn(
        "is_listed", coalesce("bits", lit(0)).bitwiseAND(id_bit()) != 0
    )


def _doc_id_or_hash() -> Column:
    # Synthetic ids are at least 2**62, so real ids take precedence wherever the minimum is chosen.
    synthetic_id = shiftrightunsigned(xxhash64(text_or_empty()), 2) + 2**62
    return coalesce(col("doc_id").cast("bigint"), synthetic_id)
