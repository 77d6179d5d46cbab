"""Checks for id gaps and late-arriving rows, since id watermarks rely on log order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr

from siloweave.functions.times import interval_lit, units_between
from siloweave.operators.idsets import WORD_BITS, pack_ids, unpack_ids
from siloweave.operators.running import add_exclusive_running_max
from siloweave.schema import INSTALLATION_COL, ROW_KEY


def summarize_id_gaps(log: DataFrame) -> DataFrame:
    """Summarize log id gaps per installation: gap count, missing id count and the longest gap."""

    def max_id_in_bitmap(bits_col: str) -> Column:
        return expr(
            f"shiftleft(word, {WORD_BITS}) + (length(bin(nullif({bits_col}, 0))) - 1)"
        )

    bitmaps = pack_ids(log, [INSTALLATION_COL])
    bitmaps = add_exclusive_running_max(
        bitmaps, [INSTALLATION_COL], ["word"], max_id_in_bitmap("bits"), "before_word"
    )
    gaps_by_size = (
        unpack_ids(bitmaps)
        .withColumn("previous", coalesce(max_id_in_bitmap("lower_bits"), "before_word"))
        .groupBy(INSTALLATION_COL, expr("coalesce(id - previous - 1, 0) AS size"))
        .agg(count("*").alias("ids"), expr("min(previous) + 1 AS start"))
    )
    return gaps_by_size.groupBy(INSTALLATION_COL).agg(
        expr("sum(ids) AS id_count"),
        expr("sum(IF(size > 0, ids, 0)) AS gaps"),
        expr("sum(size * ids) AS missing_ids"),
        expr("max(size) AS longest_gap"),
        expr("max_by(start, size) FILTER (WHERE size > 0) AS longest_gap_start"),
    )


def find_late_rows(
    log: DataFrame, grace_period: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the rows dated more than ``grace_period`` before a row with a lower id."""
    dated = log.filter("date IS NOT NULL").select(*ROW_KEY, "date").distinct()
    date = col("date")
    prev_max_date = col("latest_before")
    return (
        add_exclusive_running_max(
            dated, [INSTALLATION_COL], ["id"], date, "latest_before"
        )
        .filter(prev_max_date - date > interval_lit(grace_period))
        .select(*ROW_KEY, date, prev_max_date)
        .withColumn("days_late", units_between(date, prev_max_date, timedelta(days=1)))
    )
