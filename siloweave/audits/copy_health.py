"""Completeness and freshness checks for the consolidated activity table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    sha2,
    struct,
    substring,
    when,
    year,
)

from siloweave.operators.idsets import count_distinct_ids
from siloweave.operators.joins import lookup_join
from siloweave.operators.ranges import filter_by_id_ranges
from siloweave.operators.ranks import bottom_n_per_group
from siloweave.plans.activity import (
    ActivityRules,
    select_action_attributes,
    select_user_attributes,
    is_on_or_after,
    get_processed_id_ranges,
)
from siloweave.schema import ACTION_KEY, INSTALLATION_COL, ROW_KEY, USER_KEY
from siloweave.storage import materialize


def compare_with_log(
    log: DataFrame, copied: DataFrame, rules: ActivityRules
) -> DataFrame:
    """Full outer join the log and the copied rows, returning one row per key with the log's values.

    ``qualifies`` is null if the key is not in the log, and ``copies`` counts its copied rows.
    ``differs`` is true if the key is in both tables and any copied row differs from the log row.
    """
    values = struct("user_id", "date", "action_id")
    # All copies match the log row if and only if both their min and max do.
    copy_stats = copied.groupBy(ROW_KEY).agg(
        count("*").alias("copies"),
        F.min(values).alias("lowest"),
        F.max(values).alias("highest"),
    )
    in_both = col("qualifies").isNotNull() & col("copies").isNotNull()
    differs = in_both & ((col("lowest") != values) | (col("highest") != values))
    return (
        rules.mark(log)
        .dropDuplicates(ROW_KEY)
        .join(copy_stats, ROW_KEY, "full")
        .withColumns({"differs": differs, "copies": coalesce("copies", lit(0))})
        .drop("lowest", "highest")
    )


def reconcile_with_log(
    log: DataFrame,
    copied: DataFrame,
    watermarks: Mapping[int, int],
    rules: ActivityRules,
) -> DataFrame:
    """Return the keys up to each watermark where the copy and log disagree, with the ``issue``."""
    id_ranges = get_processed_id_ranges(watermarks)
    compared = compare_with_log(
        filter_by_id_ranges(log, id_ranges),
        filter_by_id_ranges(copied, id_ranges),
        rules,
    )
    issue = (
        when(col("copies") == 0, when(col("qualifies"), "missing"))
        .when(col("qualifies").isNull(), "gone")
        .when(~col("qualifies"), "unqualified")
        .when(col("differs"), "changed")
        .when(col("copies") > 1, "repeated")
    )
    return compared.select(*ROW_KEY, issue.alias("issue"), "copies").filter(
        "issue IS NOT NULL"
    )


def sync_backlog(log: DataFrame, copied: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each installation's backlog beyond its watermark and its sync state."""
    is_pending = expr("max_ual IS NULL OR id > max_ual")
    rows = lookup_join(log, watermarks, [INSTALLATION_COL], "left").withColumn(
        "pending", is_pending
    )
    stats_by_status = count_distinct_ids(
        rows,
        [INSTALLATION_COL, "pending"],
        "ids",
        last_id=(F.max, "id"),
        oldest=(F.min, "date"),
    )
    log_stats = stats_by_status.groupBy(INSTALLATION_COL).agg(
        F.max("last_id").alias("log_max_id"),
        expr("sum(ids) FILTER (WHERE pending) AS pending_rows"),
        expr("min(oldest) FILTER (WHERE pending) AS oldest_pending"),
    )
    copy_stats = copied.groupBy(INSTALLATION_COL).agg(
        F.max("id").alias("copied_max_id")
    )
    state = (
        when(col("max_ual").isNull(), "no_watermark")
        .when(col("log_max_id").isNull(), "empty_log")
        .when(col("log_max_id") < col("max_ual"), "log_shrunk")
        .when(col("copied_max_id") > col("max_ual"), "interrupted")
        .when(col("pending_rows") > 0, "behind")
        .otherwise("current")
    )
    return (
        watermarks.join(log_stats, INSTALLATION_COL, "full")
        .join(copy_stats, INSTALLATION_COL, "full")
        .fillna(0, "pending_rows")
        .select(
            INSTALLATION_COL,
            "max_ual",
            "log_max_id",
            "copied_max_id",
            "pending_rows",
            "oldest_pending",
            state.alias("state"),
        )
    )


def count_exclusion_reasons(
    log: DataFrame, watermarks: DataFrame, rules: ActivityRules
) -> DataFrame:
    """Count each installation's log rows by the first rule that excludes them from the sync.

    User rules are evaluated last, so rows can be aggregated before the join to users.
    """
    rows = lookup_join(log, watermarks, [INSTALLATION_COL], "left")
    visibility = select_action_attributes(
        rules.actions, expr("to_display <=> 1 AS is_visible")
    )
    row_reason = (
        when(col("max_ual").isNull(), "no_watermark")
        .when(col("id") <= col("max_ual"), "already_seen")
        .when(col("date").isNull(), "no_date")
        .when(~is_on_or_after(rules.start), f"before_{rules.start.year}")
        .when(col("is_visible").isNull(), "unknown_action")
        .when(~col("is_visible"), "hidden_action")
    )
    rows = (
        lookup_join(rows, visibility, ACTION_KEY, "left")
        .withColumn("row_reason", row_reason)
        .withColumn("user_id", when(col("row_reason").isNull(), col("user_id")))
    )
    user_status = (
        when(col("organization_id").isNull(), "no_organization")
        .when(col("organization_id") == rules.staff_organization, "staff")
        .otherwise("due")
    )
    reason = coalesce("row_reason", "standing", lit("unknown_user"))
    return (
        count_distinct_ids(rows, [*USER_KEY, "row_reason"], "ids")
        .join(
            select_user_attributes(rules.users, user_status.alias("standing")),
            USER_KEY,
            "left",
        )
        .groupBy(INSTALLATION_COL, reason.alias("reason"))
        .agg(F.sum("ids").alias("row_count"))
    )


def sample_for_audit(
    log: DataFrame, copied: DataFrame, rows_per_year: int = 50, oversampling: float = 4
) -> DataFrame:
    """Sample dated log rows, stratified by installation and year, and add a ``copied`` flag.

    The sample is reproducible: it takes the rows with the lowest SHA-256 of ``<installation>:<id>``.
    Hashes are uniform, so a hash threshold can be estimated from each stratum's size, and only about
    ``oversampling`` times the sample size is sorted. If a stratum yields too few rows, sampling is
    retried with a higher threshold.
    """
    strata = [INSTALLATION_COL, "year"]
    dated = log.filter("date IS NOT NULL").withColumn("year", year("date"))
    sizes = materialize(count_distinct_ids(dated, strata, "size"), "year-sizes")
    (target_count,) = sizes.selectExpr(
        f"coalesce(sum(least(size, {rows_per_year})), 0)"
    ).first()

    key_hash = sha2(concat_ws(":", *ROW_KEY), 256)
    hash_fraction = conv(substring(key_hash, 1, 13), 16, 10).cast("bigint") / 16**13
    hashed = lookup_join(dated, sizes, strata).withColumn("ticket", key_hash)
    while True:
        candidates = hashed.filter(
            hash_fraction * col("size") <= oversampling * rows_per_year
        )
        sample = bottom_n_per_group(
            candidates.distinct(), strata, "ticket", rows_per_year
        )
        sample = materialize(sample, "audit-sample")
        if sample.count() >= target_count:
            break
        oversampling *= 16

    matched = lookup_join(
        copied.select(ROW_KEY), sample.select(ROW_KEY), ROW_KEY, "left_semi"
    )
    matched = matched.distinct().withColumn("copied", lit(True))
    return (
        sample.join(matched, ROW_KEY, "left")
        .fillna(False, "copied")
        .select(*log.columns, "copied")
    )
