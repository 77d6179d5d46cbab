"""Reset the incremental sync for sources that were restored from a backup.

A restored log's max id is below its watermark, and the source will reuse the lost ids. Without
recovery, the sync would skip new rows with those ids, and the stale rows would be mistaken for them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from siloweave.jobs.outcomes import Outcome, build_load_outcomes, log_outcomes
from siloweave.operators.joins import lookup_join
from siloweave.plans.activity import get_pending_id_ranges
from siloweave.schema import ACTIVITY_SCHEMA, BIGINT, INSTALLATION_COL, TEXT, columns
from siloweave.session import create_local_df
from siloweave.sinks.tables import Table
from siloweave.sinks.warehouse import Warehouse
from siloweave.sources.failures import load_healthy_sources
from siloweave.sources.fleet import Fleet

RESTORED = "restored"

_ARCHIVE_SCHEMA = StructType([*ACTIVITY_SCHEMA, *columns(recovery_no=BIGINT)])
_JOURNAL_SCHEMA = columns(
    recovery_no=BIGINT,
    installation_id=BIGINT,
    old_max_ual=BIGINT,
    new_max_ual=BIGINT,
    stage=TEXT,
)


def get_activity_archive_table(warehouse: Warehouse) -> Table:
    """Return the archive of activity rows lost in source restores, tagged with ``recovery_no``."""
    return warehouse.table("am_ual_archive", _ARCHIVE_SCHEMA)


def recover_restored_sources(
    fleet: Fleet, warehouse: Warehouse, source_ids: Sequence[int]
) -> list[Outcome]:
    """Archive the rows that restored sources lost, and rewind each watermark to the max log id.

    An empty log is not treated as a restore. The plan is written to a journal first, so an
    interrupted recovery resumes with its original plan even if the logs have grown since. Returns
    outcomes for the sources that were restored or could not be read.
    """
    journal = warehouse.table("recoveries", _JOURNAL_SCHEMA)
    last_recovery_no = journal.read().agg(F.max("recovery_no")).first()[0] or 0
    last_recovery_df = journal.read().filter(col("recovery_no") == last_recovery_no)
    outcomes = []
    if last_recovery_no and last_recovery_df.filter("stage = 'done'").isEmpty():
        outcomes += _execute_recovery_plan(warehouse, journal, last_recovery_df)

    watermarks = warehouse.watermarks.known()
    max_ids, failures = load_healthy_sources(
        fleet,
        [source_id for source_id in source_ids if source_id in watermarks],
        fleet.log_extents,
        lambda extents_df, _: extents_df.select(INSTALLATION_COL, "log_max_id")
        .dropna()
        .collect(),
    )
    plan_rows = [
        (last_recovery_no + 1, i, watermarks[i], max_id, "planned")
        for i, max_id in max_ids or []
        if max_id < watermarks[i]
    ]
    if plan_rows:
        plan_df = journal.append(
            create_local_df(fleet.spark, plan_rows, _JOURNAL_SCHEMA).coalesce(1)
        )
        outcomes += _execute_recovery_plan(warehouse, journal, plan_df)
    return outcomes + build_load_outcomes("recovery", failures, None, failures)


def _execute_recovery_plan(
    warehouse: Warehouse, journal: Table, plan_df: DataFrame
) -> list[Outcome]:
    """Move lost rows to the archive and rewind the watermarks. Every step is safe to retry."""
    plan_rows = sorted(plan_df.collect())
    recovery_no = plan_rows[0].recovery_no
    new_watermarks = {row.installation_id: row.new_max_ual for row in plan_rows}
    archive = get_activity_archive_table(warehouse)
    activity = warehouse.activity

    lost_rows_df = activity.read_ranges(get_pending_id_ranges(new_watermarks))
    lost_rows_df = lost_rows_df.withColumn(
        "recovery_no", lit(recovery_no).cast("bigint")
    )
    archive.append(
        lost_rows_df.exceptAll(archive.read().filter(col("recovery_no") == recovery_no))
    )
    joined_df = lookup_join(activity.read(), plan_df, [INSTALLATION_COL], "left")
    activity.replace(
        joined_df.filter("(id > new_max_ual) IS NOT TRUE").select(ACTIVITY_SCHEMA.names)
    )
    warehouse.watermarks.rewind(new_watermarks)
    journal.append(plan_df.withColumn("stage", lit("done")))
    return log_outcomes(
        Outcome(
            source_id,
            "recovery",
            RESTORED,
            detail=f"watermark {old_watermark} lowered to {new_watermark}",
        )
        for _, source_id, old_watermark, new_watermark, _ in plan_rows
    )
