"""Permanently delete former customers' users and activity from the warehouse."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from siloweave.jobs.outcomes import count_rows_per_source
from siloweave.operators.running import with_index
from siloweave.plans.activity import select_user_attributes
from siloweave.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass
class ErasureResult:
    """Row counts ``removed`` per table and installation, and ``left_over`` superseded folders.

    Superseded table versions may still contain the erased rows. This run does not delete versions
    written by earlier runs, so the erasure is complete only once their owner has removed them.
    """

    removed: dict[tuple[str, int], int] = field(default_factory=dict)
    left_over: list[str] = field(default_factory=list)


def erase_customers(
    warehouse: Warehouse, requests: DataFrame, source_users: DataFrame
) -> ErasureResult:
    """Erase the organizations in ``requests`` and their users, per warehouse or source membership.

    Their ids are recorded first as tombstones, so no later refresh, sync or repair restores them,
    and an interrupted erasure can be completed by rerunning it.
    """
    users = warehouse.table("am_users")
    members = select_user_attributes(source_users, "organization_id")
    if users.exists():
        members = members.unionByName(users.read().select(members.columns))
    warehouse.erasures.record(requests, members)

    result = ErasureResult()
    for name, table in {"am_users": users, "am_ual": warehouse.activity}.items():
        if not table.exists():
            continue
        df = table.read()
        retained_df = warehouse.erasures.without_erased(df)
        counts_before, counts_after = count_rows_per_source(df), count_rows_per_source(
            retained_df
        )
        if counts_before != counts_after:
            has_index = "index" in df.columns
            table.replace(
                with_index(retained_df.drop("index"), "user_id")
                if has_index
                else retained_df
            )
        removed = {
            (name, i): count - counts_after.get(i, 0)
            for i, count in counts_before.items()
        }
        result.removed |= {key: count for key, count in removed.items() if count}
        result.left_over += table.clear_superseded()
    for (name, source_id), count in sorted(result.removed.items()):
        logger.info("Erased %s rows of source %s from %s.", count, source_id, name)
    if result.left_over:
        logger.warning(
            "%s replaced versions may still hold erased rows.", len(result.left_over)
        )
    return result
