"""Filter the log to customer activity and select incremental rows by watermark."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from siloweave.functions.times import timestamp_lit
from siloweave.operators.idsets import IdSet
from siloweave.operators.joins import lookup_join
from siloweave.operators.ranges import IdRange, filter_by_id_ranges
from siloweave.schema import ACTION_KEY, INSTALLATION_COL, STAFF_ORGANIZATION_ID

# Activity before this timestamp is not consolidated.
HISTORY_START = datetime(2020, 1, 1)


def is_on_or_after(start: datetime = HISTORY_START) -> Column:
    """Match log rows on or after ``start``. Unlike a year filter, a range allows predicate pushdown."""
    return col("date") >= timestamp_lit(start)


def filter_visible_actions(actions: DataFrame) -> DataFrame:
    """Return the actions that the application displays to its users."""
    return actions.filter("to_display = 1")


def filter_customer_users(
    users: DataFrame, staff_organization: int = STAFF_ORGANIZATION_ID
) -> DataFrame:
    """Return users who belong to an organization other than the vendor's."""
    return users.filter(col("organization_id") != staff_organization)


def select_user_attributes(users: DataFrame, *attributes: Column | str) -> DataFrame:
    """Select ``USER_KEY`` and ``attributes``, deduplicating in case a user was ingested twice."""
    return users.select(
        INSTALLATION_COL, col("id").alias("user_id"), *attributes
    ).distinct()


def select_action_attributes(
    actions: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Select ``ACTION_KEY`` and ``attributes`` from actions."""
    return actions.select(INSTALLATION_COL, col("id").alias("action_id"), *attributes)


def user_events(log: DataFrame) -> DataFrame:
    """Return log rows with a non-null user ID and date."""
    return log.filter("user_id IS NOT NULL AND date IS NOT NULL")


@dataclass(frozen=True)
class ActivityRules:
    """Rules for qualifying activity: visible actions by customer users on or after ``start``.

    Rows with a null date, or a null or unknown action or user, do not qualify.
    """

    actions: DataFrame
    users: DataFrame
    start: datetime = HISTORY_START
    staff_organization: int = STAFF_ORGANIZATION_ID

    def customers(self, *attributes: Column | str) -> DataFrame:
        """Return customer users, keyed by ``USER_KEY``."""
        return select_user_attributes(
            filter_customer_users(self.users, self.staff_organization), *attributes
        )

    def shown(self, *attributes: Column | str) -> DataFrame:
        """Return visible actions, keyed by ``ACTION_KEY``."""
        return select_action_attributes(
            filter_visible_actions(self.actions), *attributes
        )

    def keep(self, log: DataFrame) -> DataFrame:
        """Filter to qualifying rows. Existing duplicates are preserved and joins do not fan out."""
        df = lookup_join(
            log.filter(is_on_or_after(self.start)),
            self.shown(),
            ACTION_KEY,
            "left_semi",
        )
        df = self._customer_ids.mark(df, "user_id", "_customer")
        return df.filter("_customer").select(log.columns)

    def mark(self, log: DataFrame) -> DataFrame:
        """Add a non-null ``qualifies`` flag to every row."""
        df = lookup_join(log, self.shown(lit(True).alias("_shown")), ACTION_KEY, "left")
        df = self._customer_ids.mark(df, "user_id", "_customer")
        qualifies = is_on_or_after(self.start) & col("_shown") & col("_customer")
        return df.select(*log.columns, qualifies.eqNullSafe(True).alias("qualifies"))

    @cached_property
    def _customer_ids(self) -> IdSet:
        return IdSet(
            filter_customer_users(self.users, self.staff_organization),
            [INSTALLATION_COL],
        )


def get_installation_watermarks(installations: DataFrame) -> DataFrame:
    """Return each installation's watermark, which may be null."""
    return installations.select(col("id").alias(INSTALLATION_COL), "max_ual")


def get_pending_id_ranges(watermarks: Mapping[int, int]) -> dict[int, IdRange]:
    """Return the ID range above each installation's watermark."""
    return {
        installation_id: IdRange(watermark)
        for installation_id, watermark in watermarks.items()
    }


def get_processed_id_ranges(watermarks: Mapping[int, int]) -> dict[int, IdRange]:
    """Return the ID range up to and including each installation's watermark."""
    return {
        installation_id: IdRange(through=watermark)
        for installation_id, watermark in watermarks.items()
    }


def activity_tail(log: DataFrame, watermarks: Mapping[int, int]) -> DataFrame:
    """Return log rows strictly above each watermark, excluding installations without one."""
    return filter_by_id_ranges(log, get_pending_id_ranges(watermarks))


def activity_delta(
    log: DataFrame, watermarks: Mapping[int, int], rules: ActivityRules
) -> DataFrame:
    """Return the qualifying log rows above each watermark for the next incremental copy."""
    return rules.keep(activity_tail(log, watermarks))
