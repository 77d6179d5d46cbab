"""Orchestrate a consolidation run: the enabled refreshes, activity sync and ad-hoc export."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from siloweave.jobs import refresh
from siloweave.jobs.fanout import AllSourcesFailed, export_fan_out_result, fan_out_query
from siloweave.jobs.outcomes import OUTCOME_SCHEMA, Outcome
from siloweave.jobs.sync import CopySettings, sync_activity
from siloweave.operators.stacking import conform_to_schema
from siloweave.plans.activity import get_installation_watermarks
from siloweave.schema import ACTIVITY_SCHEMA, TIME, columns
from siloweave.session import concurrently, create_local_df
from siloweave.sinks.tables import Table
from siloweave.sinks.warehouse import Warehouse
from siloweave.sources.fleet import Fleet
from siloweave.sources.registry import get_enabled_source_ids

DEFAULT_QUERY = "SELECT * FROM organizations"

_LOAD_HISTORY_SCHEMA = StructType([*columns(started_at=TIME), *OUTCOME_SCHEMA])


@dataclass(frozen=True)
class Steps:
    """Flags that enable each step. Only the activity sync is enabled by default."""

    catalog: bool = False
    installations: bool = False
    users: bool = False
    organizations: bool = False
    activity: bool = True
    export: bool = False

    @classmethod
    def names(cls) -> list[str]:
        """Return the names of all steps."""
        return [field.name for field in fields(cls)]

    @classmethod
    def only(cls, *names: str) -> "Steps":
        """Return an instance with only the named steps enabled."""
        return cls(**{"activity": False, **dict.fromkeys(names, True)})


@dataclass(frozen=True)
class ExportSettings:
    """Export step settings: the query to run on every source and the report's output options."""

    root: str
    sql: str = DEFAULT_QUERY
    order_by: Sequence[str] = ()
    guard_formulas: bool = False


@dataclass
class RunResult:
    """The outcome of every step for every source, and the exported sheet if there is one."""

    outcomes: list[Outcome]
    sheet: DataFrame | None = None


def get_load_history_table(warehouse: Warehouse) -> Table:
    """Return the audit table that every run appends its outcomes to."""
    return warehouse.table("load_history", _LOAD_HISTORY_SCHEMA)


def import_state(
    warehouse: Warehouse, activity_df: DataFrame, installations_df: DataFrame
) -> None:
    """Import the activity rows and watermarks of a previous destination. This is idempotent."""
    if not warehouse.activity.exists():
        warehouse.activity.replace(conform_to_schema(activity_df, ACTIVITY_SCHEMA))
    warehouse.watermarks.seed(get_installation_watermarks(installations_df))


def run_consolidation(
    fleet: Fleet,
    warehouse: Warehouse,
    registry: DataFrame,
    steps: Steps = Steps(),
    copy_settings: CopySettings = CopySettings(),
    export: ExportSettings | None = None,
    now: datetime | None = None,
) -> RunResult:
    """Run the selected steps for the registry's enabled sources.

    Steps that write to different tables run concurrently. Failed sources are reported and skipped.
    """
    if steps.export and export is None:
        raise ValueError("The export step needs export settings.")
    now = now or datetime.now()
    source_ids = get_enabled_source_ids(registry)
    result = RunResult([])

    def load_installations_and_activity() -> list[Outcome]:
        # Refresh first, so a new installation's watermark is seeded before the sync reads it.
        outcomes = (
            refresh.refresh_installations(fleet, warehouse)
            if steps.installations
            else []
        )
        if steps.activity:
            outcomes += sync_activity(
                fleet, warehouse, source_ids, copy_settings
            ).outcomes
        return outcomes

    def export_query() -> list[Outcome]:
        try:
            query_result = fan_out_query(fleet, source_ids, export.sql)
        except AllSourcesFailed as exc:
            return exc.outcomes
        result.sheet = export_fan_out_result(
            query_result.rows, export.root, export.order_by, now, export.guard_formulas
        )
        return query_result.outcomes

    tasks: list[tuple[bool, Callable[[], list[Outcome]]]] = [
        (steps.catalog, lambda: refresh.refresh_action_catalog(fleet, warehouse)),
        (steps.users, lambda: refresh.refresh_users(fleet, warehouse, source_ids)),
        (
            steps.organizations,
            lambda: refresh.refresh_organizations(fleet, warehouse, source_ids),
        ),
        (steps.installations or steps.activity, load_installations_and_activity),
        (steps.export, export_query),
    ]
    enabled_tasks = [task for is_enabled, task in tasks if is_enabled]
    for outcomes in concurrently(fleet.spark, lambda task: task(), enabled_tasks):
        result.outcomes += outcomes

    history_rows = [(now, *outcome) for outcome in result.outcomes]
    get_load_history_table(warehouse).append(
        create_local_df(fleet.spark, history_rows, _LOAD_HISTORY_SCHEMA).coalesce(1)
    )
    return result
