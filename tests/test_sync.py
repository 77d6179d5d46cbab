"""Tests that incremental sync neither drops nor duplicates rows."""

import pytest

from siloweave.jobs.maintenance import repair_activity
from siloweave.jobs.run import import_state
from siloweave.plans.inputs import load_activity_rules
from siloweave.sources.exports import ExportReader
from tests.comparison import assert_same_rows, sort_rows


def get_copied_keys(warehouse) -> list[tuple]:
    return sort_rows(warehouse.activity.read().select("installation_id", "id"))


def get_copy_statuses(copy_result) -> list[tuple]:
    return [(o.installation_id, o.status, o.row_count) for o in copy_result.outcomes]


def test_state_import_and_repair_are_idempotent(spark, awkward_dir, warehouse):
    reader = ExportReader(spark, awkward_dir)

    def import_and_repair():
        import_state(warehouse, reader["am_ual"], reader["installations"])
        log_df = reader["users_actions_log"]
        watermarks = warehouse.watermarks.read()
        return repair_activity(
            warehouse.activity, log_df, watermarks, load_activity_rules(reader)
        )

    first_run_df = import_and_repair()
    second_run_df = import_and_repair()
    assert_same_rows(warehouse.activity.read(), first_run_df.drop("outcome"))
    assert sort_rows(second_run_df.select("outcome").distinct()) == [
        ("history",),
        ("kept",),
    ]
