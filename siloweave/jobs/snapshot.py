"""Export the source tables, unioned across sources, and the warehouse state for reporting."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from siloweave.jobs.outcomes import OUTCOME_SCHEMA, Outcome, build_load_outcomes
from siloweave.jobs.refresh import with_stored_watermarks
from siloweave.operators.stacking import union_by_name, with_installation_id
from siloweave.schema import CATALOG_SOURCE_ID, DIRECTORY_SOURCE_ID, INSTALLATION_COL
from siloweave.session import concurrently, create_local_df
from siloweave.sinks.warehouse import Warehouse
from siloweave.sources.exports import (
    SNAPSHOT_MARKER,
    SNAPSHOT_OUTCOMES,
    SOURCE_TABLES_BY_EXPORT,
    ExportReader,
)
from siloweave.sources.failures import load_healthy_sources
from siloweave.sources.fleet import Fleet
from siloweave.sources.registry import get_enabled_source_ids, strip_passwords
from siloweave.storage import join_path, glob, materialize, create_file

# Exports that also include the master catalog source.
_CATALOG_EXPORTS = ("users_actions", "lookup_names")


def take_snapshot(
    fleet: Fleet, warehouse: Warehouse, registry: DataFrame, output_dir: str
) -> list[Outcome]:
    """Write exports to a new directory, so that audits and reports never query the live databases.

    Tables keep every column except passwords and are partitioned by installation. Outcomes are
    stored alongside them: if a source fails here, jobs on the snapshot report it as failed and
    reports exclude it. An interrupted snapshot cannot be read at all.
    """
    spark = fleet.spark
    target = ExportReader(fleet.spark, output_dir)
    if glob(spark, join_path(output_dir, "*")):
        raise FileExistsError(f"The snapshot folder {output_dir} is not empty.")
    create_file(spark, join_path(output_dir, SNAPSHOT_MARKER))
    source_ids = get_enabled_source_ids(registry)

    def read_source_tables(export_name: str, ids: list[int]) -> DataFrame:
        tables = {
            name: fleet.read_whole(name, ids)
            for name in SOURCE_TABLES_BY_EXPORT[export_name]
        }
        if len(tables) > 1:
            tables = {
                name: df.withColumn("source_table", lit(name))
                for name, df in tables.items()
            }
        return strip_passwords(union_by_name(tables.values()))

    def write_export(export_name: str, df: DataFrame, _: list[int]) -> DataFrame:
        path = target.path(export_name)
        # Use append mode so a retry can write to the empty directory left by a failed attempt.
        df.write.parquet(path, mode="append", partitionBy=INSTALLATION_COL)
        if not glob(spark, join_path(path, f"{INSTALLATION_COL}=*")):
            df.limit(0).write.parquet(
                path, mode="append"
            )  # An empty file preserves the schema
        return spark.read.schema(df.schema).parquet(path)

    def run_export(export_name: str) -> list[Outcome]:
        ids = (
            [CATALOG_SOURCE_ID, *source_ids]
            if export_name in _CATALOG_EXPORTS
            else source_ids
        )
        written_df, failures = load_healthy_sources(
            fleet,
            ids,
            partial(read_source_tables, export_name),
            partial(write_export, export_name),
        )
        if written_df is None:
            write_export(export_name, read_source_tables(export_name, []), [])
        return build_load_outcomes(export_name, ids, written_df, failures)

    # Export the watermarks first and the logs last, so the snapshot contains every row up to its
    # watermarks even if other jobs run concurrently.
    outcomes = _copy_installations(fleet, warehouse, target.path("installations"))
    warehouse.activity.read().write.parquet(target.path("am_ual"))
    strip_passwords(registry).write.parquet(target.path("source_registry"))
    for export_outcomes in concurrently(
        spark, run_export, SOURCE_TABLES_BY_EXPORT, threads=2
    ):
        outcomes += export_outcomes
    create_local_df(spark, outcomes, OUTCOME_SCHEMA).coalesce(1).write.parquet(
        target.path(SNAPSHOT_OUTCOMES)
    )
    create_file(spark, join_path(output_dir, "_SUCCESS"))
    return outcomes


def _copy_installations(fleet: Fleet, warehouse: Warehouse, path: str) -> list[Outcome]:
    """Write the installations with current watermarks, or only the watermarks if the read fails."""
    source_df, failures = load_healthy_sources(
        fleet,
        [DIRECTORY_SOURCE_ID],
        lambda _: strip_passwords(fleet.table(DIRECTORY_SOURCE_ID, "installations")),
        lambda df, _: materialize(df, "installations"),
    )
    installations_df = fleet.spark.range(0) if source_df is None else source_df
    with_stored_watermarks(installations_df, warehouse, "full").write.parquet(path)
    tagged_df = with_installation_id(installations_df, DIRECTORY_SOURCE_ID)
    return build_load_outcomes(
        "installations", [DIRECTORY_SOURCE_ID], tagged_df, failures
    )
