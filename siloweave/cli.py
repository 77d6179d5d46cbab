"""Consolidate many same-schema databases, maintain the warehouse and run built-in queries."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from siloweave.audits.sources import probe_sources
from siloweave.catalog import QUERIES
from siloweave.jobs.erasure import erase_customers
from siloweave.jobs.maintenance import compact_activity, repair_from_sources
from siloweave.jobs.outcomes import all_succeeded
from siloweave.jobs.recovery import recover_restored_sources
from siloweave.jobs.run import (
    DEFAULT_QUERY,
    ExportSettings,
    Steps,
    import_state,
    run_consolidation,
)
from siloweave.jobs.snapshot import take_snapshot
from siloweave.jobs.sync import CopySettings
from siloweave.operators.stacking import conform_to_schema
from siloweave.session import build_session
from siloweave.sinks.erasures import ERASED_ORGANIZATIONS_SCHEMA
from siloweave.sinks.report import export_report
from siloweave.sinks.warehouse import DatabaseWarehouse, FolderWarehouse, Warehouse
from siloweave.sources.exports import ExportReader
from siloweave.sources.failures import load_healthy_sources
from siloweave.sources.fleet import DatabaseFleet, ExportFleet, Fleet, FolderFleet
from siloweave.sources.jdbc import Database
from siloweave.sources.registry import (
    MYSQL_URL,
    get_database_names,
    get_enabled_source_ids,
    read_registry,
    source_databases,
)
from siloweave.storage import materialize

USER_ENV_VAR = "SILOWEAVE_WAREHOUSE_USER"
PASSWORD_ENV_VAR = "SILOWEAVE_WAREHOUSE_PASSWORD"

_EXPORTS_HELP = "a folder of Parquet tables in which all installations are stacked"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a source failed or a load was rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "registry" in args and not (args.registry or args.exports):
        parser.error("--registry is needed unless the exports hold one")
    if args.command is _run and "export" in args.steps and not args.reports:
        parser.error("the export step needs --reports")
    if args.command is _cmd_query:
        for name in (
            _get_query_options(args).keys()
            - inspect.signature(QUERIES[args.name]).parameters
        ):
            parser.error(f"{args.name} does not take --{name.replace('_', '-')}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siloweave").setLevel(logging.INFO)
    # Suppress PySpark's stack trace for each source error, since those errors are already reported.
    PySparkLogger.getLogger("SQLQueryContextLogger").setLevel(logging.CRITICAL)
    return args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="siloweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help=f"a folder, or a JDBC URL with ${USER_ENV_VAR} and ${PASSWORD_ENV_VAR}",
    )

    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--since", type=datetime.fromisoformat, default=CopySettings.start
    )
    rules.add_argument(
        "--staff-organization", type=int, default=CopySettings.staff_organization
    )

    report = argparse.ArgumentParser(add_help=False)
    report.add_argument(
        "--guard-formulas", action="store_true", help="make text safe in a sheet"
    )

    run = add_command("run", _run, _build_source_parser(), warehouse, rules, report)
    run.add_argument("--steps", nargs="+", choices=Steps.names(), default=["activity"])
    run.add_argument(
        "--initial-watermark", type=int, help="start sources that have no watermark"
    )
    run.add_argument("--reports", help="the folder for the export step's report")
    run.add_argument(
        "--sql", default=DEFAULT_QUERY, help="what the export step asks every source"
    )
    run.add_argument(
        "--order-by", nargs="+", default=(), help="the order of the exported rows"
    )

    adopt_source = add_command(
        "adopt", _cmd_adopt, warehouse
    ).add_mutually_exclusive_group(required=True)
    adopt_source.add_argument(
        "--exports", help="a folder with its am_ual and installations tables"
    )
    adopt_source.add_argument(
        "--database", help="its JDBC URL, which may also be the warehouse"
    )

    add_command("repair", _cmd_repair, _build_source_parser(), warehouse, rules)
    add_command("compact", _cmd_compact, warehouse)
    add_command("recover", _cmd_recover, _build_source_parser(), warehouse)
    add_command("probe", _cmd_probe, _build_source_parser())
    add_command("superseded", _cmd_superseded).add_argument(
        "--warehouse", required=True, help="a folder"
    )

    erase = add_command("erase", _cmd_erase, _build_source_parser(), warehouse)
    erase.add_argument(
        "--requests", required=True, help="CSV: installation_id,organization_id"
    )

    snapshot = add_command("snapshot", _cmd_snapshot, _build_source_parser(), warehouse)
    snapshot.add_argument("--to", required=True, help="a new folder for the exports")

    query = add_command("query", _cmd_query, report)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument("--exports", required=True, help=_EXPORTS_HELP)
    query.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the date of a report"
    )
    query.add_argument(
        "--cutoff", type=date.fromisoformat, help="where a model's knowledge ends"
    )
    query.add_argument("--sql", help="the text of an ad-hoc query")
    query.add_argument(
        "--state-dir", help="where a stream keeps its table and progress"
    )
    query.add_argument(
        "--reports", help="write the whole result here instead of showing some rows"
    )

    add_command("list", _cmd_list)
    return parser


def _build_source_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    sources = parser.add_mutually_exclusive_group(required=True)
    sources.add_argument("--exports", help=_EXPORTS_HELP)
    sources.add_argument(
        "--folders", help="a folder of <installation id>/<table>.parquet"
    )
    sources.add_argument(
        "--jdbc",
        nargs="?",
        const=MYSQL_URL,
        metavar="URL_TEMPLATE",
        help="the live databases",
    )
    parser.add_argument("--registry", help="the CSV list of sources")
    return parser


def _run(args: argparse.Namespace) -> int:
    """Consolidate the enabled sources."""
    spark = _get_spark_session()
    result = run_consolidation(
        _build_fleet(spark, args),
        _open_warehouse(spark, args.warehouse),
        _load_registry(spark, args),
        Steps.only(*args.steps),
        CopySettings(args.since, args.staff_organization, args.initial_watermark),
        ExportSettings(args.reports, args.sql, args.order_by, args.guard_formulas),
    )
    return 0 if all_succeeded(result.outcomes) else 1


def _cmd_repair(args: argparse.Namespace) -> int:
    """Repair the activity table to match the source logs."""
    spark = _get_spark_session()
    outcomes = repair_from_sources(
        _build_fleet(spark, args),
        _open_warehouse(spark, args.warehouse),
        get_enabled_source_ids(_load_registry(spark, args)),
        CopySettings(args.since, args.staff_organization),
    )
    return 0 if all_succeeded(outcomes) else 1


def _cmd_recover(args: argparse.Namespace) -> int:
    """Restart the sync for sources that were restored from a backup."""
    spark = _get_spark_session()
    fleet = _build_fleet(spark, args)
    warehouse = _open_warehouse(spark, args.warehouse)
    source_ids = get_enabled_source_ids(_load_registry(spark, args))
    return (
        0
        if all_succeeded(recover_restored_sources(fleet, warehouse, source_ids))
        else 1
    )


def _cmd_probe(args: argparse.Namespace) -> int:
    """Show each enabled source's address and connection status."""
    spark = _get_spark_session()
    probes = probe_sources(
        _build_fleet(spark, args), _load_registry(spark, args), args.jdbc or MYSQL_URL
    )
    probes.orderBy("installation_id").show(probes.count(), truncate=False)
    return 0 if probes.filter("status = 'failed'").isEmpty() else 1


def _cmd_erase(args: argparse.Namespace) -> int:
    """Erase former customers' data and list superseded table versions that may still contain it."""
    spark = _get_spark_session()
    fleet = _build_fleet(spark, args)
    users, failures = load_healthy_sources(
        fleet,
        get_enabled_source_ids(_load_registry(spark, args)),
        lambda ids: fleet.read("users", ids, only=["id", "organization_id"]),
        lambda df, _: materialize(df, "members"),
    )
    requests = spark.read.csv(args.requests, header=True, ignoreLeadingWhiteSpace=True)
    result = erase_customers(
        _open_warehouse(spark, args.warehouse),
        conform_to_schema(requests, ERASED_ORGANIZATIONS_SCHEMA),
        fleet.read("users", []) if users is None else users,
    )
    for folder in result.left_over:
        print(folder)
    return 1 if failures else 0


def _cmd_superseded(args: argparse.Namespace) -> int:
    """List the warehouse's superseded table versions for a retention job to delete."""
    for folder in FolderWarehouse(
        _get_spark_session(), args.warehouse
    ).superseded_folders():
        print(folder)
    return 0


def _cmd_snapshot(args: argparse.Namespace) -> int:
    """Export the sources and the warehouse state for the built-in queries."""
    spark = _get_spark_session()
    fleet = _build_fleet(spark, args)
    warehouse = _open_warehouse(spark, args.warehouse)
    return (
        0
        if all_succeeded(
            take_snapshot(fleet, warehouse, _load_registry(spark, args), args.to)
        )
        else 1
    )


def _cmd_compact(args: argparse.Namespace) -> int:
    """Rewrite the activity table, deduplicated by key."""
    compact_activity(_open_warehouse(_get_spark_session(), args.warehouse).activity)
    return 0


def _cmd_adopt(args: argparse.Namespace) -> int:
    """Import the rows and watermarks of a previous destination."""
    spark = _get_spark_session()
    if args.exports:
        exports = ExportReader(spark, args.exports)
        activity = exports.stored("am_ual")
        installations = exports.stored("installations")
    else:
        old_db = _build_destination_db(args.database)
        activity = old_db.read_ids(spark, "am_ual")
        installations = old_db.read(spark, "installations")
    import_state(_open_warehouse(spark, args.warehouse), activity, installations)
    return 0


def _cmd_query(args: argparse.Namespace) -> int:
    """Run a built-in query."""
    result = QUERIES[args.name](
        _get_spark_session(), args.exports, **_get_query_options(args)
    )
    if args.reports:
        guard_formulas = args.guard_formulas
        print(
            export_report(
                [result], args.reports, [args.name], guard_formulas=guard_formulas
            )[args.name]
        )
    else:
        result.show()
    return 0


def _get_query_options(args: argparse.Namespace) -> dict[str, object]:
    options = {
        name: getattr(args, name) for name in ("as_of", "cutoff", "sql", "state_dir")
    }
    return {name: value for name, value in options.items() if value is not None}


def _cmd_list(_: argparse.Namespace) -> int:
    """List the built-in queries."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:<{width}}  {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _load_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.registry:
        return read_registry(spark, args.registry)
    return ExportReader(spark, args.exports)["source_registry"]


def _build_fleet(spark: SparkSession, args: argparse.Namespace) -> Fleet:
    if args.exports:
        return ExportFleet(
            ExportReader(spark, args.exports),
            get_database_names(_load_registry(spark, args)),
        )
    if args.folders:
        return FolderFleet(
            spark, args.folders, get_database_names(_load_registry(spark, args))
        )
    registry = read_registry(spark, args.registry, with_passwords=True)
    return DatabaseFleet(spark, source_databases(registry, args.jdbc))


def _open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    if location.startswith("jdbc:"):
        return DatabaseWarehouse(spark, _build_destination_db(location))
    return FolderWarehouse(spark, location)


def _build_destination_db(url: str) -> Database:
    return Database(url, os.environ.get(USER_ENV_VAR), os.environ.get(PASSWORD_ENV_VAR))
