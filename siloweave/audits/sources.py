"""Source connectivity and schema drift checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, when

from siloweave.functions.text import normalize_name
from siloweave.schema import BIGINT, CATALOG_SOURCE_ID, INSTALLATION_COL, TEXT, columns
from siloweave.session import create_local_df
from siloweave.sources.failures import load_healthy_sources
from siloweave.sources.fleet import Fleet
from siloweave.sources.registry import (
    MYSQL_URL,
    NO_ADDRESS_MESSAGE,
    get_enabled_source_ids,
    resolve_source_addresses,
)
from siloweave.storage import materialize

_PROBE_SCHEMA = columns(installation_id=BIGINT, route=TEXT, address=TEXT, reason=TEXT)


def probe_sources(
    fleet: Fleet, registry: DataFrame, url_template: str = MYSQL_URL
) -> DataFrame:
    """Return each enabled source's route and address, with its log size or failure reason."""
    source_ids = get_enabled_source_ids(registry)
    addresses = resolve_source_addresses(registry, url_template)
    extents, failures = load_healthy_sources(
        fleet,
        [source_id for source_id in source_ids if addresses[source_id].url],
        fleet.log_extents,
        lambda df, _: materialize(df, "extents"),
    )
    probes = [
        (
            i,
            *addresses[i],
            failures.get(i) if addresses[i].url else NO_ADDRESS_MESSAGE.format(i),
        )
        for i in source_ids
    ]
    return (
        create_local_df(fleet.spark, probes, _PROBE_SCHEMA)
        .join(
            fleet.log_extents([]) if extents is None else extents,
            INSTALLATION_COL,
            "left",
        )
        .selectExpr(
            *(INSTALLATION_COL, "route", "address"),
            "IF(reason IS NULL, 'reached', 'failed') AS status",
            "IF(reason IS NULL, coalesce(log_rows, 0), NULL) AS log_rows",
            *("log_max_id", "reason"),
        )
    )


def detect_schema_drift(source_columns: DataFrame, source_ids: list[int]) -> DataFrame:
    """Find each source's missing columns, extra columns and type mismatches against the master.

    Only tables that exist in the master are checked. Column names and types are trimmed and
    lowercased before comparison. A null type matches any type.
    """
    key = [INSTALLATION_COL, "table_name", "column_name"]
    normalized = source_columns.withColumns(
        {n: normalize_name(n) for n in ("column_name", "column_type")}
    )
    deduped = normalized.groupBy(key).agg(F.min("column_type"), lit(True))
    master = deduped.filter(col(INSTALLATION_COL) == CATALOG_SOURCE_ID)
    expected = master.withColumn(
        INSTALLATION_COL, explode(lit(source_ids).cast("array<bigint>"))
    )
    actual = deduped.filter(col(INSTALLATION_COL).isin(source_ids)).toDF(
        *key, "found_type", "is_found"
    )
    drift = (
        when(isnull("is_found"), "missing")
        .when(isnull("is_expected"), "extra")
        .when(col("expected_type") != col("found_type"), "type")
    )
    return (
        actual.join(master.select("table_name"), "table_name", "left_semi")
        .join(expected.toDF(*key, "expected_type", "is_expected"), key, "full")
        .select(*key, drift.alias("drift"), "expected_type", "found_type")
        .filter("drift IS NOT NULL")
    )
