"""Read and validate the manually maintained CSV registry of source databases."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from siloweave.schema import INSTALLATION_COL

logger = logging.getLogger(__name__)

# Registry headers, and the defaults for a missing name or id in ``full_name``.
REQUIRED_HEADERS = ("host", "port", "user", "password")
OPTIONAL_HEADERS = ("connect", "installation_id", "name", "database", "ssh_host", "url")
DEFAULT_NAME = "Default"
DEFAULT_ID = "0"

MYSQL_URL = "jdbc:mysql://{host}:{port}/{database}"
NO_ADDRESS_MESSAGE = "Source {} lies behind SSH and has no url in the registry."

# Matches credentials before the host of a JDBC URL, or a password in its properties.
_URL_SECRETS_PATTERN = (
    r"(?i)(?<=//)[^/]*@|(?<=[?&;(,])(\w*password\w*|pwd)=[^&;),]*[&;,]?"
)


class SourceAddress(NamedTuple):
    """A source's connection URL and route: ``url`` (explicit), ``direct`` or ``none`` (unreachable)."""

    route: str
    url: str | None


def read_registry(
    spark: SparkSession, path: str, with_passwords: bool = False
) -> DataFrame:
    """Read a registry file with all fields as strings and empty fields as null.

    A byte-order mark and spaces after commas are ignored. Entries are numbered from 1 in file
    order unless the file has an ``entry_no`` column. Passwords are stripped by default.
    """
    reader = spark.read.options(escape='"', charToEscapeQuoteEscaping='"')
    raw_df = reader.csv(path, header=True, multiLine=True, ignoreLeadingWhiteSpace=True)
    missing = [header for header in REQUIRED_HEADERS if header not in raw_df.columns]
    if missing:
        raise ValueError(f"The registry lacks the headers: {', '.join(missing)}")

    if "entry_no" in raw_df.columns:
        entries = raw_df.withColumn("entry_no", col("entry_no").cast("bigint"))
    else:
        # A multi-line CSV file is read as one split, so these ids are consecutive.
        entries = raw_df.withColumn("entry_no", monotonically_increasing_id() + 1)
    return entries if with_passwords else strip_passwords(entries)


def strip_passwords(df: DataFrame) -> DataFrame:
    """Drop password columns and JDBC ``url`` credentials so the data is safe to display or store."""
    df = df.drop(*[name for name in df.columns if "password" in name.lower()])
    return (
        df.withColumn("url", _sanitize_url()) if ("url", "string") in df.dtypes else df
    )


def validate_entries(entries: DataFrame) -> DataFrame:
    """Fill in defaults and assign each entry a ``status``. Only ``enabled`` entries are processed."""
    name = coalesce("name", lit(DEFAULT_NAME))
    return _with_status(entries).select(
        "entry_no",
        col("source_id").alias(INSTALLATION_COL),
        name.alias("name"),
        concat_ws("_", name, coalesce(INSTALLATION_COL, lit(DEFAULT_ID))).alias(
            "full_name"
        ),
        col("ssh_host").isNotNull().alias("is_ssh"),
        "status",
    )


def filter_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that failed validation, excluding those that are only disabled."""
    return validate_entries(entries).filter("status NOT IN ('enabled', 'disabled')")


def get_enabled_source_ids(entries: DataFrame) -> list[int]:
    """Return the enabled installation ids in ascending order, logging rejected entries."""
    validated_entries = validate_entries(entries).collect()
    for entry in validated_entries:
        if entry.status not in ("enabled", "disabled"):
            logger.info(
                "Rejected entry %s (%s): %s",
                entry.entry_no,
                entry.full_name,
                entry.status,
            )
    return sorted(
        entry.installation_id
        for entry in validated_entries
        if entry.status == "enabled"
    )


def resolve_source_addresses(
    entries: DataFrame, url_template: str = MYSQL_URL
) -> dict[int, SourceAddress]:
    """Resolve each source's address from its ``url`` field, falling back to ``url_template``.

    If an entry has an ``ssh_host``, its host and port are relative to that server. Connecting to
    them directly could reach the wrong database, so such a source has no address without a ``url``.
    The template may use ``{host}``, ``{port}``, ``{database}`` and ``{installation_id}``.
    """
    return {
        i: _resolve_address(entry, url_template)
        for i, entry in _get_entries_by_source(entries).items()
    }


def get_database_names(entries: DataFrame) -> dict[int, str | None]:
    """Return the database name for each source id."""
    return {
        source_id: entry.database
        for source_id, entry in _get_entries_by_source(entries).items()
    }


def _get_entries_by_source(entries: DataFrame) -> dict[int, Row]:
    """Return each source's enabled entry, falling back to its first disabled one.

    The fallback lets the registry list the master catalogue's source without consolidating it.
    """
    valid_entries = (
        _with_status(entries).filter("status IN ('enabled', 'disabled')").collect()
    )
    preferred_last = sorted(
        valid_entries, key=lambda entry: (entry.status == "enabled", -entry.entry_no)
    )
    return {entry.source_id: entry for entry in preferred_last}


def _resolve_address(entry: Row, url_template: str) -> SourceAddress:
    if entry.url:
        return SourceAddress("url", entry.url)
    if entry.ssh_host:
        return SourceAddress("none", None)
    url_fields = {
        "host": entry.host,
        "port": entry.port,
        "database": entry.database or "",
    }
    return SourceAddress(
        "direct", url_template.format(**url_fields, installation_id=entry.source_id)
    )


def _sanitize_url() -> Column:
    url = col("url")
    return when(
        url.startswith("jdbc:"), regexp_replace(url, _URL_SECRETS_PATTERN, "")
    ).otherwise(url)


def _with_status(entries: DataFrame) -> DataFrame:
    def column_or_null(header: str) -> Column:
        return expr(
            f"nullif(`{header}`, '')" if header in entries.columns else "string(NULL)"
        )

    cleaned_df = entries.withColumns(
        {h: column_or_null(h) for h in (*REQUIRED_HEADERS, *OPTIONAL_HEADERS)}
    )
    raw_id = col(INSTALLATION_COL)
    source_id = when(raw_id.rlike(r"\A[0-9]{1,9}\z"), raw_id.try_cast("bigint"))
    skip_reason = (
        when(
            expr("`host` IS NULL OR `port` IS NULL OR `user` IS NULL"), "missing_field"
        )
        .when(source_id.isNull(), "bad_id")
        .when(~col("connect").eqNullSafe("1"), "disabled")
    )
    first_entry_no = F.min(when(skip_reason.isNull(), col("entry_no"))).over(
        Window.partitionBy(source_id)
    )
    status = coalesce(
        skip_reason,
        when(col("entry_no") > first_entry_no, "duplicate").otherwise("enabled"),
    )
    return cleaned_df.withColumns(
        {"source_id": source_id, "status": status, "url": _sanitize_url()}
    )
