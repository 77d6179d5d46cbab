"""Isolate failures so that one failing source does not block the others."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from siloweave.session import concurrently
from siloweave.sources.fleet import Fleet

logger = logging.getLogger(__name__)

Result = TypeVar("Result")
Inputs = TypeVar("Inputs", DataFrame, list[DataFrame])


def load_healthy_sources(
    fleet: Fleet,
    source_ids: Sequence[int],
    read: Callable[[list[int]], Inputs],
    write: Callable[[Inputs, list[int]], Result],
) -> tuple[Result | None, dict[int, str]]:
    """Call ``write(read(ids), ids)``, retrying without any sources that cannot be read.

    All sources are tried together first, so a successful run has no overhead. On failure, each
    source is probed individually to find the failing ones. ``write`` must publish nothing when it
    fails. Errors that cannot be attributed to a source, such as a full destination, are re-raised.

    Returns the result of ``write`` (None if every source failed) and failure reasons by source id.
    """
    healthy_ids = list(dict.fromkeys(source_ids))
    failures: dict[int, str] = {}
    while healthy_ids or not failures:
        try:
            return write(read(healthy_ids), healthy_ids), failures
        except Exception:
            new_failures = _find_failures(fleet, healthy_ids, read)
            if not new_failures:
                raise
        for source_id, reason in new_failures.items():
            logger.warning("Source %s failed and is left out: %s", source_id, reason)
        failures |= new_failures
        healthy_ids = [
            source_id for source_id in healthy_ids if source_id not in new_failures
        ]
    return None, failures


def _find_failures(
    fleet: Fleet, source_ids: list[int], read: Callable[[list[int]], Inputs]
) -> dict[int, str]:
    """Probe each source, cheapest check first, and stop at the first check that finds failures."""

    def plan_read(source_id: int) -> list[DataFrame]:
        inputs = read([source_id])
        return inputs if isinstance(inputs, list) else [inputs]

    def scan_source(source_id: int) -> None:
        for df in plan_read(source_id):
            df.write.format("noop").mode("append").save()

    def run_probe(probe: Callable[[int], object], source_id: int) -> str | None:
        try:
            probe(source_id)
        except Exception as error:
            return fleet.redact(_format_error(error)).splitlines()[0]
        return None

    for probe in (fleet.ping, plan_read, scan_source):
        reasons = concurrently(fleet.spark, partial(run_probe, probe), source_ids)
        if any(reasons):
            return {
                source_id: reason
                for source_id, reason in zip(source_ids, reasons)
                if reason
            }
    return {}


def _format_error(error: Exception) -> str:
    if isinstance(error, Py4JJavaError):
        return error.java_exception.toString()
    return f"{type(error).__name__}: {error}"
