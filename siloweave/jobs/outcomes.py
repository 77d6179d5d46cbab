"""Per-source status reporting for job steps."""

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from siloweave.schema import BIGINT, INSTALLATION_COL, TEXT, columns

logger = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
REFUSED = "refused"
FAILED = "failed"

OUTCOME_SCHEMA = columns(
    installation_id=BIGINT, step=TEXT, status=TEXT, row_count=BIGINT, detail=TEXT
)


class Outcome(NamedTuple):
    """A step's result for one source: ``row_count`` if loaded, otherwise a reason in ``detail``."""

    installation_id: int
    step: str
    status: str
    row_count: int | None = None
    detail: str | None = None

    def __str__(self) -> str:
        detail = self.detail or f"{self.row_count} rows"
        return f"{self.step}, source {self.installation_id}: {self.status} ({detail})"


def all_succeeded(outcomes: Iterable[Outcome]) -> bool:
    """Return whether no outcome has a failed or refused status."""
    return all(outcome.status not in (FAILED, REFUSED) for outcome in outcomes)


def count_rows_per_source(df: DataFrame) -> dict[int, int]:
    """Return the row count of each installation present in ``df``."""
    return dict(df.groupBy(INSTALLATION_COL).count().collect())


def log_outcomes(outcomes: Iterable[Outcome]) -> list[Outcome]:
    """Log the outcomes and return them as a list."""
    outcomes = list(outcomes)
    for outcome in outcomes:
        logger.log(
            logging.WARNING if outcome.status == REFUSED else logging.INFO,
            "%s",
            outcome,
        )
    return outcomes


def build_load_outcomes(
    step: str,
    source_ids: Iterable[int],
    written_df: DataFrame | None,
    failures: Mapping[int, str],
) -> list[Outcome]:
    """Build and log one outcome per source, with counts taken from the rows actually written."""
    row_counts = {} if written_df is None else count_rows_per_source(written_df)
    return log_outcomes(
        (
            Outcome(source_id, step, FAILED, detail=failures[source_id])
            if source_id in failures
            else Outcome(source_id, step, LOADED, row_counts.get(source_id, 0))
        )
        for source_id in dict.fromkeys(source_ids)
    )
