"""Registry of built-in queries by name. Each takes a SparkSession and a directory of exports."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siloweave.audits import queries as audits
from siloweave.jobs import queries as jobs
from siloweave.models import queries as models
from siloweave.plans import queries as plans
from siloweave.plans import steps
from siloweave.reports import queries as reports
from siloweave.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (jobs, plans, steps, audits, reports, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
