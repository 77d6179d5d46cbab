"""Utilities for running this package's Python functions inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from siloweave.storage import create_scratch_file

# With full texts, Spark's default Arrow batches use many times this memory in the JVM and Python.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def make_batch_udf(
    func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes Arrow arrays and returns one value per row."""
    _prepare_session(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*columns), arrow_type)

    return apply


def make_scalar_udf(func: Callable, return_type: str) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that takes a single value, such as a document's bytes."""
    return make_batch_udf(
        lambda column: [func(value.as_py()) for value in column], return_type
    )


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each output batch as a tuple of columns."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield row slices that cost at most ``max_cost``. A row over the limit gets its own slice."""
    cumulative_costs = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(cumulative_costs):
        prefix_cost = cumulative_costs[start - 1] if start else 0
        stop = max(
            start + 1,
            int(
                np.searchsorted(cumulative_costs, prefix_cost + max_cost, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(row, k)`` with ``k < counts[row]`` as two parallel arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured, and ship the library to executors."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        sc.addPyFile(
            create_scratch_file(spark, package_dir.name, ".zip", buffer.getvalue())
        )
        _shipped_app_ids.add(sc.applicationId)
