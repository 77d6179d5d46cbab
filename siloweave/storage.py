"""Utilities for Hadoop file system paths and scratch tables on shared cluster storage."""

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from siloweave.session import is_local


def join_path(folder: str, *segments: str) -> str:
    """Join path segments. Unlike ``pathlib``, this preserves a URI's double slash."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class OwnedFolders:
    """Tracks the folders created by this run and restricts deletion to them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def create(self, writer: DataFrameWriter, path: str) -> None:
        """Write Parquet files to a new folder, failing if it exists."""
        writer.mode("errorifexists").parquet(path)
        self._paths.add(path)

    def delete_among(self, paths: Iterable[str]) -> None:
        """Delete the folders in ``paths`` that this instance created, ignoring the rest."""
        for path in self._paths.intersection(paths):
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.remove(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without one, because there a temporary folder is shared storage.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="siloweave-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics. The table is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, partitionBy=partition_by)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def create_scratch_file(
    spark: SparkSession, label: str, suffix: str, content: bytes
) -> str:
    """Create a small file in the shared folder and return its path. The file is deleted on exit."""
    path = new_scratch_path(spark, label) + suffix
    create_file(spark, path, content)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()
