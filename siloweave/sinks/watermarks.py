"""Watermarks that track the incremental ingestion of each installation's log."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siloweave.operators.stacking import conform_to_schema
from siloweave.schema import INSTALLATION_COL, WATERMARK_SCHEMA
from siloweave.session import create_local_df
from siloweave.sinks.tables import Table


class WatermarkStore:
    """Stores one ``max_ual`` watermark per installation.

    Watermarks are kept in a separate table so that overwriting the installations table cannot
    reset ingestion progress.
    """

    def __init__(self, spark: SparkSession, table: Table):
        self.spark = spark
        self.table = table

    def read(self) -> DataFrame:
        """Read all stored rows, including installations that have no watermark yet."""
        return self.table.read()

    def known(self) -> dict[int, int]:
        """Return the non-null watermarks by installation id, for use as scan bounds."""
        return dict(self.read().dropna().collect())

    def seed(self, watermarks: DataFrame) -> None:
        """Initialize missing watermarks. Stored values always take precedence."""
        seed_df = conform_to_schema(watermarks, WATERMARK_SCHEMA).withColumnRenamed(
            "max_ual", "offered"
        )
        merged_df = self.read().join(seed_df, INSTALLATION_COL, "full")
        self.table.replace(
            merged_df.selectExpr(
                INSTALLATION_COL, "coalesce(max_ual, offered) AS max_ual"
            )
        )

    def advance(self, max_ids: Mapping[int, int]) -> None:
        """Advance the given installations' watermarks, never decreasing any."""
        self._merge(max_ids, F.max)

    def rewind(self, max_ids: Mapping[int, int]) -> None:
        """Lower the watermarks of installations whose logs have lost their newest rows."""
        self._merge(max_ids, F.min)

    def _merge(
        self, updates: Mapping[int, int], agg_func: Callable[[str], Column]
    ) -> None:
        if not updates:
            return
        combined_df = self.read().unionByName(
            create_local_df(self.spark, updates.items(), WATERMARK_SCHEMA)
        )
        self.table.replace(
            combined_df.groupBy(INSTALLATION_COL).agg(
                agg_func("max_ual").alias("max_ual")
            )
        )
