"""Wrapper around a streaming query and its sink table."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob:
    """Passes each micro-batch to ``write_batch`` and records progress in ``checkpoint``.

    Spark replays the uncommitted batch after a restart, so ``write_batch`` must be idempotent.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame], object],
        read_table: Callable[[], DataFrame],
        checkpoint: str,
        output_mode: str = "append",
    ):
        self.read = read_table
        self._writer = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: write_batch(batch_df)
            )
            .outputMode(output_mode)
            .option("checkpointLocation", str(checkpoint))
        )

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, stop, and return the sink table."""
        self._writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(self, every: timedelta) -> StreamingQuery:
        """Poll for new files at the given trigger interval until the returned query is stopped."""
        return self._writer.trigger(
            processingTime=f"{every.total_seconds()} seconds"
        ).start()
