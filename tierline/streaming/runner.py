"""Helpers for running batch loads on a stream with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierline.context import LoadResult


@dataclass(frozen=True)
class StreamingConfig:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without one, it
    processes all available data and terminates, and can be restarted from the same ``checkpoint``.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], LoadResult],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_df, batch_name)`` for every micro-batch.

        Batch names are unique across all streams and stay the same when a batch is replayed after
        a restart. Writes keyed by the batch name therefore have exactly-once semantics.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            result = write_batch(
                batch_df, f"stream_{query_id.replace('-', '')}_{batch_id}"
            )
            if not result.succeeded:
                # Fail the query so the batch is replayed on restart; continuing would lose its data.
                raise RuntimeError(f"Batch {batch_id} did not reconcile: {result}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a stream.

    Files are never skipped based on age, since a moved file keeps its original modification time.
    """
    options = {
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)
