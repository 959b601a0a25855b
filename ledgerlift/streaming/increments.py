"""Read a table as a stream and process its micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.schemas import SCHEMAS


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    ``every`` is a processing-time interval such as '1 minute'. If unset, the query processes all
    available data and stops, which suits scheduled runs.
    """

    checkpoint_dir: str
    every: str | None = None


def read_stream(
    spark: SparkSession,
    table: str,
    input_dir: str,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` recursively, using the source table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_increment is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.parquet(str(input_dir), recursiveFileLookup=True)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    schedule: StreamConfig,
) -> StreamingQuery:
    """Start a query that passes new rows, or an aggregate's updated rows, to ``process_batch``."""
    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df))
        .option("checkpointLocation", str(schedule.checkpoint_dir))
        .trigger(**trigger)
        .start()
    )
