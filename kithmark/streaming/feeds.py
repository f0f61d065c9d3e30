"""Streaming file sources and a ``foreachBatch`` sink that commits micro-batches to a store."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from kithmark.plans.scratch import scratch_scope
from kithmark.sources import filesystem
from kithmark.sources.stored_table import MicroBatch
from kithmark.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a streaming query."""

    interval_seconds: float | None = None
    """Polling interval for new files. If unset, process all available files and stop."""
    files_per_batch: int | None = None
    """Maximum number of files per micro-batch. Remaining files are processed in later batches."""


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, trigger_options: Pace
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the table's declared schema."""
    return (
        _build_stream_reader(spark, trigger_options)
        .schema(SCHEMAS[table_name])
        .parquet(_resolve_stream_path(spark, path))
    )


def read_text_stream(
    spark: SparkSession, path: str, trigger_options: Pace
) -> DataFrame:
    """Read the text files at ``path`` as a stream, with one line per row in the ``value`` column."""
    return _build_stream_reader(spark, trigger_options).text(
        _resolve_stream_path(spark, path), lineSep="\n"
    )


def start(
    stream: DataFrame,
    store_path: str,
    commit: Callable[[DataFrame, MicroBatch], None],
    trigger_options: Pace,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``commit``, with an ID the store uses to detect replays.

    The checkpoint is kept in the store's directory, because the two are only valid together.
    """
    spark = stream.sparkSession
    checkpoint_path = f"{store_path}/checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark assigns the stream ID when it creates the checkpoint, and the ID is stable across restarts.
        stream_id = json.loads(
            filesystem.read_small_file(spark, f"{checkpoint_path}/metadata")
        )["id"]
        with scratch_scope(spark):
            commit(batch_df, MicroBatch(stream_id, batch_id))

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", checkpoint_path)
    if trigger_options.interval_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{round(trigger_options.interval_seconds * 1000)} milliseconds"
    ).start()


def _build_stream_reader(
    spark: SparkSession, trigger_options: Pace
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger_options.files_per_batch)
        if trigger_options.files_per_batch
        else reader
    )


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob matching only that file, as file streams need a directory or glob."""
    if not filesystem.is_file(spark, path):
        return path
    directory, separator, filename = path.rpartition("/")
    return f"{directory}{separator}{{{filesystem.escape_glob(filename)}}}"
