"""Helpers for running Python functions on Arrow batches of bounded size, regardless of text length."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

MAX_BATCH_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to ``MAX_BATCH_BYTES``, unless the session already configures one."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def apply_batch_udf(
    df: DataFrame, column: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF. It must return one result per input value."""
    limit_batch_size(df.sparkSession)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    # Mark as nondeterministic, or a filter on the result is pushed below the projection and the UDF runs twice.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, with the batch size limit in effect."""
    limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)
