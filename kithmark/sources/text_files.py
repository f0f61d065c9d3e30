"""Line-based readers and writers for text files.

LF is the only line separator, so CRs are preserved. Directories are read recursively. Every reader
also accepts Parquet tables with one row per line.
"""

import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from kithmark.plans.ordering import with_running_total
from kithmark.plans.partitioning import repartition_small_input
from kithmark.plans.scratch import materialize
from kithmark.sources.filesystem import (
    Paths,
    as_list,
    list_data_files,
    list_hidden_files,
)
from kithmark.sources.outputs import get_overwrite_writer
from kithmark.sources.tables import are_tables, is_table, read_table

logger = logging.getLogger(__name__)


def read_corpus(spark: SparkSession, paths: Paths, in_order: bool = False) -> DataFrame:
    """Read each line as ``dataset`` (the source file name) and ``text``.

    With ``in_order``, also return ``split`` and ``line_id``, which together order the lines within a file.
    """
    if are_tables(spark, paths):
        lines = read_table(spark, paths, "corpus_lines").withColumn(
            "split", lit(0).cast("bigint")
        )
    else:
        lines = _scan(spark, paths).select(
            decode_uri(col("_metadata.file_name")).alias("dataset"),
            col("value").alias("text"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line_id"),
        )
    return repartition_small_input(
        lines.select("dataset", "text", *["split", "line_id"] * in_order)
    )


def read_dataset_names(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the distinct ``dataset`` values of :func:`read_corpus`, plus the names of empty files."""
    if are_tables(spark, paths):
        return read_table(spark, paths, "corpus_lines").select("dataset").distinct()
    return files_to_dataset_names(
        spark,
        [file for path in as_list(paths) for file in list_data_files(spark, path)],
    )


def files_to_dataset_names(spark: SparkSession, files: list[str]) -> DataFrame:
    """Return the distinct file basenames as a ``dataset`` column."""
    names = sorted({file.rpartition("/")[2] for file in files})
    return spark.createDataFrame(pa.table({"dataset": pa.array(names, pa.string())}))


def decode_uri(uri: Column) -> Column:
    """Decode a percent-encoded file name or path reported by Spark."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files and tables into a single ``line`` column, in no particular order."""
    table_paths = [path for path in as_list(paths) if is_table(spark, path)]
    text_paths = [path for path in as_list(paths) if path not in table_paths]
    scans = (
        [read_table(spark, table_paths, "adjacency_lines").select("line")]
        if table_paths
        else []
    )
    scans += [_scan(spark, text_paths).toDF("line")] if text_paths else []
    return repartition_small_input(reduce(DataFrame.union, scans))


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines as ``line_id``, ``file_name`` and ``line``, numbered from 1 in input order.

    Paths are read in the order given, and files within a directory in name order. To avoid a global
    sort, lines are counted per file split and offset by the total of the preceding splits.
    """
    if are_tables(spark, paths):
        return repartition_small_input(read_table(spark, paths, "pair_count_lines"))
    scans = [
        _scan(spark, path).select(
            lit(path_index).alias("input"),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("start"),
            col("value").alias("line"),
        )
        for path_index, path in enumerate(as_list(paths))
    ]
    split_key = ["input", "path", "start"]
    lines = materialize(
        reduce(DataFrame.union, scans).withColumn("row", monotonically_increasing_id())
    )
    split_stats = lines.groupBy(*split_key).agg(
        count("*").alias("lines"), F.max("row").alias("last_row")
    )
    offsets = with_running_total(split_stats, col("lines"), split_key).select(
        *split_key, (col("running") - col("last_row")).alias("shift")
    )
    return lines.join(materialize(offsets), split_key).select(
        (col("row") + col("shift")).alias("line_id"),
        decode_uri(col("path")).alias("file_name"),
        "line",
    )


def write_lines(
    df: DataFrame, line: Column, path: str, order_by: Column | str | None = None
) -> None:
    """Write one line per row to a directory. With ``order_by``, part files are globally sorted in name order.

    Sorting reads the input twice, so materialize ``df`` first if it is expensive to compute.
    """
    if order_by is not None:
        df = df.orderBy(order_by)
    get_overwrite_writer(df.select(line), path).text(path, lineSep="\n")


def _scan(spark: SparkSession, paths: Paths) -> DataFrame:
    for hidden_file in (
        file for path in as_list(paths) for file in list_hidden_files(spark, path)
    ):
        logger.warning(
            "skipping %s: Spark reads nothing whose name starts with _ or .",
            hidden_file,
        )
    return spark.read.text(as_list(paths), lineSep="\n", recursiveFileLookup=True)
