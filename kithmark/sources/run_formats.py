"""JSON readers and writers for run records and their summaries."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)

from kithmark.plans.partitioning import repartition_small_input
from kithmark.sources import filesystem
from kithmark.sources.filesystem import Paths
from kithmark.sources.outputs import get_overwrite_writer
from kithmark.sources.tables import are_tables, read_table
from kithmark.sources.text_files import decode_uri

# Maps each run record field to its column type and accepted JSON types.
RECORD_FIELDS = {
    "dataset": ("string", "STRING"),
    "method": ("string", "STRING"),
    "iteration": ("int", "BIGINT"),
    "execution_time_seconds": ("double", "BIGINT|DECIMAL|DOUBLE"),
    "success": ("boolean", "BOOLEAN"),
}
SUMMARY_FIELDS = ("mean", "median", "std", "min", "max")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_run_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read whole files, including empty ones, as ``file_id``, ``file_name`` and ``body``.

    A raw file's ID is a hash of its path, so it is independent of the other input files.
    """
    if are_tables(spark, paths):
        return repartition_small_input(
            read_table(spark, paths, "run_files")
        ).withColumn("file_name", lit(None).cast("string"))
    scan = spark.read.text(
        filesystem.as_list(paths), wholetext=True, recursiveFileLookup=True
    )
    files = scan.select(
        decode_uri(col("_metadata.file_path")).alias("file_name"),
        col("value").alias("body"),
    )
    # Zero-byte files produce no rows, so recover them from the scan's input file list.
    all_files = spark.createDataFrame(
        [(filesystem.from_uri(uri),) for uri in scan.inputFiles()], "file_name string"
    )
    empty_files = all_files.join(files, "file_name", "left_anti").withColumn(
        "body", lit("")
    )
    return files.union(empty_files).select(
        xxhash64("file_name").alias("file_id"), "body", "file_name"
    )


def parse_run_files(files: DataFrame) -> DataFrame:
    """Parse files containing a JSON array of objects into ``records`` and set their ``body`` to null.

    A missing or mistyped field becomes null without affecting the other fields. All other
    files get null records and keep their body.
    """
    fields = ", ".join(f"{name}: variant" for name in RECORD_FIELDS)
    # The parser ignores trailing content after the first value. To detect it, wrap the body in an array
    # followed by a sentinel, which parses as the second element only if there is no trailing content.
    sentinel = xxhash64("body").cast("string")
    wrapped_body = concat(lit("["), "body", lit(',[{"dataset":'), sentinel, lit("}]]"))
    parsed_json = from_json(
        wrapped_body, f"array<array<struct<{fields}>>>", _STRICT_JSON_OPTIONS
    )
    objects = get("parsed", 0)
    trailer = get(get("parsed", 1), 0)
    is_valid = (trailer["dataset"].try_cast("string") == sentinel) & forall(
        objects, lambda item: item.isNotNull()
    )
    # Wrapping the parser in a generator makes it run once per file, however later steps are optimized.
    parsed_files = files.withColumn("parsed", explode_outer(array(parsed_json)))
    return (
        parsed_files.withColumn(
            "records", when(is_valid, transform(objects, _cast_record))
        )
        .withColumn("body", when(col("records").isNull(), col("body")))
        .drop("parsed")
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_run_files` output into ``file_id``, a 1-based ``record_no`` and the record fields."""
    records = parsed_df.select(
        "file_id", posexplode_outer("records").alias("place", "record")
    ).dropna(subset="place")
    return records.select("file_id", (col("place") + 1).alias("record_no"), "record.*")


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that :func:`parse_run_files` rejected as invalid JSON or not an array of objects."""
    return parsed_df.filter(col("records").isNull()).drop("records")


def write_records(records: DataFrame, path: str) -> None:
    """Write records as JSON Lines, which can be written and read in parallel."""
    get_overwrite_writer(records, path).json(path, ignoreNullFields=False)


def read_records(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read records written by :func:`write_records`, failing on any malformed line."""
    schema = ", ".join(
        f"{name} {column_type}" for name, (column_type, _) in RECORD_FIELDS.items()
    )
    return spark.read.schema(f"run_id bigint, {schema}").json(
        filesystem.as_list(paths), mode="FAILFAST"
    )


def write_summary(summary: DataFrame, path: str) -> None:
    """Write a summary with one row per method as a single JSON object, keyed and sorted by method."""
    stats_by_method = {
        row.method: {name: row[name] for name in SUMMARY_FIELDS}
        for row in summary.orderBy("method").toLocalIterator()
    }
    text = json.dumps(stats_by_method, indent=2, ensure_ascii=False)
    filesystem.write_small_file(summary.sparkSession, path, f"{text}\n")


def _cast_record(item: Column) -> Column:
    def cast_field(value: Column, column_type: str, json_types: str) -> Column:
        return when(
            schema_of_variant(value).rlike(f"^(?:{json_types})"),
            value.try_cast(column_type),
        )

    return struct(
        *(
            cast_field(item[name], *types).alias(name)
            for name, types in RECORD_FIELDS.items()
        )
    )
