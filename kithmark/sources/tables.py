"""Schemas and readers for the library's Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from kithmark.operators.graph.lists import clean_lists
from kithmark.sources import filesystem
from kithmark.sources.filesystem import Paths

# The Parquet magic number, followed by the control byte that starts the next header.
_PARQUET_MAGIC = b"PAR1\x15"

_RUN_BASE_SCHEMA = (
    "run_id bigint, campaign_id bigint, dataset string, method string, iteration int"
)

SCHEMAS = {
    "adjacency_lines": "line_id bigint, line string",
    "pair_count_lines": "line_id bigint, file_name string, line string",
    "scored_lines": "line_id bigint, file_name string, line string",
    "friend_lists": "user_id bigint, friends array<bigint>",
    "friend_list_updates": (
        "update_id bigint, user_id bigint, friends array<bigint>, updated_at timestamp_ntz"
    ),
    "report_requests": "request_id bigint, report_id bigint, user_id bigint",
    "corpus_lines": "line_id bigint, dataset string, text string",
    "documents": "doc_id bigint, text string, source string",
    "run_logs": f"{_RUN_BASE_SCHEMA}, exit_code int, output string, finished_at timestamp_ntz",
    "run_records": f"{_RUN_BASE_SCHEMA}, execution_time_seconds double, success boolean, finished_at timestamp_ntz",
    "run_files": "file_id bigint, body string",
    "dataset_catalog": "dataset string, size_bytes bigint",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load the named table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def load_lists(
    spark: SparkSession, data_dir: str, table_name: str = "friend_lists"
) -> DataFrame:
    """Load a table of friend lists or friend list updates, with nulls removed."""
    return clean_lists(load_table(spark, data_dir, table_name))


def read_table(spark: SparkSession, paths: Paths, table_name: str) -> DataFrame:
    """Read Parquet files using the named table's schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(*filesystem.as_list(paths))


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether the input is Parquet rather than raw files, based on its extension or magic bytes."""
    return (
        path.rstrip("/").endswith(".parquet")
        or filesystem.read_first_bytes(spark, path, 5) == _PARQUET_MAGIC
    )


def are_tables(spark: SparkSession, paths: Paths) -> bool:
    """Return whether all inputs are Parquet tables. Raise if tables and raw files are mixed."""
    is_table_flags = {is_table(spark, path) for path in filesystem.as_list(paths)}
    if len(is_table_flags) > 1:
        raise ValueError("Parquet tables and raw files cannot be mixed in one input")
    return is_table_flags == {True}
