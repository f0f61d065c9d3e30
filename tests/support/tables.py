"""Helpers for creating test inputs and reading job outputs. File I/O does not use Spark."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kithmark.operators.graph.lists import clean_lists
from kithmark.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def create_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table from rows given in the named table's column order."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, SCHEMAS[table_name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the named table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_friend_lists_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of cleaned friend lists from ``(owner, friends)`` rows."""
    return clean_lists(create_df(spark, "friend_lists", rows))


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> str:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as a Parquet file in ``data_dir``."""
    for table_name, rows in tables.items():
        write_rows(Path(table_path(str(data_dir), table_name)), table_name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a table's rows as tuples in the column order of its declared schema."""
    columns = [column.split()[0] for column in SCHEMAS[table_name].split(", ")]
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, table_name), columns=columns
        ).to_pylist()
    ]


def write_text(path: Path, text: str) -> str:
    """Write a UTF-8 file without newline translation."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_part_files(output_dir: Path | str) -> str:
    """Concatenate the text of the part files in ``output_dir``, sorted by file name."""
    return "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(output_dir).glob("part-*"))
    )
