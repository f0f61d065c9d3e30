"""Helpers for building small test corpora and checking results. All text is synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithmark.llm.tables import SCHEMAS
from kithmark.sources.tables import table_path
from tests.support.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x00",
    "one",
    "é\u00a0😀 \ufeff\u2028İ 字",
    "twice the same",
    "twice the same",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(2)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with output and internal columns, plus one that needs quoting."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*column_names, "_result", "_block", "a.b")
        )
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a generated table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as ``query`` run in DuckDB on the generated tables."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(table_path(data_dir, table_name))
            )
        expected = connection.sql(query).to_arrow_table()
    assert [(f.name, f.type) for f in to_arrow_schema(result.schema)] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(result, [tuple(row.values()) for row in expected.to_pylist()])


def write_corpus(data_dir: str, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables to ``data_dir``. Omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema),
            table_path(data_dir, table_name),
        )
    return data_dir


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that no operator in the physical plan executes Python code."""
    assert not any(
        name in get_physical_plan(df) for name in ("Python", "Pandas", "InArrow")
    )
