"""Shared operator helpers built entirely from native Spark expressions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    translate,
)

from kithmark.functions.names import unique_column_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for use in ``body``.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or max. ``combine(x, 0)`` must be ``x``.

    Recursive doubling takes ``O(n log n)`` steps, whereas a fold that appends to an array takes ``O(n^2)``.
    """

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(
            transform(levels, lambda level: F.pow(2, level).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    name = unique_column_name("result", df)
    tmp_df = df.withColumn(name, struct)
    return tmp_df.withColumns(
        {field: col(name)[field] for field in tmp_df.schema[name].dataType.names}
    ).drop(name)
