"""Column expressions for the outcome and execution time of benchmark runs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    when,
)

from kithmark.functions.text import WHITE_SPACE, WHITE_SPACE_CHARACTERS

# A timed program prints its duration in seconds on a line that starts with this marker.
TIME_MARKER = "EXECUTION_TIME:"
BYTES_PER_MIB = 1024 * 1024

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDING = rf"[{WHITE_SPACE}&&[^\n]]*+"
_TIME_LINE = rf"\n{TIME_MARKER}{_PADDING}({_DECIMAL}){_PADDING}(?=\n|\z|{TIME_MARKER})"


def is_finite(value: Column) -> Column:
    """Return whether a value is finite. False for null, NaN and positive or negative infinity."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return coalesce(F.abs(value) < float("inf"), lit(False))


def parse_execution_time(output: Column) -> Column:
    """Extract the first valid execution time from a program's output, or null if there is none."""
    lines = concat(lit("\n"), ltrim(output, lit(WHITE_SPACE_CHARACTERS)))
    times = regexp_extract_all(lines, lit(_TIME_LINE), 1).cast("array<double>")
    return get(array_remove(array_remove(times, float("inf")), float("-inf")), 0)


def succeeded() -> Column:
    """Return whether a run succeeded, treating a null ``success`` as false."""
    return coalesce(col("success"), lit(False))


def is_timed() -> Column:
    """Return whether a run qualifies for timing statistics: it succeeded and has a finite execution time."""
    return col("success") & is_finite(col("execution_time_seconds"))


def size_class(size_bytes: Column) -> Column:
    """Bucket a size: ``small`` below 100 MiB, ``medium`` up to 1,024 MiB, ``large`` above, ``unknown`` if null."""
    return (
        when(size_bytes.isNull(), "unknown")
        .when(size_bytes < 100 * BYTES_PER_MIB, "small")
        .when(size_bytes <= 1024 * BYTES_PER_MIB, "medium")
        .otherwise("large")
    )
