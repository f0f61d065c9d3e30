"""Helpers for escaping column names and avoiding name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Generate a temporary column name that is not used by any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
