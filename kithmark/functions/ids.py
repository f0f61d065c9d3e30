"""Reading, writing and pairing user ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    conv,
    greatest,
    least,
    length,
    lit,
    ltrim,
    md5,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StringType

from kithmark.functions.text import WHITE_SPACE

# Eighteen digits always fit a bigint.
ID = "[0-9]{1,18}"
COUNT = f"[+-]?{ID}"
PADDING = f"[{WHITE_SPACE}]*+"

DEFAULT_SHARDS = 6


def parse_number(text: Column, pattern: str = ID) -> Column:
    """The bigint that a possibly padded text spells; null if it does not match the pattern."""
    return regexp_extract(text, rf"\A{PADDING}({pattern}){PADDING}\z", 1).try_cast(
        "bigint"
    )


def matching_items(text: Column, pattern: str) -> Column:
    """Those items of a comma-separated text that match the pattern, without their padding."""
    return regexp_extract_all(
        text, lit(rf"(?<![^,]){PADDING}({pattern}){PADDING}(?![^,])"), 1
    )


def item_count(text: Column) -> Column:
    """The number of non-blank items in a comma-separated text."""
    return regexp_count(text, lit(f"(?<![^,]){PADDING}[^,]"))


def join_with_commas(ids: Column | str) -> Column:
    """The non-null items of an array as one text; empty for a null or empty array."""
    column = col(ids) if isinstance(ids, str) else ids
    return concat_ws(",", column.cast("array<string>"))


def join_array_columns(rows: DataFrame, *arrays: str) -> DataFrame:
    """The rows with the named array columns comma-joined."""
    return rows.withColumns({name: join_with_commas(name) for name in arrays})


def has_text_ids(rows: DataFrame, column: str = "user_id") -> bool:
    """Whether the ids in a column are text rather than numbers."""
    return isinstance(rows.schema[column].dataType, StringType)


def id_sort_key(rows: DataFrame, column: str) -> Column:
    """A key that sorts a column of ids. Numbers are their own key.

    Text ids of only ASCII digits come first, by their value at any length. Other ids, and ids of
    equal value, go by their UTF-8 bytes. That key is a struct whose last field is the ``id``.
    """
    ids = col(column)
    if not has_text_ids(rows, column):
        return ids
    digits = when(ids.rlike(r"\A[0-9]++\z"), ltrim(ids, lit("0")))
    return struct(digits.isNull(), length(digits), digits, ids.alias("id"))


def sorted_ids(rows: DataFrame, column: str) -> Column:
    """An aggregate that gathers a group's ids into an array, in the order of :func:`id_order`."""
    keys = sort_array(collect_list(id_sort_key(rows, column)))
    return keys["id"] if has_text_ids(rows, column) else keys


def unordered_pair(first: Column | str, second: Column | str) -> list[Column]:
    """Two ids as ``user_a`` and ``user_b``, the smaller one first."""
    return [
        least(first, second).alias("user_a"),
        greatest(first, second).alias("user_b"),
    ]


def pair_key(first: str = "user_a", second: str = "user_b") -> Column:
    """Two ids as the key of the exchange files: in text order, so 9 and 10 give ``10,9``."""
    return concat_ws(
        ",", *unordered_pair(col(first).cast("string"), col(second).cast("string"))
    )


def shard_id(key: Column | str, shards: int = DEFAULT_SHARDS) -> Column:
    """The first 32 bits of the key's MD5 modulo ``shards``, which any tool can reproduce."""
    if shards < 1:
        raise ValueError("the number of shards must be at least 1")
    return (conv(substring(md5(key), 1, 8), 16, 10).cast("bigint") % shards).cast("int")
