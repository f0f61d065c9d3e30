"""Parsers and formatters for the three text formats used for graphs and intermediate results.

=========== ================================
adjacency   ``user<TAB>friend,friend,...``
pair counts ``user,user<TAB>count``
scored      ``user<TAB>candidate:count,...``
=========== ================================

An ID is 1 to 18 ASCII digits and is parsed as a number; a count may also have a sign. Whitespace
around either is ignored. With ``id_type="string"``, an ID is any text without the format's
delimiters and is compared exactly, so 007 and 7 are distinct. Parsers consume a ``line`` column
and pass all other columns through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    when,
)

from kithmark.functions.ids import (
    COUNT,
    ID,
    PADDING,
    join_with_commas,
    item_count,
    matching_items,
    parse_number,
)
from kithmark.functions.text import WHITE_SPACE, is_blank, strip

ID_TYPES = ("bigint", "string")
LINE_FORMATS = ("adjacency", "pair_counts", "scored")
VALID_STATUSES = ("ok", "no_friends", "blank")

_SCORE_PATTERN = f"{ID}{PADDING}:{PADDING}{COUNT}"
_TEXT_ID_PATTERN = f"[^,{WHITE_SPACE}](?:[^,]*[^,{WHITE_SPACE}])?"
_SCORED_TEXT_ID_PATTERN = rf"[^,:{WHITE_SPACE}](?:[^,:\t]*[^,:{WHITE_SPACE}])?"


def parse_adjacency(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """``user_id``, ``friends`` and ``dropped_items`` for every line that starts with an id.

    Only a line of exactly two fields has a list. Items that are no ids are dropped and counted;
    repeats stay.
    """
    fields = col("_fields")
    item_pattern = _id_pattern(id_type, _TEXT_ID_PATTERN)
    user_id = (
        parse_number(get(fields, 0))
        if id_type == "bigint"
        else nullif(strip(get(fields, 0)), lit(""))
    )
    return (
        lines.withColumn("_fields", _split_fields(strip("line")))
        .withColumns(
            {
                "user_id": user_id,
                "_items": when(size(fields) == 2, fields[1]).otherwise(""),
            }
        )
        .filter(col("user_id").isNotNull())
        .withColumn(
            "friends",
            matching_items(col("_items"), item_pattern).cast(f"array<{id_type}>"),
        )
        .withColumn(
            "dropped_items",
            (item_count(col("_items")) - size("friends")).cast("bigint"),
        )
        .drop("line", "_fields", "_items")
    )


def get_rejected_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that :func:`parse_adjacency` rejects."""
    return lines.filter(
        ~is_blank("line") & parse_number(get(_split_fields(strip("line")), 0)).isNull()
    )


def parse_pair_counts(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Parse lines with a positive count into ``user_a``, ``user_b`` (in input order) and ``mutual_count``."""
    padding = rf"[{WHITE_SPACE}&&[^\t]]*+"
    id_pattern = _id_pattern(id_type, _SCORED_TEXT_ID_PATTERN)
    pattern = rf"\A{padding}({id_pattern}){padding},{padding}({id_pattern}){padding}\t{padding}({COUNT}){padding}\z"
    types = {"user_a": id_type, "user_b": id_type, "mutual_count": "bigint"}
    parsed_columns = {
        name: regexp_extract("line", pattern, group).try_cast(types[name])
        for group, name in enumerate(types, 1)
    }
    return (
        lines.withColumns(parsed_columns).filter(col("mutual_count") > 0).drop("line")
    )


def parse_scored(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Parse each item into ``user_id``, ``candidate_id`` and ``mutual_count``, skipping only malformed items."""
    fields = col("_fields")
    parts = col("_parts")
    id_pattern = _id_pattern(id_type, _SCORED_TEXT_ID_PATTERN)

    def parse_id(text: Column) -> Column:
        return parse_number(text) if id_type == "bigint" else strip(text)

    return (
        lines.withColumn("_fields", _split_fields("line"))
        .filter(
            (size(fields) == 2)
            & get(fields, 0).rlike(rf"\A{PADDING}{id_pattern}{PADDING}\z")
        )
        .withColumn("user_id", parse_id(get(fields, 0)))
        .withColumn(
            "_item",
            explode(
                matching_items(
                    get(fields, 1), f"{id_pattern}{PADDING}:{PADDING}{COUNT}"
                )
            ),
        )
        .withColumn("_parts", split("_item", ":"))
        .withColumns(
            {
                "candidate_id": parse_id(parts[0]),
                "mutual_count": parse_number(parts[1], COUNT),
            }
        )
        .drop("line", "_fields", "_item", "_parts")
    )


def classify_lines(lines: DataFrame, line_format: str) -> DataFrame:
    """Validate each line and add a ``status`` column with the first status that applies.

    ``blank``; ``no_friends`` (an adjacency line with only an ID); ``field_count``;
    ``bad_count`` and ``not_positive`` (pair counts); ``bad_key``; ``bad_item``; ``ok``.
    """
    if line_format not in LINE_FORMATS:
        raise ValueError(
            f"unknown format {line_format!r}; choose from {', '.join(LINE_FORMATS)}"
        )
    fields = col("_fields")
    key, value = get(fields, 0), get(fields, 1)
    status = when(is_blank("line"), "blank")
    if line_format == "adjacency":
        status = status.when(
            (size(fields) == 1) & parse_number(key).isNotNull(), "no_friends"
        )
    status = status.when(size(fields) != 2, "field_count")
    if line_format == "pair_counts":
        count = parse_number(value, COUNT)
        status = (
            status.when(count.isNull(), "bad_count")
            .when(count < 1, "not_positive")
            .when(
                ~key.rlike(rf"\A{PADDING}{ID}{PADDING},{PADDING}{ID}{PADDING}\z"),
                "bad_key",
            )
        )
    else:
        valid_items = matching_items(
            value, ID if line_format == "adjacency" else _SCORE_PATTERN
        )
        status = status.when(parse_number(key).isNull(), "bad_key").when(
            item_count(value) > size(valid_items), "bad_item"
        )
    return (
        lines.withColumn(
            "_fields",
            _split_fields(strip("line") if line_format == "adjacency" else "line"),
        )
        .withColumn("status", status.otherwise("ok"))
        .drop("_fields")
    )


def format_tsv_line(key: Column | str, value: Column | str) -> Column:
    """Format a key and value as a tab-separated line. The tab is kept if the value is empty."""
    return concat_ws("\t", key, value)


def format_list_line(ids_column: str) -> Column:
    """Format ``user_id`` and the given array column as ``user<TAB>id,id,...``."""
    return format_tsv_line("user_id", join_with_commas(ids_column))


def _id_pattern(id_type: str, text_pattern: str) -> str:
    if id_type not in ID_TYPES:
        raise ValueError(
            f"unknown id type {id_type!r}; choose from {', '.join(ID_TYPES)}"
        )
    return ID if id_type == "bigint" else text_pattern


def _split_fields(line: Column | str) -> Column:
    return split(line, "\t")
