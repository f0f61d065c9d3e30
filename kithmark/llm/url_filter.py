"""URL filtering that scales to any number of pattern rules.

Each rule is indexed by its literal token that is least frequent among the URLs. URLs are joined to candidate rules
on their tokens, so only the candidates' regular expressions are evaluated.

A rule is ``host`` or ``host/path``. It matches that host and all its subdomains, provided the rest of the URL starts
with ``/path``. In either part, ``*`` matches any characters and ``^`` matches a token boundary, where a token is a run
of ASCII letters and digits. Hosts are case-insensitive, as are the paths of rules that contain ``*`` or ``^``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from kithmark.functions.names import column_named, unique_column_name
from kithmark.llm.expressions import ascii_lower, text_or_empty, with_struct_fields
from kithmark.plans.partitioning import skew_aware_join
from kithmark.plans.scratch import materialize, save

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, drug, spam and advertising sites.
UNWANTED_HOST_WORDS = (
    *("casino", "poker", "bets", "betting"),
    *("adult", "porn", "xxx"),
    *("pills", "viagra"),
    *("spam", "linkfarm"),
    *("ads", "adserver"),
)
# Path keywords that indicate non-content pages.
UNWANTED_PATH_WORDS = ("login", "logout", "signup", "checkout")

DEFAULT_RULES = (
    *((f"*^{word}^*", BLOCK) for word in UNWANTED_HOST_WORDS),
    *((f"*/*^{word}^", BLOCK) for word in UNWANTED_PATH_WORDS),
)

_URL_PARTS_PATTERN = "(?s)://([^/?#]*)(([^?#]*).*)"
_TOKEN_BOUNDARY = "(?:(?<![a-z0-9])|(?![a-z0-9]))"


def classify_urls(df: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the URL's ``host`` and ``path``, the best matching ``rule``, its ``is_literal`` flag and the ``verdict``.

    ``rules`` has ``rule`` and ``verdict`` (``allow`` or ``block``) columns; rows with a null or any other verdict are
    ignored. Literal rules (without ``*`` or ``^``) take precedence, then longer rules, then ``block``. If no rule
    matches, the verdict is ``allow``.

    The host follows the first ``://`` and the path ends at ``?`` or ``#``. A URL that is null or lacks ``://`` has an
    empty host and path and matches no rule. All rows are preserved, and existing columns with these names are
    overwritten. URLs are deduplicated before matching. Select only the columns you need first, as the rows are
    shuffled when a large number of URLs match a rule.
    """
    host = ascii_lower(regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 1))
    address = concat(
        host, regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 2)
    )
    addresses = materialize(df.select(address.alias("address")).distinct())
    token_array = array_distinct(
        regexp_extract_all(ascii_lower(col("address")), lit("[a-z0-9]+"), 0)
    )
    url_tokens = addresses.filter("address != ''").withColumn(
        "token", explode(array_append(token_array, ""))
    )

    join_key = unique_column_name("address", df)
    best_match_col = unique_column_name("winner", df)
    precedence = struct("is_literal", length("rule"), "verdict", "rule")
    best_matches = save(
        skew_aware_join(url_tokens, save(index_rules(rules, url_tokens)), ["token"])
        .filter(regexp_like("address", "expression"))
        .groupBy(_digest(col("address")).alias(join_key))
        .agg(F.max(precedence).alias(best_match_col))
    )
    joined_df = skew_aware_join(
        df.withColumn(join_key, _digest(address)), best_matches, [join_key], "left"
    )
    result = struct(
        host.alias("host"),
        regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, 3).alias("path"),
        col(best_match_col)["rule"].alias("rule"),
        col(best_match_col)["is_literal"].alias("is_literal"),
        coalesce(col(best_match_col)["verdict"], lit(ALLOW)).alias("verdict"),
    )
    return with_struct_fields(
        joined_df.select(*map(column_named, df.columns), best_match_col), result
    ).drop(best_match_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return the valid rules with their regex ``expression`` and index ``token``.

    Each rule is indexed by its least frequent token in ``url_tokens``, with ties going to the token in the fewest
    rules. A rule with no complete literal token is indexed by the empty token, which every URL has.
    """
    rule = col("rule")
    valid_rules = (
        rules.select("rule", "verdict")
        .filter((rule != "") & col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    # A token next to a wildcard, or at the end of a path prefix, may match only part of a URL token.
    pattern = when(rule.contains("/"), concat(rule, lit("*"))).otherwise(rule)
    tokens = regexp_extract_all(
        ascii_lower(pattern), lit("(?<![a-z0-9*])[a-z0-9]++(?![*])"), 0
    )
    candidates = materialize(
        valid_rules.withColumn("token", explode_outer(array_distinct(tokens))).fillna(
            "", ["token"]
        )
    )

    rule_freq = save(candidates.groupBy("token").agg(count("*").alias("rules")))
    url_freq = (
        skew_aware_join(url_tokens, rule_freq, ["token"], "left_semi")
        .groupBy("token")
        .agg(count("*").alias("urls"))
    )
    token_freq = save(
        rule_freq.rows.join(url_freq, "token", "left").fillna(0, ["urls"])
    )
    return (
        skew_aware_join(candidates, token_freq, ["token"])
        .groupBy("rule", "verdict")
        .agg(F.min(struct("urls", "rules", "token"))["token"].alias("token"))
        .withColumns(
            {"is_literal": ~rule.rlike("[*^]"), "expression": _rule_to_regex(rule)}
        )
    )


def _rule_to_regex(rule: Column) -> Column:
    """Convert a rule to a regular expression that matches a host followed by the rest of its URL."""

    def translate(part: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(part, r"[\p{Punct}&&[^*^]]", r"\\$0")
        return replace(
            replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY)),
            lit("*"),
            lit(wildcard_regex),
        )

    return concat(
        when(rule.rlike("[*^]"), "(?si)").otherwise("(?s)"),
        lit(r"\A(?:[^/?#]*\.)?"),
        translate(ascii_lower(substring_index(rule, "/", 1)), "[^/?#]*"),
        lit("(?![^/?#])"),
        translate(regexp_extract(rule, "(?s)/.*", 0), ".*"),
    )


def _digest(address: Column) -> Column:
    return unhex(sha2(address, 256))
