"""Allow or block URLs with pattern rules, using only DataFrame functions.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. URLs are joined to the index on
their tokens and only the candidate rules' regexes are evaluated, so a long rule list costs little more than a short one.

A pattern has the form ``host/path`` and matches URLs on that host or its subdomains whose path starts with ``path``.
In either part, ``*`` matches any text and ``^`` matches a token boundary. A token is a run of ASCII letters and digits.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.documents import ascii_lower, temp_column_name
from ledgerloom.operators.joins import (
    null_safe_semi_join,
    broadcast_if_small,
    join_group_values,
)
from ledgerloom.runtime.frames import create_local_df
from ledgerloom.runtime.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Whole hostname tokens that indicate gambling, adult, pharmacy, spam and tracking sites.
BLOCKED_HOST_WORDS = tuple(
    "casino bets betting poker adult porn xxx pills viagra spam ads adserver".split()
)

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9]"
_TOKEN_BOUNDARY_PATTERN = f"(?:(?<!{_TOKEN_CHAR_PATTERN})|(?!{_TOKEN_CHAR_PATTERN}))"
# A pattern token is guaranteed to be a whole URL token unless it is next to a wildcard or ends the pattern.
_WHOLE_TOKEN_PATTERN = f"(?<!{_TOKEN_CHAR_PATTERN}|[*]){_TOKEN_CHAR_PATTERN}++(?=[^*])"
# Added to every URL's tokens as the fallback index key for rules with no other token.
_MATCH_ALL_TOKEN = ""


def create_rule_table(spark: SparkSession, rules: Iterable[Sequence]) -> DataFrame:
    """Create a rules DataFrame from (pattern, action, priority) tuples."""
    return create_local_df(spark, rules, "pattern string, action string, priority int")


def build_blocked_host_rules(priority: int = 0) -> list[tuple[str, str, int]]:
    return [(f"*^{word}^*/", BLOCK, priority) for word in BLOCKED_HOST_WORDS]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_action: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching rule's ``pattern`` and ``priority``, and ``verdict``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path follows up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Matching ``rules`` are ranked by highest
    priority, then longest pattern, then block over allow. If none match, the verdict is ``default_action``. Rules
    with a null pattern or action are ignored, and a null priority ranks lowest.
    """
    url_regex = r"^(?s).*?://([^/?#]*)([^?#]*)"
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), url_regex, group)
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    distinct_urls = parsed_pages.select("host", "path").distinct()
    tokens = F.array_distinct(
        F.regexp_extract_all(
            F.concat("host", "path"), F.lit(f"{_TOKEN_CHAR_PATTERN}+"), 0
        )
    )
    url_tokens = distinct_urls.withColumn(
        "token", F.explode(F.array_append(tokens, _MATCH_ALL_TOKEN))
    )

    matches = url_tokens.join(
        broadcast_if_small(index_rules(rules, url_tokens)), "token"
    )
    matches = matches.where(F.regexp_like(F.concat("host", "path"), "regex"))
    precedence = F.struct(
        "priority", F.length("pattern"), F.col("action") == BLOCK, "pattern", "action"
    )
    rule_col = temp_column_name()
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias(rule_col)
    )
    with_rule = join_group_values(parsed_pages, best_matches, ["host", "path"], "left")
    rule = F.col(rule_col)
    verdict = F.coalesce(rule["action"], F.lit(default_action))
    return with_rule.withColumns(
        {"pattern": rule["pattern"], "priority": rule["priority"], "verdict": verdict}
    ).drop(rule_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its rarest ``token`` in ``url_tokens`` (longest on ties)."""
    rule_cols = ["pattern", "action", "priority"]
    host = ascii_lower(F.regexp_extract("pattern", "^[^/]*", 0))
    path = F.regexp_replace("pattern", "^[^/]*", "")
    tokens = F.array_append(
        F.regexp_extract_all(F.concat(host, path), F.lit(_WHOLE_TOKEN_PATTERN), 0),
        _MATCH_ALL_TOKEN,
    )
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _pattern_to_regex(path, ".*"),
    )
    candidates = rules.dropna(subset=["pattern", "action"])
    candidates = candidates.select(
        *rule_cols, regex.alias("regex"), F.explode(tokens).alias("token")
    )

    token_counts = (
        null_safe_semi_join(url_tokens, candidates.select("token").distinct())
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rarest_token = F.min_by("token", sort_key).alias("token")
    return materialize(
        candidates.join(token_counts, "token", "left")
        .groupBy(*rule_cols, "regex")
        .agg(rarest_token)
    )


def _pattern_to_regex(pattern_part: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern_part, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN)),
        F.lit("*"),
        F.lit(wildcard_regex),
    )
