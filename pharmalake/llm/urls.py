"""URL filtering that scales to millions of rules.

An inverted index keys each rule by its literal token that occurs in the fewest URLs. A URL's tokens look up the
candidate rules, and only their regular expressions are evaluated. The rules and the index are joined without
hints, so Spark broadcasts small rule sets and shuffles large ones, splitting partitions skewed by hot tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from pharmalake.functions.text import null_to_empty
from pharmalake.llm.expressions import lower_ascii
from pharmalake.session import enable_skew_handling
from pharmalake.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# A token next to a wildcard or at either end of a rule may match only part of a URL token, so it can't be an index key.
WHOLE_TOKEN_PATTERN = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Added to every URL's tokens, and used as the index key for rules that have no whole token.
CATCH_ALL_TOKEN = ""


def _escape_regex(literal: Column) -> Column:
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _compile_rules(
    rules: DataFrame, is_site: bool, rule_text: Column, regex: Column, literal: Column
) -> DataFrame:
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    verdict = verdict.otherwise(
        raise_error(lit(f"a rule's verdict must be {ALLOW} or {BLOCK}"))
    )
    tokens = regexp_extract_all(lower_ascii(literal), lit(WHOLE_TOKEN_PATTERN), 0)
    # Struct field order determines rule precedence.
    rule = struct(
        lit(is_site).alias("is_site"),
        length(rule_text).alias("length"),
        verdict.alias("verdict"),
        rule_text.alias("text"),
    )
    return rules.select(
        rule.alias("rule"), regex.alias("regex"), tokens.alias("tokens")
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from `verdict`, `host` and `path` columns, dropping rows without a host.

    A site rule matches its host and all subdomains if its path is a prefix of the URL's. A null path counts as empty.
    """
    host = lower_ascii("host")
    path = null_to_empty("path")
    regex = concat(
        lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        lit("(?![^/?])"),
        _escape_regex(path),
    )
    literal = concat(lit("."), host, lit("/"), path)
    return _compile_rules(
        rules.filter(col("host") != ""), True, concat(host, path), regex, literal
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from `verdict` and `pattern` columns, dropping rows without a pattern.

    A pattern matches case-insensitively anywhere in the host, path and query. `*` matches any text, and `^` matches
    one character other than an ASCII letter or digit, or the start or end of the string.
    """
    pattern = col("pattern")
    regex = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    regex = replace(
        replace(regex, lit("^"), lit(r"(?:[^a-z0-9]|\A|\z)")), lit("*"), lit(".*?")
    )
    return _compile_rules(
        rules.filter(pattern != ""),
        False,
        pattern,
        concat(lit("(?is)"), regex),
        pattern,
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path, query = (
        regexp_extract(null_to_empty("url"), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    parts = pages.select(
        "page_id",
        lower_ascii(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    return parts.select(
        "page_id", "host", "path", concat("host", "path", "query").alias("address")
    )


def _explode_url_tokens(urls: DataFrame) -> DataFrame:
    tokens = array_distinct(
        regexp_extract_all(lower_ascii("address"), lit("[a-z0-9]+"), 0)
    )
    return urls.select(
        "page_id",
        "address",
        explode(array_append(tokens, CATCH_ALL_TOKEN)).alias("token"),
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each distinct compiled rule by its least frequent `token` across the pages' URLs.

    Token frequencies affect only performance, so the index can be saved and reused for other pages.
    """
    enable_skew_handling(pages.sparkSession)
    rule_tokens = rules.select(
        "rule", "regex", explode_outer("tokens").alias("token")
    ).fillna(CATCH_ALL_TOKEN, "token")
    counts = (
        _explode_url_tokens(_parse_urls(pages))
        .join(rule_tokens, "token", "semi")
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    index = (
        rule_tokens.join(counts, "token", "left")
        .groupBy("rule", "regex")
        .agg(F.min(sort_key).token.alias("token"))
    )
    return materialize(index)


def match_urls(pages: DataFrame, index: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return `host`, `path`, `verdict` and the best matching site `rule` or `pattern` for each `page_id` and `url`.

    The host follows the first '://' and is lowercased (ASCII only); the path runs from there to '?' or '#'. Site
    rules take precedence over patterns, then longer rules over shorter ones, then block over allow. Unmatched URLs
    get the `default` verdict. A URL that is null, empty or missing '://' has an empty host and path, and is blocked.
    Duplicate rows and null ids are evaluated like any others, and extra columns are dropped.
    """
    enable_skew_handling(pages.sparkSession)
    urls = _parse_urls(pages)
    best_matches = (
        _explode_url_tokens(urls)
        .join(index, "token")
        .filter(regexp_like("address", col("regex")))
        .groupBy(
            col("page_id").alias("matched_id"), col("address").alias("matched_address")
        )
        .agg(F.max("rule").alias("winner"))
    )
    join_condition = col("page_id").eqNullSafe(col("matched_id")) & (
        col("address") == col("matched_address")
    )
    best_rule = col("winner")
    return urls.join(best_matches, join_condition, "left").select(
        "page_id",
        "host",
        "path",
        when(best_rule.is_site, best_rule.text).alias("rule"),
        when(col("host") == "", BLOCK)
        .otherwise(coalesce(best_rule.verdict, lit(default)))
        .alias("verdict"),
        when(~best_rule.is_site, best_rule.text).alias("pattern"),
    )
