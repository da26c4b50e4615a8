"""URL filtering with allowlists and blocklists of any size.

Hosts are keyed by their reversed labels, as in `com.example.www.`, so a domain is a prefix of all
its subdomains. One range join finds the rule hosts that match each URL's host, and a second finds
the rule paths that are prefixes of its path under each matching host (see `prefix_join`).
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swathmart.llm.allotment import array_literal
from swathmart.llm.corpus import row_struct
from swathmart.llm.prefix_join import join_matching_prefixes
from swathmart.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """A few rules, given as ("block", "example.com/en/"), as a table for `judge_urls`."""
    rules_df = spark.range(1, numPartitions=1).select(
        F.explode(array_literal(list(rules), "array<string>")).alias("rule")
    )
    return rules_df.selectExpr(
        "substring_index(rule[1], '/', 1) AS host",
        "substr(rule[1], length(host) + 1) AS path",
        "rule[0] AS verdict",
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each page's `url` against `rules` and add `host`, `path`, `rule` and `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains if
    the URL's path starts with the rule's path. The longest matching rule takes precedence, with
    ties broken by the longer host and then in favor of `block`. If no rule matches, `rule` is null
    and the verdict is `default`.

    Host matching ignores ASCII case, while path matching is case-sensitive. A URL that is null or
    has no `://` gets an empty host and path. A rule without a host or verdict is ignored, and one
    without a path matches all paths. Duplicate rows and all input columns are preserved, except
    that the four new columns replace existing columns with the same names.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, n), F.lit(""))
        for n in (1, 2)
    )
    input_row = row_struct(pages, "host", "path", "rule", "verdict")
    parsed = pages.select(
        _lowercase_host(host).alias("host"), path.alias("path"), input_row
    )
    best_rules = _find_best_matching_rules(
        parsed.select("host", "path").distinct(), _add_rule_keys(rules)
    )
    parsed = parsed.withColumn("draw", F.xxhash64(F.col("row").cast("string")))
    joined = salted_join(
        parsed, best_rules, ["host", "path"], "left", spread_by=["draw"]
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return joined.select("row.*", "host", "path", "rule", verdict)


def _lowercase_host(host: Column | str) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host(host: Column | str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _build_path_key(host_key: Column | str, path: Column | str) -> Column:
    """Build a per-host path key. Hosts contain no slash, so prefixes never match across hosts."""
    return F.concat(host_key, F.lit("/"), path)


def _add_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per rule with its two join keys and its priority, `claim` (highest wins)."""
    rules = rules.where("host != '' AND verdict IS NOT NULL").select(
        _lowercase_host("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rule_name = F.concat("host", "path").alias("rule")
    priority = F.struct(
        F.length(rule_name), F.length("host"), F.col("verdict"), rule_name
    )
    host_key = _reverse_host("host").alias("host_key")
    grouped = rules.groupBy(
        host_key, _build_path_key(host_key, "path").alias("rule_key")
    )
    return grouped.agg(F.max(priority).alias("claim"))


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each distinct `host` and `path` with a match."""
    by_host = urls.withColumn("key", _reverse_host("host"))
    host_matches = join_matching_prefixes(by_host, rules.select("host_key"))
    by_path = host_matches.select(
        "host", "path", F.explode("prefixes").alias("host_key")
    )
    by_path = by_path.withColumn("key", _build_path_key("host_key", "path"))
    path_matches = join_matching_prefixes(by_path, rules.select("rule_key")).where(
        "size(prefixes) > 0"
    )
    longest_matches = path_matches.selectExpr(
        "host", "path", "try_element_at(prefixes, -1) AS rule_key"
    )
    candidates = salted_join(
        longest_matches, rules, ["rule_key"], spread_by=["host", "path"]
    )
    best_rules = candidates.groupBy("host", "path").agg(F.max("claim").alias("claim"))
    return best_rules.select("host", "path", "claim.rule", "claim.verdict")
