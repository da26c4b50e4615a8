import random
import re
from collections import Counter

from pyspark.sql import functions as F

from swathmart.llm.jobs import URL_RULES
from swathmart.llm.prefix_join import join_matching_prefixes
from swathmart.llm.url_filter import apply_url_rules, create_rule_table
from swathmart.sources.tables import create_small_dataframe
from tests.llm.corpora import assert_columns_preserved, make_corpus, count_rows_by_value
from tests.support.compare import get_physical_plan

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "https://example.com": ("example.com", "", None, "allow"),
    "https://Example.COM/en/1?x=/#y": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "x://É.net/fr/é#z": ("É.net", "/fr/é", "net/fr/", "block"),
    "https://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "https://a.org?to=http://b.net/es/": ("a.org", "", None, "allow"),
    "https://net/es/"
    + "x" * 50_000: ("net", "/es/" + "x" * 50_000, "net/es/", "block"),
}


def pages(spark, urls):
    return make_corpus(spark, [(None, url) for url in urls]).withColumnRenamed(
        "text", "url"
    )


def test_edge_case_urls_match_expected_rules(spark):
    pages_df = pages(spark, [*CASES, *CASES]).withColumn("verdict", F.lit("stale"))
    result_df = apply_url_rules(pages_df, create_rule_table(spark, URL_RULES))
    expected = {(url, *outcome): 2 for url, outcome in CASES.items()}
    assert (
        count_rows_by_value(result_df, "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert_columns_preserved(result_df)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_many_nested_rules_match_brute_force(salting_spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def find_longest_match(url):
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best = max(
            matches, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None
        )
        return (url, best[0] + best[1], best[2]) if best else (url, None, "block")

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(600)] + [
        "http://a.b/x"
    ] * 300
    invalid_rules = [(None, "/", "allow"), ("a", "/", None)]
    rules_df = create_small_dataframe(
        salting_spark, rules + invalid_rules, "host string, path string, verdict string"
    )
    salting_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = apply_url_rules(pages(salting_spark, urls), rules_df, default="block")
    assert count_rows_by_value(result_df, "url", "rule", "verdict") == Counter(
        map(find_longest_match, urls)
    )


def test_prefix_join_returns_all_matching_prefixes_per_key(spark):
    prefixes_df = create_small_dataframe(
        spark, [[p] for p in ("", "a", "ab", "abc", "b", "a")], "prefix string"
    )
    keys_df = create_small_dataframe(
        spark, [[key] for key in ("", "ab", "abd", "abcd", "c")], "key string"
    )
    assert dict(join_matching_prefixes(keys_df, prefixes_df).collect()) == {
        "": [""],
        "ab": ["", "a", "ab"],
        "abd": ["", "a", "ab"],
        "abcd": ["", "a", "ab", "abc"],
        "c": [""],
    }


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        pages(spark, []), create_rule_table(spark, URL_RULES)
    ).isEmpty()
    result_df = apply_url_rules(
        pages(spark, ["http://a.net/es/"]), create_rule_table(spark, [])
    )
    assert count_rows_by_value(result_df, "rule", "verdict") == {(None, "allow"): 1}
