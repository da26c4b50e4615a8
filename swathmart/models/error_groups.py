"""Cluster differently worded error messages that share a cause.

Messages are normalized to patterns, which are tokenized into words weighted by inverse document
frequency (IDF). The most frequent pattern containing a word is that word's leader. Each pattern is
linked to the leader with the highest weighted overlap, if it meets the threshold, and the connected
components form the groups. A message with an appended log tail or stack trace therefore still
matches its short form, while boilerplate shared by many causes has little weight. Patterns are
compared only with the leaders of their own words, which avoids an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.text import normalize_error_message
from swathmart.operators.components import connected_components
from swathmart.operators.joins import salted_join
from swathmart.operators.products import extract_error_messages
from swathmart.sources.scratch import materialize

# The minimum fraction of a leader's total word weight that a pattern must share to link to it.
MIN_OVERLAP = 0.6


def count_message_patterns(scenes: DataFrame, runs: DataFrame) -> DataFrame:
    """Count `scene_messages`, `log_messages` and total `messages` for each distinct `pattern`."""
    scene_errors = extract_error_messages(scenes).select(
        "message", F.lit(True).alias("in_scene")
    )
    log_errors = runs.where(~F.col("status").eqNullSafe(0)).select(
        "message", F.lit(False)
    )
    return (
        scene_errors.union(log_errors)
        .where(F.col("message").rlike(r"\S"))
        .groupBy(normalize_error_message("message").alias("pattern"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if("in_scene").alias("scene_messages"),
            F.count_if(~F.col("in_scene")).alias("log_messages"),
        )
    )


def group_patterns(patterns: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Cluster the output of `count_message_patterns`, adding a shared `group` ID for each cause."""
    words = F.array_distinct(
        F.regexp_extract_all("pattern", F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    tokenized = patterns.withColumns({"node": F.md5("pattern"), "words": words})
    tokenized = materialize(tokenized, "error-patterns")
    components = connected_components(_find_leader_edges(tokenized, min_overlap))
    grouped = tokenized.join(components, "node", "left")
    return grouped.select(
        *patterns.columns, F.coalesce("component", "node").alias("group")
    )


def count_groups(grouped_patterns: DataFrame) -> DataFrame:
    """Count patterns and messages per group, using its most frequent pattern as the `cause`."""
    top_pattern = F.min(F.struct(-F.col("messages"), "pattern"))["pattern"]
    totals = (
        F.sum(name).alias(name)
        for name in ("messages", "scene_messages", "log_messages")
    )
    aggregations = (top_pattern.alias("cause"), F.count("*").alias("patterns"), *totals)
    return grouped_patterns.groupBy("group").agg(*aggregations).drop("group")


def _find_leader_edges(patterns: DataFrame, min_overlap: float) -> DataFrame:
    """Return at most one (`node`, `leader`) edge per pattern, to its best-matching leader."""
    pattern_words = patterns.select(
        "node", "messages", "words", F.explode("words").alias("word")
    )
    sort_key = F.struct(-F.col("messages"), F.size("words"), "node")
    pattern_count = patterns.agg(F.count("*")).scalar()
    vocabulary = (
        pattern_words.groupBy("word")
        .agg(F.min(sort_key)["node"].alias("leader"), F.count("*").alias("patterns"))
        .select(
            "word", "leader", F.log1p(pattern_count / F.col("patterns")).alias("weight")
        )
    )
    weighted_words = salted_join(
        pattern_words.select("node", "word"), vocabulary, ["word"], spread_by=["node"]
    )
    pattern_weights = weighted_words.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "weight"))).alias("weights"),
        F.collect_set("leader").alias("leaders"),
    )
    pattern_weights = materialize(pattern_weights, "error-wordings")
    leaders = pattern_weights.select(F.col("node").alias("leader"), "weights")
    candidates = pattern_weights.select(
        "node",
        F.map_keys("weights").alias("words"),
        F.explode("leaders").alias("leader"),
    ).where(F.col("leader") != F.col("node"))

    def sum_weights(words: Column) -> Column:
        return F.aggregate(
            words, F.lit(0.0), lambda total, word: total + F.col("weights")[word]
        )

    leader_words = F.map_keys("weights")
    overlap = sum_weights(F.array_intersect(leader_words, "words")) / sum_weights(
        leader_words
    )
    return (
        salted_join(candidates, leaders, ["leader"], spread_by=["node"])
        .select("node", "leader", F.round(overlap, 9).alias("overlap"))
        .groupBy("node")
        .agg(F.max(F.struct("overlap", "leader")).alias("best"))
        .where(F.col("best.overlap") >= min_overlap)
        .select("node", "best.leader")
    )
