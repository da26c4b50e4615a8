"""Joins that handle skewed keys.

`lookup_join` and `salted_join` join `many`, which may have any number of rows per key, to `lookup`,
which has only a few. `how` is `inner`, `left`, `left_semi`, `left_anti` or `right`, with `many` on
the left. Each runs a small job to choose a join strategy, which never affects the result.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.text import quoted

# Maximum size of a broadcast table, in bytes of uncompressed rows.
MAX_BROADCAST_BYTES = 64 << 20

# A key is hot if its sampled row count reaches the threshold, i.e. at about 20,000 input rows.
SAMPLE_FRACTION = 0.001
HOT_KEY_SAMPLE_THRESHOLD = 20

# Keys outside the top `_MAX_HOT_KEYS` hold too small a share of the rows to need salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 1 << 16

# Bloom filter size in 64-bit words. At one row per word, it fits in `MAX_BROADCAST_BYTES`.
_BLOOM_WORDS = 1 << 21

_BYTES_PER_FIELD = 16
_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct")
_LEFT_PRESERVING_JOIN_TYPES = ("left", "left_anti")


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure `rows` and return whether it can be broadcast."""
    return rows.agg(_is_within_broadcast_limit(rows)).first()[0]


def lookup_join(
    many: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough; otherwise fall back to `salted_join`.

    `lookup` is read twice, so it should be a scan and not the result of a shuffle. The range of its
    first join key is pushed down to `many`, so Parquet can skip files that can't match. Omit
    `spread_by` if `many` is aggregated so that no key can be hot.
    """
    keys = list(keys)
    # Collect the bounds as strings cast to binary. Otherwise Python would apply the local time
    # zone to timestamps and replace invalid UTF-8 in strings.
    bound_exprs = (
        agg_fn(keys[0]).cast("string").cast("binary") for agg_fn in (F.min, F.max)
    )
    can_broadcast, *key_bounds = lookup.agg(
        _is_within_broadcast_limit(lookup), *bound_exprs
    ).first()
    if how not in _LEFT_PRESERVING_JOIN_TYPES:
        key_type = lookup.schema[keys[0]].dataType
        min_key, max_key = (
            F.lit(bound).cast("string").cast(key_type) for bound in key_bounds
        )
        many = many.where(F.col(keys[0]).between(min_key, max_key))
    if not can_broadcast:
        if not spread_by:
            return many.join(lookup, keys, how)
        return salted_join(
            many, lookup, keys, how, spread_by=spread_by, sample_from=sample_from
        )
    if how != "right":
        return many.join(F.broadcast(lookup), keys, how)
    # The preserved side of an outer join can't be broadcast, so add its unmatched rows separately.
    matched = many.join(F.broadcast(lookup), keys)
    unmatched = lookup.join(many.select(*keys).distinct(), keys, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    many: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of `many` to spread it across tasks.

    The salt is a hash of the `spread_by` columns, so it is deterministic across task retries.
    Matching rows in `lookup` are replicated once per salt. Hot keys are detected by sampling
    `many`, or `sample_from` if given, which should have the same keys and be cheaper to read.
    """
    salts = salt_counts(many if sample_from is None else sample_from, keys)
    return join_with_salts(many, lookup, keys, how, spread_by, salts)


def join_with_salts(
    many: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    salts: Column | None,
) -> DataFrame:
    """Run a salted join with precomputed `salt_counts`, so several joins can reuse them."""
    if salts is None:
        return many.join(lookup, list(keys), how)
    if many.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"{', '.join(keys)} must have the same type on both sides of the join"
        )

    salted = many.withColumns(
        {"salt": F.pmod(F.hash(*spread_by), salts), "found": F.lit(True)}
    )
    replicated = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    joined = salted.join(replicated, [*keys, "salt"], how)
    if how == "right":
        # A hot key has matches even if one of its salts has none, so drop its unmatched replicas.
        joined = joined.where(F.col("found") | (salts == 1))
    return joined.drop("salt", "found")


def apply_bloom_filter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Use a Bloom filter to drop most rows whose `key` is not in `filter_keys`, before a shuffle.

    The filter has a fixed size. Beyond about 50 million keys most rows pass as false positives, but
    there are never false negatives.
    """
    word_index = F.expr(f"pmod(xxhash64({key}), {_BLOOM_WORDS})").alias("bloom_word")
    mask_sql = " | ".join(
        f"shiftleft(1L, int((xxhash64({key}) >> {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = filter_keys.groupBy(word_index).agg(
        F.expr(f"bit_or({mask_sql}) AS bloom_bits")
    )
    joined = rows.select("*", word_index).join(F.broadcast(bloom_filter), "bloom_word")
    return joined.where(f"(({mask_sql}) & ~bloom_bits) = 0").drop(
        "bloom_word", "bloom_bits"
    )


def can_have_hot_keys(rows: int) -> bool:
    """Return whether the row count is large enough for any key to be hot."""
    return rows * SAMPLE_FRACTION >= HOT_KEY_SAMPLE_THRESHOLD


def salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt count (about one per sampled row), or None if no key is hot."""
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0).dropna()
    counts = (
        sample.groupBy(F.expr(key_hash))
        .count()
        .where(f"count >= {HOT_KEY_SAMPLE_THRESHOLD}")
    )
    counts = counts.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, sample_count in counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS):
        hashes_by_salt_count[min(1 << sample_count.bit_length(), _MAX_SALTS)].append(
            f"{hash_value}L"
        )
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _is_within_broadcast_limit(rows: DataFrame) -> Column:
    """Build an aggregate testing that broadcasts are on and `rows` fits `MAX_BROADCAST_BYTES`."""
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    lengths = [
        f"zeroifnull(octet_length(string({quoted(name)})))"
        for name, column_type in rows.dtypes
        if column_type.startswith(_VARIABLE_LENGTH_TYPES)
    ]
    row_bytes = " + ".join([str(_BYTES_PER_FIELD * len(rows.columns)), *lengths])
    return F.expr(
        f"{broadcast_enabled} AND zeroifnull(sum({row_bytes})) <= {MAX_BROADCAST_BYTES}"
    )
