"""Document fingerprints using consistent weighted sampling (Ioffe, ICDM 2010).

A text is treated as a bag of words weighted by term frequency. For each sample, a word's hash seeds
r and c from Gamma(2, 1) and b from Uniform(0, 1). For weight w, its weighted hash (`bid`) is

    t = floor(ln(w) / r + b),    bid = c * exp(-r * (t - b + 1)),

and the word with the minimum is selected. The probability that two texts select the same (word, t)
is their generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum
weights. `bid` depends only on the word and t, so a hash of its minimum identifies the sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.llm.corpus import row_struct, text_or_empty

NUM_SAMPLES = 64

# Hexadecimal digits per sample.
_HEX_DIGITS_PER_SAMPLE = 8

# Samples per aggregation group (lane). This is a trade-off: each candidate hash updates its whole
# lane, and each lane adds a row to the shuffle.
_LANE = 8

# Pruning cutoff, as a multiple of the expected minimum hash. The minimum is exponential with rate
# equal to the text's total weight, so exceeding the cutoff is rarer than a 32-bit sample collision.
# Terms guaranteed to exceed it are pruned to avoid computing logarithms.
_HOPELESS_BID = 24


def compute_fingerprints(
    docs: DataFrame, num_samples: int = NUM_SAMPLES, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace each row's `text` with a `fingerprint` of `num_samples` hexadecimal samples.

    Texts with identical word counts share a fingerprint, as do all texts without words, including
    nulls. Duplicate rows are preserved. Other columns are passed through, except that an existing
    `fingerprint` column is replaced.

    Words are reduced to samples map-side, so only the samples are shuffled. No shuffle is needed
    if `docs` is already partitioned by `partition_cols`.
    """
    keys = {
        f"within{n}": F.col(name).alias(f"within{n}")
        for n, name in enumerate(partition_cols)
    }
    group_keys = [*keys, "text_hash", "row_hash"]
    min_exprs = [f"min(IF(sample % {_LANE} = {n}, bid, NULL))" for n in range(_LANE)]
    hex_exprs = (
        f"lpad(hex(hash({expr}) & {16**_HEX_DIGITS_PER_SAMPLE - 1}), {_HEX_DIGITS_PER_SAMPLE}, '0')"
        for expr in min_exprs
    )
    lanes = (
        _compute_candidate_hashes(
            _extract_weighted_terms(docs, *keys.values()), num_samples
        )
        .groupBy(*group_keys, "row", *aliased_exprs(lane=f"sample div {_LANE}"))
        .agg(*aliased_exprs(rows="count(*)", digits=f"concat({', '.join(hex_exprs)})"))
    )
    aggregated = lanes.groupBy(*group_keys).agg(
        *aliased_exprs(
            row="any_value(row, true)",
            copies="sum(rows) FILTER (WHERE row IS NOT NULL)",
            lanes="sort_array(collect_list(struct(lane, digits)) FILTER (WHERE row IS NULL))",
        )
    )
    fingerprint = F.rpad(
        F.array_join("lanes.digits", ""), num_samples * _HEX_DIGITS_PER_SAMPLE, "0"
    )
    exploded = aggregated.selectExpr("*", "explode_outer(sequence(1, copies))")
    return exploded.select("row.*", fingerprint.alias("fingerprint"))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching fingerprint samples."""
    sample_pattern = F.lit(f".{{{_HEX_DIGITS_PER_SAMPLE}}}")
    left_samples, right_samples = (
        F.regexp_extract_all(col, sample_pattern, 0) for col in (left, right)
    )
    matches = F.zip_with(left_samples, right_samples, lambda a, b: (a == b).cast("int"))
    return F.aggregate(matches, F.lit(0), lambda acc, x: acc + x) / F.size(left_samples)


def _extract_weighted_terms(docs: DataFrame, *keys: Column) -> DataFrame:
    """Explode each document into a zero-weight sentinel holding `row`, then `term`/`weight` rows."""
    words = F.array_remove(F.split(text_or_empty(), r"\s"), "")
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    hashed = docs.select(
        *keys, row_struct(docs, "text", "fingerprint"), hashes.alias("hashes")
    )
    is_run_boundary = "i -> i = 0 OR NOT get(hashes, i) <=> hashes[i - 1]"
    hashed = hashed.selectExpr(
        "*",
        "xxhash64(hashes) AS text_hash",
        "xxhash64(row, string(row)) AS row_hash",
        f"filter(sequence(0, size(hashes)), {is_run_boundary}) AS borders",
    )
    # A plain explode would make Spark infer a filter that splits the text again for every word.
    runs = hashed.selectExpr("*", "posexplode_outer(borders) AS (run, stop)")
    term_exprs = {
        "row": "IF(run = 0, row, NULL)",
        "total_weight": "size(hashes)",
        "term": "coalesce(get(hashes, stop - 1), 0)",
        "weight": "coalesce(stop - get(borders, run - 1), 0)",
    }
    return runs.withColumns({name: F.expr(sql) for name, sql in term_exprs.items()})


def _compute_candidate_hashes(terms: DataFrame, num_samples: int) -> DataFrame:
    """Compute the weighted hash (`bid`) for each term and `sample` that survives pruning.

    Each sentinel row is passed through once, with a null `bid`.
    """
    hash_exprs = ", ".join(
        f"xxhash64(term ^ {sample})" for sample in range(num_samples)
    )
    u1, u2, u3, u4, b = (
        f"(((draw >>> {shift}) & {2**bits - 1}) + 0.5D) * {2**-bits}D"
        for shift, bits in ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
    )
    variates = (
        terms.selectExpr(
            "*", f"{_HOPELESS_BID}D * weight / greatest(total_weight, 1) AS hopeless"
        )
        .selectExpr("*", f"posexplode(array({hash_exprs})) AS (sample, draw)")
        .selectExpr("*", f"({u1}) * ({u2}) AS x", f"({u3}) * ({u4}) AS y", f"{b} AS b")
    )
    # Prune on a lower bound. With r = -ln(x) and c = -ln(y), c >= 2(1 - y) / (1 + y) and
    # `bid` >= c x / w; for w = 1, `bid` >= c x / (1 - b + b x).
    is_candidate = (
        "2 * (1 - y) * x < hopeless * (1 + y) * IF(weight = 1, 1 - b * (1 - x), 1)"
    )
    candidates = variates.where(
        f"IF(weight = 0, sample = 0, {is_candidate})"
    ).selectExpr("*", "-ln(x) AS r")
    t = "IF(weight = 1, 0, floor(ln(weight) / r + b))"
    return candidates.selectExpr(
        "*", f"IF(weight > 0, -ln(y) * exp(r * (b - {t} - 1)), NULL) AS bid"
    )
