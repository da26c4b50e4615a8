"""Near-duplicate detection using locality-sensitive hashing (LSH) of HyperMinHash sketches.

Each distinct text is a graph node, and nodes with a matching band share a bucket. A bucket's
candidate pairs are never fully materialised. Edges are found in two passes:

1. Each node is compared with a few of its bucket leaders. This takes linear time and connects
   near-duplicate clusters of any size.
2. Buckets that still span multiple components are searched exhaustively, in tiles of bounded size.
   Members of a bucket's largest component are not compared with each other again.

The resulting connected components are the same as if every pair in every bucket were verified.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swathmart.llm import hyperminhash, shared_keys
from swathmart.llm.corpus import (
    select_id_and_text,
    select_documents_by_key,
    text_digest,
)
from swathmart.llm.exchange import PACK_SCHEMA, Exchange
from swathmart.llm.near_links import (
    EDGE_SCHEMA,
    SimilarityConfig,
    verify_pairs,
    verify_tile,
)
from swathmart.llm.shared_keys import KEY, LEAD, OWNER
from swathmart.llm.workers import Batches, map_batches, map_groups, iter_text_blocks
from swathmart.operators.components import connected_components
from swathmart.operators.joins import lookup_join, salted_join
from swathmart.sources.scratch import Scratch

# Maximum leaders compared with each node in the first pass. The second pass finds missed edges.
LEADERS_TRIED = 3

# Target size of each side of a tile, and the estimated per-node overhead excluding text.
SLICE_BYTES = 4 << 20
_NODE_BYTES = 2048

_SKETCH_SCHEMA = "doc_id long, digest binary, n_shingles long, registers binary"


def near_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every input row.

    `component_id` is the smallest doc_id in the text's connected component, and `kept` is true if
    the row has that id. Every edge is verified against the full shingle sets.

    A text that is null or has no words has no edges and is kept. Duplicate rows get the same
    result, and different texts with the same doc_id are evaluated independently. A row with a null
    doc_id is kept only if every doc_id in its component is null. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `near_groups`, with all columns. Repeated rows are deduplicated."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    join_keys = (
        F.struct(doc_id, digest.alias("digest"))
        for digest in (text_digest(), F.col("digest"))
    )
    return select_documents_by_key(
        docs, _assign_duplicate_groups(docs, similarity).where("kept"), *join_keys
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the `near_groups` result with an additional text `digest` column."""
    texts = select_id_and_text(docs).withColumn("digest", text_digest())
    with Scratch(docs.sparkSession) as scratch:
        sketch = partial(_sketch_batches, shingle_words=similarity.shingle_words)
        sketches = scratch.table(map_batches(texts, sketch, _SKETCH_SCHEMA), "sketches")
        scratch.expect(num_docs := sketches.count())
        nodes = scratch.table(_build_text_nodes(sketches), "nodes")
        members = scratch.table(
            _find_candidate_buckets(nodes, num_docs, similarity.band_width), "buckets"
        )
        candidates = scratch.table(
            _join_candidate_texts(nodes, members, texts, scratch), "suspects"
        )

        initial_components = connected_components(
            _find_leader_edges(members, candidates, similarity)
        )
        groups = scratch.table(
            _add_component_sizes(candidates, initial_components), "groups"
        )
        unresolved = scratch.table(
            _find_cross_component_candidates(members, groups), "contests"
        )
        verify = partial(verify_tile, similarity=similarity)
        tiles = _build_comparison_tiles(unresolved, candidates)
        merges = connected_components(
            map_groups(tiles, ["host", "low", "high"], verify, EDGE_SCHEMA)
        )

        component_ids = _resolve_component_ids(nodes, groups, merges)
        rows = sketches.drop("registers")
        rows = salted_join(
            rows, component_ids, ["digest"], "left", spread_by=["doc_id"]
        )
        component_id = F.coalesce("component_id", "doc_id")
        is_kept = F.col("doc_id").eqNullSafe(component_id)
        columns = [
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        ]
        return scratch.result(rows.select(*columns, "digest"), "near-groups")


def _sketch_batches(batches: Batches, shingle_words: int) -> Batches:
    for block in iter_text_blocks(batches):
        shingle_counts, registers = hyperminhash.compute_sketches(
            block["text"], shingle_words
        )
        columns = [
            block["doc_id"],
            block["digest"],
            shingle_counts,
            hyperminhash.to_binary(registers),
        ]
        yield pa.record_batch(columns, ["doc_id", "digest", "n_shingles", "registers"])


def _build_text_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct text that has words, keeping its smallest doc_id."""
    digest_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    ranked = sketches.where("n_shingles > 0").withColumn(
        "place", F.row_number().over(digest_window)
    )
    deduplicated = ranked.where("place = 1").drop("place")
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _find_candidate_buckets(
    nodes: DataFrame, max_nodes: int, band_width: int
) -> DataFrame:
    """Return (`bucket`, `node`, `leader`) for multi-node buckets; a leader is a lowest-id member."""
    num_bands = hyperminhash.NUM_BUCKETS // band_width
    exchange = Exchange.sized_for(nodes.sparkSession, max_nodes * num_bands)

    def partition_band_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys = hyperminhash.compute_band_keys(
                hyperminhash.from_binary(batch["registers"]), band_width
            )
            node_ids = np.repeat(batch["node"].to_numpy(), num_bands)
            occurrences = shared_keys.build_occurrences(
                node_ids, np.zeros_like(node_ids), keys.ravel()
            )
            yield shared_keys.partition_by_key(occurrences, exchange)

    def extract_members(occurrences: np.ndarray) -> pa.RecordBatch:
        occurrences = shared_keys.filter_shared_keys(occurrences).T
        columns = [
            occurrences[KEY],
            occurrences[OWNER],
            occurrences[OWNER] - occurrences[LEAD],
        ]
        return pa.record_batch(columns, ["bucket", "node", "leader"])

    packs = map_batches(
        nodes.select("node", "registers"), partition_band_keys, PACK_SCHEMA
    )
    return exchange.receive(
        packs, extract_members, "bucket long, node long, leader long"
    )


def _join_candidate_texts(
    nodes: DataFrame, members: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join the nodes that share a bucket to their texts. Later stages need no other texts."""
    candidates = scratch.table(
        nodes.join(members.select("node").distinct(), "node"), "wanted"
    )
    digests = candidates.select("digest")
    candidate_texts = lookup_join(
        texts, digests, ["digest"], "left_semi", spread_by=["doc_id"]
    )
    return candidates.join(
        candidate_texts.drop("doc_id").dropDuplicates(["digest"]), "digest"
    )


def _find_leader_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each node to the leaders it shares the most buckets with."""
    rank_window = Window.partitionBy("node").orderBy(F.desc("count"), "leader")
    pair_counts = members.where("node != leader").groupBy("node", "leader").count()
    pair_counts = pair_counts.withColumn("place", F.row_number().over(rank_window))
    pairs = pair_counts.where(F.col("place") <= LEADERS_TRIED).select("node", "leader")
    node_data = candidates.select(
        "node", F.struct("node", "n_shingles", "registers", "text")
    )
    with_node_data = pairs.join(node_data.toDF("node", "a"), "node")
    leader_data = node_data.toDF("leader", "b")
    pair_data = salted_join(
        with_node_data, leader_data, ["leader"], spread_by=["node"], sample_from=members
    )
    return map_batches(
        pair_data.select("a", "b"),
        partial(verify_pairs, similarity=similarity),
        EDGE_SCHEMA,
    )


def _add_component_sizes(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return each candidate node's `doc_id`, `bytes`, current `component` and component `size`."""
    node_bytes = (F.octet_length("text") + _NODE_BYTES).alias("bytes")
    groups = candidates.select("node", "doc_id", node_bytes).join(
        components, "node", "left"
    )
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    with_sizes = salted_join(
        groups,
        component_sizes,
        ["component"],
        "left",
        spread_by=["node"],
        sample_from=components,
    )
    return with_sizes.fillna({"size": 1})


def _find_cross_component_candidates(
    members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, with each bucket's largest component as `host`.

    Buckets with the same `host` are searched together to avoid shuffling a text once per band.
    """
    member_components = members.select("bucket", "node").join(groups, "node")
    bucket_stats = member_components.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("host"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    unresolved = salted_join(
        member_components,
        bucket_stats.where("is_open"),
        ["bucket"],
        spread_by=["node"],
        sample_from=members,
    )
    return unresolved.select("host", "node", "component", "bytes").distinct()


def _build_comparison_tiles(unresolved: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign texts to tiles (`host`, `low`, `high`) that compare slice `low` with slice `high`.

    Nodes outside the `host` component (external) are hashed into the first slices, and nodes inside
    it (internal) into the rest. Each external slice is paired with every slice; internal slices
    are not paired with each other.
    """
    is_external = F.col("component") != F.col("host")
    slice_counts = unresolved.groupBy("host").agg(
        F.ceil(F.sum(F.when(is_external, F.col("bytes"))) / SLICE_BYTES).alias(
            "guest_slices"
        ),
        F.ceil(F.sum(F.when(~is_external, F.col("bytes"))) / SLICE_BYTES).alias(
            "own_slices"
        ),
    )
    num_external = F.col("guest_slices")
    num_internal = F.col("own_slices")
    node_hash = F.xxhash64("node")
    slice_id = F.when(is_external, F.pmod(node_hash, num_external)).otherwise(
        num_external + F.pmod(node_hash, num_internal)
    )
    num_paired_slices = F.when(is_external, num_external + num_internal).otherwise(
        num_external
    )
    texts = candidates.select("node", "n_shingles", "registers", "text")
    return (
        salted_join(unresolved, slice_counts, ["host"], spread_by=["node"])
        .join(texts, "node")
        .withColumn("slice", slice_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_slices - 1)))
        .select(
            "host",
            F.least("slice", "other").alias("low"),
            F.greatest("slice", "other").alias("high"),
            F.expr("slice <= other AS asks"),
            F.expr("slice >= other AS answers"),
            *("component", "n_shingles", "registers", "text"),
        )
    )


def _resolve_component_ids(
    nodes: DataFrame, groups: DataFrame, merges: DataFrame
) -> DataFrame:
    """Apply `merges` to the components in `groups` and return the `component_id` per `digest`."""
    merges = merges.toDF("component", "merged")
    merged = salted_join(
        groups, merges, ["component"], "left", spread_by=["node"]
    ).select("node", "doc_id", F.coalesce("merged", "component").alias("component"))
    min_doc_ids = merged.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    assignments = salted_join(
        merged.drop("doc_id"), min_doc_ids, ["component"], spread_by=["node"]
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return nodes.join(assignments, "node", "left").select("digest", component_id)
