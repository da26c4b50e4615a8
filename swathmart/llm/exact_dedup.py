"""Skew-resistant exact deduplication.

Duplicates are aggregated in three stages: within each batch of a task, by digest and salt, and
across salts. The digest is only used for partitioning. Every stage compares the full text, so
distinct texts are never merged, even on a hash collision.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathmart.llm.corpus import (
    select_id_and_text,
    select_documents_by_key,
    text_or_empty,
)
from swathmart.llm.workers import Batches, map_batches
from swathmart.sources.scratch import Scratch

NUM_SALTS = 256


def find_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Rows are grouped by identical text, with null treated as empty. `keep_id` is the group's largest
    doc_id, and `kept` is true if the row has that id. Duplicate rows each count towards the group
    size and get the same result. A null doc_id sorts lowest, so such a row is kept only if every
    doc_id in its group is null. Other columns are ignored.
    """
    preaggregate = partial(_preaggregate_batches, salts=salts)
    preaggregated = map_batches(
        select_id_and_text(docs),
        preaggregate,
        "text string, members array<long>, salt int",
    )
    salted_keys = ["digest", "salt"]
    variant = F.dense_rank().over(Window.partitionBy(*salted_keys).orderBy("text"))
    salted = preaggregated.withColumn("digest", _digest()).withColumn(
        "variant", variant
    )

    salt_stats = salted.groupBy(*salted_keys, "variant", "text").agg(
        F.max(F.array_max("members")).alias("winner"),
        F.sum(F.size("members")).alias("size"),
    )
    text_window = Window.partitionBy("digest", "text")
    group_stats = salt_stats.select(
        *salted_keys,
        "variant",
        F.max("winner").over(text_window).alias("keep_id"),
        F.sum("size").over(text_window).alias("group_size"),
    )
    # An outer join pushes no filter below the text shuffle, so both sides reuse that exchange.
    joined = salted.join(group_stats, [*salted_keys, "variant"], "left")
    return joined.withColumn("doc_id", F.explode_outer("members")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return one row per distinct text, with all columns, as chosen by `find_exact_duplicates`."""
    with Scratch(docs.sparkSession) as scratch:
        retained = (
            find_exact_duplicates(docs, salts)
            .where("kept")
            .select("doc_id", "text_sha256")
        )
        retained = scratch.result(retained, "kept-texts")
    join_keys = (
        F.concat_ws(":", digest, "doc_id") for digest in (_digest(), "text_sha256")
    )
    return select_documents_by_key(docs, retained, *join_keys)


def _digest() -> Column:
    return F.coalesce(F.sha2(text_or_empty(), 256), F.lit(""))


def _preaggregate_batches(batches: Batches, salts: int) -> Batches:
    """Group each batch's doc_ids by text and add a salt derived from the partition id."""
    salt = TaskContext.get().partitionId() % salts
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by("text", use_threads=False)
            .aggregate([("doc_id", "list")])
        )
        columns = {
            "text": groups["text"],
            "members": groups["doc_id_list"],
            "salt": np.full(len(groups), salt, np.int32),
        }
        yield from pa.table(columns).to_batches()
