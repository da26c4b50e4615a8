"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the source table directory, and processes
the full output of the previous stage. All stages except the last preserve the `documents` schema.
Null text is treated as empty, extra columns pass through regardless of name, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathmart.llm import (
    exact_dedup,
    jobs,
    near_dedup,
    packing,
    quality,
    substring_dedup,
)
from swathmart.llm.corpus import row_struct
from swathmart.sources.scratch import Scratch
from swathmart.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`."""
    return quality.filter_by_quality(docs, jobs.train_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest doc_id. Identical rows collapse into one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (80% five-word shingle similarity)."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller doc_id, and update `n_chars`.

    Documents that lose all their words are dropped. Those that lose none are returned unchanged.
    """
    nested_df = docs.select("doc_id", "text", row_struct(docs, "text"))
    deduped_df = substring_dedup.remove_duplicate_substrings(
        nested_df, jobs.REPEAT_WINDOW
    )
    is_unchanged = F.col("n_removed") == 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        ),
    }
    columns = (
        updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    )
    return deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    ).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids, training sequence and position in it."""
    return packing.pack(jobs.build_training_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = []
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Scratch(spark) as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
            scratch.release(*previous_tables)
            previous_tables = [docs]
        return scratch.result(last_stage(spark, docs, sf_dir), last_name)
