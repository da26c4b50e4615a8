"""Column helpers and key-based document filtering shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathmart.functions.text import quoted


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def text_digest(column: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text_or_empty(column), 256))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_struct(df: DataFrame, *excluded_columns: str) -> Column:
    """Nest all columns except `excluded_columns` in a `row` struct to avoid name collisions."""
    return F.struct(*map(quoted, df.drop(*excluded_columns).columns)).alias("row")


def select_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, doc_key: Column, lookup_key: Column
) -> DataFrame:
    """Return one full row of `docs` for each key in `keys_df`.

    Duplicate keys resolve to the row with the lowest hash, so the result is independent of row order.
    """
    window = Window.partitionBy("key").orderBy("draw")
    row_hash = F.xxhash64(F.col("row").cast("string"))
    keyed_df = docs.select(doc_key.alias("key"), row_struct(docs)).withColumn(
        "draw", row_hash
    )
    deduped_df = keyed_df.withColumn("place", F.row_number().over(window)).where(
        "place = 1"
    )
    return deduped_df.join(
        keys_df.select(lookup_key.alias("key")), "key", "left_semi"
    ).select("row.*")
