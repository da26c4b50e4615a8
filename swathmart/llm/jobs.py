"""Predefined corpus jobs. Each reads a directory of tables and returns a verifiable report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swathmart.llm import bpe, packing, quality, url_filter, warc
from swathmart.llm.corpus import text_or_empty
from swathmart.llm.exact_dedup import find_exact_duplicates
from swathmart.llm.near_dedup import near_groups
from swathmart.llm.near_links import SimilarityConfig
from swathmart.llm.sharding import assign_shards
from swathmart.llm.substring_dedup import remove_duplicate_substrings
from swathmart.llm.tokens import get_tokenizer_path
from swathmart.llm.url_filter import ALLOW, BLOCK
from swathmart.sources.scratch import materialize, create_scratch_folder
from swathmart.sources.tables import read_table

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

REPEAT_WINDOW = 13
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def is_held_out() -> Column:
    """Return a predicate for the one-third holdout split used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout split."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return quality.fit(read_table(spark, data_dir, "documents"), train_labels)


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it is in the holdout split."""
    scored = quality.score(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed and which rule matched."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    ).drop("url")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages to `output_dir` or scratch space, then read back and report each record."""
    archive_dir = output_dir or create_scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    payload_bytes = F.length("payload").cast("long")
    records = warc.read_archive(spark, archive_dir).withColumn(
        "payload_bytes", payload_bytes
    )
    records = materialize(records.drop("url", "payload"), "records")
    resolved = warc.resolve_revisits(records, "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def compute_token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = tokenizer_path or get_tokenizer_path("byte_bpe_50k.json")
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_path, round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_groups(read_table(spark, data_dir, "documents"), similarity)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return remove_duplicate_substrings(docs, REPEAT_WINDOW).select(
        "doc_id", "n_words", "n_removed", digest
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and which document is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def build_training_pieces(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenise documents into pieces that fit a training sequence, with an `ids_crc32` checksum."""
    tokenizer_path = tokenizer_path or get_tokenizer_path("word_bpe_49k.json")
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def build_sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating duplicates."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.xxhash64(text_or_empty()).alias("content"),
    )
    sharded = assign_shards(docs, "content", num_shards).drop("content")
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))
