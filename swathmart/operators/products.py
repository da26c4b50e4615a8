"""Reports on the products of the scene table: backlog, bands, errors, latency, repeat passes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathmart.functions.text import has_status, normalize_error_message
from swathmart.functions.times import month_label, seconds_between, timestamp_literal
from swathmart.model import COMPLETED, FAILED, PRODUCTS, product_column
from swathmart.operators.joins import salted_join
from swathmart.operators.ordered import window_before_current_row, exact_percentiles

# The field that holds each radar band's error message.
_ERROR_FIELDS = {"S": "error_msg", "L": "lerror_msg"}

_LATENCY_PERCENTS = (50, 90, 99)
_LATENCY_BUCKET_SECONDS = 60
_DAY_SECONDS = 86_400


def explode_products(*fields: str) -> Column:
    """Unpivot a scene into one row per product, with `product_name` and the given fields."""
    values = (
        value
        for product in PRODUCTS
        for value in (
            F.lit(product),
            *(product_column(product, field) for field in fields),
        )
    )
    return F.stack(F.lit(len(PRODUCTS)), *values).alias("product_name", *fields)


def extract_error_messages(scenes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per error message: `product_name`, `band`, `message` and `extra_columns`."""
    values = (
        value
        for product in PRODUCTS
        for band, field in _ERROR_FIELDS.items()
        for value in (F.lit(product), F.lit(band), product_column(product, field))
    )
    stacked = F.stack(F.lit(len(PRODUCTS) * len(_ERROR_FIELDS)), *values)
    messages = scenes.select(
        stacked.alias("product_name", "band", "message"), *extra_columns
    )
    return messages.where(F.col("message").isNotNull())


def compute_backlog(scenes: DataFrame, as_of: datetime) -> DataFrame:
    """Count requested but incomplete products by state and by the scene's age at `as_of`."""
    state = (
        F.when(F.col("workorder_id").isNull(), "not_ordered")
        .when(has_status("gen_status", FAILED), "failed")
        .otherwise("waiting")
    )
    age_band = (
        F.when(
            F.col("parsed_at") >= timestamp_literal(as_of - timedelta(days=7)), "week"
        )
        .when(
            F.col("parsed_at") >= timestamp_literal(as_of - timedelta(days=30)), "month"
        )
        .otherwise("older")
    )
    products = explode_products("flag", "workorder_id", "gen_status")
    return (
        scenes.select("observation_id", "parsed_at", products)
        .where((F.col("flag") == 1) & ~F.lower("gen_status").eqNullSafe(COMPLETED))
        .groupBy("product_name", state.alias("state"), age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_products"),
            F.count_distinct("observation_id").alias("observations"),
            F.min("parsed_at").alias("oldest_parsed_at"),
        )
    )


def summarize_band_status(scenes: DataFrame) -> DataFrame:
    """Compute the count and share of each product's scenes by S-band and L-band status."""
    status_counts = (
        scenes.select(explode_products("gen_status", "lgen_status"))
        .where(F.col("gen_status").isNotNull() | F.col("lgen_status").isNotNull())
        .groupBy(
            "product_name",
            F.lower("gen_status").alias("s_status"),
            F.lower("lgen_status").alias("l_status"),
        )
        .agg(F.count("*").alias("scenes"))
    )
    product_total = F.sum("scenes").over(Window.partitionBy("product_name"))
    return status_counts.withColumn("share", F.col("scenes") / product_total)


def rank_errors(scenes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent error patterns per product and band, ignoring numbers."""
    patterns = (
        extract_error_messages(scenes, "observation_id", "parsed_at")
        .where(F.col("message").rlike(r"\S"))
        .groupBy(
            "product_name", "band", normalize_error_message("message").alias("pattern")
        )
        .agg(
            F.count("*").alias("scenes"),
            F.count_distinct("observation_id").alias("observations"),
            F.max("parsed_at").alias("last_parsed_at"),
        )
    )
    rank_window = Window.partitionBy("product_name", "band").orderBy(
        F.desc("scenes"), "pattern"
    )
    ranked = patterns.select(
        "product_name",
        "band",
        F.row_number().over(rank_window).alias("error_rank"),
        "pattern",
        "scenes",
        "observations",
        "last_parsed_at",
    )
    return ranked.where(F.col("error_rank") <= top_n)


def compute_latency_percentiles(scenes: DataFrame) -> DataFrame:
    """Compute exact percentiles of imaging-to-generation latency, by month and software release.

    Negative latencies are counted separately and excluded from all other metrics.
    """
    seconds = F.col("seconds")
    latencies = scenes.dropna(subset=["scene_end_time", "gen_time"]).select(
        F.struct(month_label("scene_end_time").alias("month"), "crid_id").alias(
            "group"
        ),
        seconds_between("scene_end_time", "gen_time").alias("seconds"),
    )
    counts = latencies.groupBy("group").agg(
        F.count_if(seconds >= 0).alias("scenes"),
        F.count_if(seconds < 0).alias("negative_scenes"),
        F.count_if(seconds.between(0, _DAY_SECONDS)).alias("within_day"),
    )
    percentiles = exact_percentiles(
        latencies.where(seconds >= 0),
        "group",
        "seconds",
        _LATENCY_PERCENTS,
        _LATENCY_BUCKET_SECONDS,
    )
    return counts.join(percentiles, "group", "left").select(
        "group.*",
        "scenes",
        "negative_scenes",
        "within_day",
        *(
            F.col(f"p{p}").cast("double").alias(f"p{p}_seconds")
            for p in _LATENCY_PERCENTS
        ),
    )


def find_repeat_pass_pairs(scenes: DataFrame) -> DataFrame:
    """Find each scene's interferometric reference: the latest completed pass of an earlier cycle.

    Scenes are first aggregated to one candidate per track, frame and cycle, so the window scans
    one row per cycle regardless of how often a target is imaged.
    """
    pass_keys = ["track", "frame", "cycle_number"]
    valid_scenes = scenes.dropna(subset=pass_keys)
    is_rslc_completed = has_status(product_column("RSLC", "gen_status"), COMPLETED)
    candidate = F.when(
        is_rslc_completed, F.struct("cycle_number", "scene_start_time", "id")
    )
    passes = valid_scenes.groupBy(*pass_keys).agg(F.max(candidate).alias("best"))
    reference = F.max("best").over(
        window_before_current_row(["track", "frame"], ["cycle_number"])
    )
    references = passes.withColumn("partner", reference).select(
        *pass_keys,
        F.col("partner.id").alias("reference_id"),
        (F.col("cycle_number").cast("long") - F.col("partner.cycle_number")).alias(
            "cycle_gap"
        ),
    )
    paired = salted_join(valid_scenes, references, pass_keys, "left", spread_by=["id"])
    return paired.select("id", *pass_keys, "reference_id", "cycle_gap")
