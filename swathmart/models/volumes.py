"""Forecast weekly observation volume per radar configuration."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.functions.times import day_of
from swathmart.model import START


def forecast(
    observations: DataFrame,
    first_week: date,
    history_weeks: int,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Extrapolate each configuration's weekly counts with a least-squares trend, floored at zero.

    Week 0 begins on `first_week`. Empty weeks count as zero and add nothing to the normal
    equations, so the fit needs only the row count and the sum of the rows' week numbers.
    """
    if history_weeks < 2:
        raise ValueError("a trend needs at least two weeks of history")
    week = F.floor(F.datediff(day_of(START), F.lit(first_week)) / 7)
    totals = (
        observations.where(week.between(0, history_weeks - 1))
        .groupBy(F.col("ssar_config_id").alias("rc_id"))
        .agg(F.count("*").alias("history_rows"), F.sum(week).alias("week_sum"))
    )
    mean_week = (history_weeks - 1) / 2
    sum_squared_deviations = history_weeks * (history_weeks**2 - 1) / 12
    row_count = F.col("history_rows")
    slope = (F.col("week_sum") - row_count * mean_week) / sum_squared_deviations
    trend = row_count / history_weeks + slope * (F.col("week") - mean_week)
    forecast_weeks = F.lit(list(range(history_weeks, history_weeks + horizon_weeks)))
    return totals.withColumn("week", F.explode(forecast_weeks)).select(
        "rc_id",
        F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
        F.greatest(trend, F.lit(0.0)).alias("forecast"),
        "history_rows",
    )
