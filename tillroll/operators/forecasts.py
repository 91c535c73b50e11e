"""Sales forecasts from the weekly category trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.trends import weeks_onwards

# A forecast is the mean of up to this many weeks: a quarter, so that single large orders even out.
WEEKS_AVERAGED = 13
# Loaded weeks there must be before the first forecast.
WEEKS_NEEDED = 8


def forecast_category_sales(trend: DataFrame) -> DataFrame:
    """Each category's sales in the next loaded week, as forecast from every week from the eighth on.

    ``trend`` has one row per week and category. A week without sales counts
    as 0, also before the category's first sale. ``actual_sales`` is null in
    the newest week, whose rows are the real forecast.
    """
    first = trend.groupBy("category").agg(F.min("batch_id").alias("batch_id"))
    grid = first.join(weeks_onwards(trend), "batch_id").select(
        "category", "week_no", F.posexplode("later_weeks").alias("_later", "batch_id")
    )
    sold = F.coalesce("sales", F.lit(0.0))
    filled = grid.join(trend.select("batch_id", "category", "sales"), ["batch_id", "category"], "left").select(
        "batch_id", "category", (F.col("week_no") + F.col("_later")).alias("week_no"), sold.alias("sales")
    )
    by_week = Window.partitionBy("category").orderBy("batch_id")
    recent = F.sum("sales").over(by_week.rowsBetween(1 - WEEKS_AVERAGED, Window.currentRow))
    forecast = F.round(recent / F.least(F.col("week_no"), F.lit(WEEKS_AVERAGED)), 2)
    return (
        filled.withColumn("forecast_sales", forecast)
        .withColumn("actual_sales", F.lead("sales").over(by_week))
        .where(F.col("week_no") >= WEEKS_NEEDED)
        .select(F.col("batch_id").alias("origin_batch"), "category", "forecast_sales", "actual_sales")
    )
