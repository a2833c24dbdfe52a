"""Weekly merchandise-value forecast for the top product categories.

The categories are those of the category GMV report (most units sold among
delivered orders in November 2017). Each one's weekly sales history runs over
every Monday-start week from its first sale to the last week in the data,
empty weeks at zero, across all years. A least-squares linear trend is fitted
per category from five sums (n, Σx, Σy, Σx², Σxy), one partially aggregated
group-by, and extended ``horizon`` weeks past the last week; a trend that
falls below zero forecasts zero, since sales cannot be negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import commerce as C
from tidemark.sources.tables import CommerceTables

HORIZON = 4


def linear_trend(series: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Per key: ``slope, intercept, points`` of the least-squares line of ``y`` on ``x``.

    A key with one point, or all points at one ``x``, gets slope 0 and its mean.
    """
    sums = series.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("_n"), F.sum(x).cast("double").alias("_sx"),
        F.sum(y).cast("double").alias("_sy"), F.sum(F.col(x) * F.col(x)).cast("double").alias("_sxx"),
        F.sum(F.col(x) * F.col(y)).cast("double").alias("_sxy"))
    denom = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(denom != 0, (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / denom).otherwise(0.0)
    return (sums.withColumn("slope", slope)
                .withColumn("intercept", (F.col("_sy") - F.col("slope") * F.col("_sx")) / F.col("_n"))
                .select(*keys, "slope", "intercept", F.col("_n").cast("bigint").alias("points")))


def weekly_history(daily: DataFrame, kept: DataFrame) -> DataFrame:
    """``product_category, placed_week, week_index, weekly_sales`` with zero-filled weeks.

    ``week_index`` counts weeks from the category's first week. The spine is
    one row per category and week, so it grows with time, not with sales.
    """
    weekly = (C.weekly_sales(daily).join(F.broadcast(kept.select("product_category")), "product_category",
                                          "left_semi")
               .select("product_category", "placed_week", F.col("total_price").cast("double").alias("_w")))
    # The last week in the data is one value, read as a scalar and used as a literal.
    last = weekly.agg(F.max("placed_week")).first()[0]
    span = weekly.groupBy("product_category").agg(F.min("placed_week").alias("_first"))
    spine = span.select("product_category", "_first",
                        F.explode(F.sequence("_first", F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("placed_week"))
    return (spine.join(weekly, ["product_category", "placed_week"], "left")
                 .select("product_category", "placed_week",
                         (F.datediff("placed_week", "_first") / 7).cast("int").alias("week_index"),
                         F.coalesce("_w", F.lit(0.0)).alias("weekly_sales")))


def forecast(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``product_category, forecast_week, weeks_ahead, forecast_gmv, history_weeks`` for the next weeks."""
    fit = linear_trend(history, ["product_category"], "week_index", "weekly_sales")
    ends = history.groupBy("product_category").agg(F.max("placed_week").alias("_last"),
                                                  F.max("week_index").alias("_last_index"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead")
    rows = fit.join(ends, "product_category").select("*", ahead)
    value = F.col("intercept") + F.col("slope") * (F.col("_last_index") + F.col("weeks_ahead"))
    return rows.select("product_category",
                       F.date_add("_last", F.col("weeks_ahead") * 7).alias("forecast_week"),
                       F.col("weeks_ahead").cast("int"),
                       F.greatest(value, F.lit(0.0)).alias("forecast_gmv"),
                       F.col("points").alias("history_weeks"))


def weekly_gmv_forecast(spark: SparkSession, base: str, horizon: int = HORIZON) -> DataFrame:
    """Next ``horizon`` weeks' merchandise value for each of November 2017's top three categories."""
    t = CommerceTables(spark, base)
    daily = C.kept_daily_sales(t, None)
    kept = C.ranked_categories(daily, C.YEAR, C.RANK_MONTH, C.TOP_K).where(F.col("product_category").isNotNull())
    return forecast(weekly_history(daily, kept), horizon)
