"""Marketplace reports beside the sales reports: clean sales, sellers over time, baskets and forecast rules.

Orders arrive as extracts, so one order can have several rows. ``clean_sales``
and ``seller_fulfilment`` look at the newest extract of each order only;
retention and the forecast comparison pair items with every delivered row, as
the active-seller and category reports do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import seconds_between
from tidemark.operators.checks import latest_per_key
from tidemark.operators.periods import DEFAULT_THRESHOLDS, period_counts
from tidemark.plans import commerce as C
from tidemark.session import path_tag, work_dir
from tidemark.sources.tables import CommerceTables

# --------------------------------------------------------------------------- clean sales


def judged_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct item row with its order's newest state, its category and why it is unusable, if it is.

    ``quarantine_reason`` is ``unknown_order``, ``no_purchase_time`` or NULL.
    Items are shuffled once, on the order id: dropping copies and joining the
    orders both work on that partitioning.
    """
    def plain(column: str):
        return F.lower(F.trim(column))

    state = latest_per_key(orders, ["order_id"], ["extracted_at"]).select(
        "order_id", "customer_id", plain("order_status").alias("order_status"),
        F.col("order_purchase_timestamp").alias("placed_at"),
        F.col("order_delivered_timestamp").alias("delivered_at"), F.lit(True).alias("_known"))
    categories = products.select("product_id", plain("product_category_name").alias("product_category")).distinct()
    lines = (items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
                  .repartition("order_id").distinct())
    reason = (F.when(F.col("_known").isNull(), "unknown_order")
               .when(F.col("placed_at").isNull(), "no_purchase_time"))
    return (lines.join(state, "order_id", "left").join(categories, "product_id", "left")
                 .select("order_id", "order_item_id", "product_id", "seller_id", "customer_id", "price",
                         "freight_value", "order_status", "placed_at", "delivered_at", "product_category",
                         reason.alias("quarantine_reason")))


def write_clean_sales(judged: DataFrame, path: str) -> DataFrame:
    """Write usable rows to ``<path>/part=sales`` and the others to ``<path>/part=quarantine``; read both back.

    Each folder is a Parquet table of its own. One pass writes both, and a
    rerun replaces both.
    """
    part = F.when(F.col("quarantine_reason").isNull(), "sales").otherwise("quarantine")
    judged.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(path)
    return judged.sparkSession.read.schema(judged.schema).parquet(path).select(*judged.columns)


def clean_sales(spark: SparkSession, base: str) -> DataFrame:
    """The shared sales table and its quarantine, written to the work folder and returned together."""
    t = CommerceTables(spark, base)
    return write_clean_sales(judged_sales(t.orders, t.items, t.products),
                             work_dir(spark, "clean_sales", path_tag(base)))


# --------------------------------------------------------------------------- sellers

def active_seller_retention(spark: SparkSession, base: str,
                            monthly_min: int = DEFAULT_THRESHOLDS["month"]) -> DataFrame:
    """Of the sellers first active in a month, how many are active in that month and each later one.

    Sellers are counted into one row per cohort and month first. What follows
    works on those rows, whose number depends on the calendar alone.
    """
    t = CommerceTables(spark, base)
    units = C.seller_orders(C.items_with_orders(t.items, t.orders, None))
    monthly = period_counts(units, "seller_id", "placed_at", ("month",)).select(
        "seller_id", F.col("period_start").alias("month"), (F.col("orders_received") >= monthly_min).alias("active"))
    cohort = F.min(F.when(F.col("active"), F.col("month"))).over(Window.partitionBy("seller_id"))
    counts = (monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "month")
                     .agg(F.count_if("active").alias("sellers")))
    # Sellers who were never active have no cohort, but their months count as observed.
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "sellers")))
    cohorts = counts.groupBy("cohort_month").agg(by_month.alias("by_month"))
    observed = F.array_distinct(F.flatten(F.collect_list(F.map_keys("by_month")).over(Window.partitionBy(F.lit(1)))))
    later = F.filter("observed", lambda month: month >= F.col("cohort_month"))
    return (cohorts.withColumn("observed", observed).where(F.col("cohort_month").isNotNull())
                   .withColumn("active_month", F.explode(later))
                   .select("cohort_month", "active_month",
                           F.col("by_month")[F.col("cohort_month")].alias("cohort_sellers"),
                           F.coalesce(F.col("by_month")[F.col("active_month")], F.lit(0)).alias("active_sellers"))
                   .withColumn("retention", F.col("active_sellers") / F.col("cohort_sellers")))


def seller_fulfilment(spark: SparkSession, base: str) -> DataFrame:
    """Per seller: orders, how many were delivered or never fulfilled, and the mean days to delivery."""
    t = CommerceTables(spark, base)
    state = latest_per_key(t.orders, ["order_id"], ["extracted_at"])
    days = seconds_between("order_purchase_timestamp", "order_delivered_timestamp") / 86400
    delivered = F.col("order_status") == "delivered"
    return (t.items.select("order_id", "seller_id").repartition("order_id").distinct().join(state, "order_id")
             .groupBy("seller_id")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.count_if(delivered).alias("delivered_orders"),
                  F.count_if(F.col("order_status").isin("canceled", "unavailable")).alias("unfulfilled_orders"),
                  F.avg(F.when(delivered, days)).alias("mean_delivery_days")))


# --------------------------------------------------------------------------- baskets

def products_bought_together(spark: SparkSession, base: str, partners: int = 5) -> DataFrame:
    """For each product, the ``partners`` others that most delivered orders hold beside it.

    Pairs are formed within an order, so their number follows the size of
    baskets and not how popular a product is. Each pair is counted once and
    turned round afterwards; the ranking cuts each product's list before the
    shuffle as well as after it.
    """
    t = CommerceTables(spark, base)
    delivered = t.orders.where(F.col("order_status") == "delivered").select("order_id")
    held = (t.items.select("order_id", "product_id").repartition("order_id")
             .join(delivered, "order_id", "left_semi").distinct())
    left, right = held.withColumnRenamed("product_id", "a"), held.withColumnRenamed("product_id", "b")
    pairs = (left.join(right, "order_id").where(F.col("a") < F.col("b"))
                 .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")))
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")),
                                 F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id"))))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "partner_id")
    best = (pairs.select("orders_together", both_ways)
                 .withColumn("partner_rank", F.row_number().over(order)).where(F.col("partner_rank") <= partners))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return best.join(orders, "product_id").select(
        "product_id", "partner_rank", "partner_id", "orders_together",
        (F.col("orders_together") / F.col("_orders")).alias("order_share"))


# --------------------------------------------------------------------------- forecast rules

def category_weekly_forecast_backtest(spark: SparkSession, base: str, held_out: int = 4) -> DataFrame:
    """Mean absolute error of three forecast rules on each category's last ``held_out`` full weeks.

    ``trend`` extends the least-squares line through the weeks before,
    ``last_week`` repeats the last of them, and ``year_ago`` takes the value of
    52 weeks earlier. The last week in the data may be unfinished and is left
    out. Weeks without sales add nothing to the sums of the line, so no row is
    made for them.
    """
    weekly = C.weekly_sales(C.kept_daily_sales(CommerceTables(spark, base), None))
    first, last = weekly.agg(F.min("placed_week"), F.max("placed_week")).first()
    # Weeks of history: all but the held-out ones and the unfinished last.
    n = (last - first).days // 7 - held_out if first else 0
    first = first or dt.date(1970, 1, 5)

    week = (F.datediff("placed_week", F.lit(first)) / 7).cast("int")
    value = F.col("total_price").cast("double")

    def in_week(i: int, amount=value):
        return F.coalesce(F.sum(F.when(F.col("_week") == i, amount)), F.lit(0))

    held = range(n, n + held_out)
    history = F.col("_week") < n
    sums = weekly.withColumn("_week", week).groupBy("product_category").agg(
        F.coalesce(F.sum(F.when(history, value)), F.lit(0.0)).alias("_sy"),
        F.coalesce(F.sum(F.when(history, value * F.col("_week"))), F.lit(0.0)).alias("_sxy"),
        in_week(n - 1).alias("_last"),
        F.array(*[in_week(i) for i in held]).alias("_actual"),
        F.array(*[in_week(i - 52) for i in held]).alias("_year_ago"),
        F.coalesce(F.sum(F.when(F.col("_week").between(n, n + held_out - 1), F.col("total_price"))), F.lit(0))
         .cast("decimal(38,2)").alias("actual_value"))
    if n < 2:
        sums = sums.where(F.lit(False))

    sx, sxx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = (n * F.col("_sxy") - sx * F.col("_sy")) / F.lit(float(n * sxx - sx * sx or 1))
    fitted = sums.withColumn("_slope", slope).withColumn("_start", (F.col("_sy") - F.col("_slope") * sx) / max(n, 1))
    rules = {
        "trend": F.array(*[F.col("_start") + F.col("_slope") * i for i in held]),
        "last_week": F.array_repeat("_last", held_out),
        "year_ago": F.col("_year_ago"),
    }
    rows = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), forecast.alias("_forecast"))
                              for rule, forecast in rules.items()]))
    misses = F.zip_with("_forecast", "_actual", lambda forecast, actual: F.abs(forecast - actual))
    return (fitted.select("product_category", "actual_value", "_actual", rows)
                  .select("product_category", "rule", "actual_value",
                          (F.aggregate(misses, F.lit(0.0), lambda total, miss: total + miss) / held_out)
                          .alias("mean_abs_error")))
