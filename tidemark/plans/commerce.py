"""Commerce reports: active sellers and category merchandise value.

The shared first step pairs order items with the order rows of their order
that are in scope (exact status, purchase time in the year). An item matching
several order rows pairs with each, exactly as an inner join does.

Plan shape, chosen for large tables:

* one scan and one join of items with filtered orders; the status and time
  filters are pushed into the Parquet scan as literal comparisons;
* aggregation to day grain first (per seller, or per category); weeks, months,
  rankings and running totals are derived from those day-level partial results,
  which are small and no longer grow with the number of items;
* windows only ever run over per-period aggregates, so a hot seller or category
  adds one row per period, not one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import bucket, in_month, in_year, week_spine
from tidemark.operators.checks import key_violations, latest_per_key
from tidemark.operators.periods import (
    DEFAULT_THRESHOLDS,
    active_counts,
    cumulative_growth,
    monthly_rollup,
    period_counts,
    top_k,
    with_active_flag,
)
from tidemark.session import ensure_checkpoint_dir, path_tag, work_dir
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.tables import ORDERS_SCHEMA, TABLE_KEYS, CommerceTables

YEAR = 2017
STATUS = "delivered"
RANK_MONTH = 11
TOP_K = 3


# --------------------------------------------------------------------------- scope

def orders_in_scope(orders: DataFrame, year: int | None = YEAR, status: str = STATUS) -> DataFrame:
    """Order rows with exactly ``status`` and a purchase time in ``year`` (any non-NULL time when None)."""
    cond = F.col("order_status") == F.lit(status)
    ts = F.col("order_purchase_timestamp")
    cond = cond & (in_year(ts, year) if year is not None else ts.isNotNull())
    return orders.where(cond).select("order_id", ts.alias("placed_at"))


def items_with_orders(items: DataFrame, orders: DataFrame, year: int | None = YEAR,
                      status: str = STATUS) -> DataFrame:
    """Item rows paired with every in-scope order row of their order (inner join)."""
    return items.join(orders_in_scope(orders, year, status), "order_id", "inner")


def with_category(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_category``; an unknown product keeps its row with NULL."""
    cats = products.select("product_id", F.col("product_category_name").alias("product_category"))
    return pairs.join(cats, "product_id", "left")


def seller_orders(pairs: DataFrame) -> DataFrame:
    """Distinct (order, seller, purchase time): several items of a seller in an order count once."""
    return pairs.select("order_id", "seller_id", "placed_at").distinct()


# --------------------------------------------------------------------------- active sellers

def seller_period_orders(units: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Units per grain, period and seller with the grain's activity flag."""
    counts = period_counts(units, "seller_id", "placed_at", tuple(thresholds))
    return (with_active_flag(counts, thresholds)
            .select("grain", "period_start", "seller_id",
                    F.col("orders_received").cast("bigint").alias("orders_received"),
                    F.col("is_active").cast("int").alias("is_active")))


def active_sellers_by_period(units: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Active sellers in every observed day, week and month, each tagged with its month."""
    return active_counts(seller_period_orders(units, thresholds))


def active_sellers(orders: DataFrame, items: DataFrame, year: int | None = YEAR, status: str = STATUS,
                   daily_min: int = 1, weekly_min: int = 5, monthly_min: int = 25) -> DataFrame:
    """Per month: monthly active sellers and the mean weekly and daily active sellers.

    ``year=None`` reports every month of every year.
    """
    thresholds = {"day": daily_min, "week": weekly_min, "month": monthly_min}
    units = seller_orders(items_with_orders(items, orders, year, status))
    stats = active_sellers_by_period(units, thresholds)
    return monthly_rollup(stats).orderBy(F.col("placed_month").desc())


# --------------------------------------------------------------------------- category sales

def daily_category_sales(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Units and price sum per purchase day and category: the small base of every category report.

    Sales are summed per day and product first, so products are looked up once
    a day each instead of once per sale, and a popular product is no hot key.
    """
    per_product = (pairs.groupBy(bucket("placed_at", "day").alias("day"), "product_id")
                        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("total_price")))
    return (with_category(per_product, products).groupBy("day", "product_category")
            .agg(F.sum("units").alias("units"), F.sum("total_price").cast("decimal(38,2)").alias("total_price")))


def daily_sales(t: CommerceTables, year: int | None = YEAR, status: str = STATUS) -> DataFrame:
    """Daily sales per category over the orders in scope."""
    return daily_category_sales(items_with_orders(t.items, t.orders, year, status), t.products)


def kept_daily_sales(t: CommerceTables, year: int | None = YEAR, status: str = STATUS) -> DataFrame:
    """Daily sales computed once and kept, for reports that rank categories and then follow them.

    One row per day and category, however many sales there are.
    """
    ensure_checkpoint_dir(t.spark)
    return daily_sales(t, year, status).checkpoint(eager=True)


def sales_lines(t: CommerceTables, year: int | None = YEAR, status: str = STATUS) -> DataFrame:
    return with_category(items_with_orders(t.items, t.orders, year, status), t.products)


def weekly_sales(daily: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Units and price sum per Monday-start week and category."""
    return (daily.groupBy(*extra, F.trunc("day", "week").alias("placed_week"), "product_category")
                 .agg(F.sum("units").cast("bigint").alias("units"),
                      F.sum("total_price").cast("decimal(38,2)").alias("total_price")))


def ranked_categories(daily: DataFrame, year: int, month: int, k: int) -> DataFrame:
    """Top ``k`` categories by units in one month: ``category_rank, product_category, num_sold``."""
    start, end = F.lit(f"{year:04d}-{month:02d}-01").cast("date"), F.add_months(F.lit(f"{year:04d}-{month:02d}-01").cast("date"), 1)
    month_units = (daily.where((F.col("day") >= start) & (F.col("day") < end))
                        .groupBy("product_category").agg(F.sum("units").cast("bigint").alias("num_sold"))
                        .withColumn("_month", F.lit(month)))
    return (top_k(month_units, ["_month"], "product_category", "num_sold", k, "category_rank")
            .select(F.col("category_rank").cast("int"), "product_category", "num_sold"))


def gmv_series(daily: DataFrame, kept: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Weekly cumulative GMV for the kept categories; a kept NULL category yields one all-NULL row.

    The semi-join runs on the per-day aggregate against the ``k`` kept rows, a
    side bounded by ``k`` per group and therefore safe to broadcast.
    """
    weekly = weekly_sales(daily, by).withColumnRenamed("total_price", "weekly_sales")
    keys = [*by, "product_category"]
    series = weekly.join(F.broadcast(kept.select(*keys)), keys, "left_semi")
    series = cumulative_growth(series, [*by, "product_category"])
    # The left join from the kept list keeps a NULL category as one row with no week.
    return kept.select(*keys).join(series, keys, "left")


def category_gmv(daily: DataFrame, year: int = YEAR, rank_month: int = RANK_MONTH, k: int = TOP_K) -> DataFrame:
    """Weekly cumulative GMV and growth through ``year`` for the top ``k`` categories of ``rank_month``.

    ``daily`` holds that year's daily sales; it is read twice and should be kept.
    """
    out = gmv_series(daily, ranked_categories(daily, year, rank_month, k))
    return (out.select("placed_week", "product_category", "gmv", "gmv_growth_rate")
               .orderBy(F.col("placed_week").asc_nulls_last(), F.col("product_category").asc_nulls_last()))


# --------------------------------------------------------------------------- jobs over a folder

def _tables(spark: SparkSession, base: str) -> CommerceTables:
    return CommerceTables(spark, base)


def active_sellers_report(spark: SparkSession, base: str) -> DataFrame:
    """Per month of 2017: active sellers that month and mean weekly and daily active sellers."""
    t = _tables(spark, base)
    return active_sellers(t.orders, t.items)


def active_sellers_all_years(spark: SparkSession, base: str) -> DataFrame:
    """The active-seller report for every month of every year."""
    t = _tables(spark, base)
    return active_sellers(t.orders, t.items, year=None)


def active_sellers_current_orders(spark: SparkSession, base: str) -> DataFrame:
    """The 2017 active-seller report over each order's latest extract only."""
    t = _tables(spark, base)
    current = latest_per_key(t.orders, ["order_id"], ["extracted_at"])
    return active_sellers(current, t.items)


def seller_orders_2017(spark: SparkSession, base: str) -> DataFrame:
    """Distinct delivered seller orders of 2017 with their purchase time."""
    t = _tables(spark, base)
    return seller_orders(items_with_orders(t.items, t.orders))


def seller_period_orders_2017(spark: SparkSession, base: str) -> DataFrame:
    """Orders per seller per day, week and month of 2017 with activity flags."""
    t = _tables(spark, base)
    return seller_period_orders(seller_orders(items_with_orders(t.items, t.orders)))


def active_sellers_by_period_2017(spark: SparkSession, base: str) -> DataFrame:
    """Active sellers in every observed day, week and month of 2017."""
    t = _tables(spark, base)
    return active_sellers_by_period(seller_orders(items_with_orders(t.items, t.orders)))


def delivered_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every unit sold in a delivered order of 2017 with purchase time and category."""
    t = _tables(spark, base)
    return sales_lines(t).select("order_id", "order_item_id", "product_id", "seller_id", "price",
                                 "placed_at", "product_category")


def category_units_sold(spark: SparkSession, base: str) -> DataFrame:
    """Units per category in November 2017, counting item rows of delivered orders."""
    t = _tables(spark, base)
    sales = sales_lines(t).where(in_month("placed_at", YEAR, RANK_MONTH))
    return sales.groupBy("product_category").agg(F.count(F.lit(1)).alias("num_sold"))


def top_categories(spark: SparkSession, base: str) -> DataFrame:
    """The three categories with most units sold in November 2017."""
    t = _tables(spark, base)
    daily = daily_sales(t)
    return ranked_categories(daily, YEAR, RANK_MONTH, TOP_K)


def top_categories_by_month(spark: SparkSession, base: str) -> DataFrame:
    """For each month of 2017, the three categories with most units sold."""
    t = _tables(spark, base)
    daily = daily_sales(t)
    monthly = (daily.groupBy(F.trunc("day", "month").alias("placed_month"), "product_category")
                    .agg(F.sum("units").cast("bigint").alias("num_sold")))
    return (top_k(monthly, ["placed_month"], "product_category", "num_sold", TOP_K, "category_rank")
            .select("placed_month", F.col("category_rank").cast("int"), "product_category", "num_sold"))


def weekly_category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Units and price sum per Monday-start week and category over delivered orders of 2017."""
    t = _tables(spark, base)
    return weekly_sales(daily_sales(t))


def category_running_gmv(spark: SparkSession, base: str) -> DataFrame:
    """Weekly sales, cumulative GMV and growth for every category through 2017."""
    t = _tables(spark, base)
    weekly = (weekly_sales(daily_sales(t))
              .select("placed_week", "product_category", F.col("total_price").alias("weekly_sales")))
    return cumulative_growth(weekly, ["product_category"])


def category_gmv_report(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cumulative GMV and growth through 2017 for November's top three categories."""
    return category_gmv(kept_daily_sales(_tables(spark, base)))


def category_gmv_filled_weeks(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    """The top-three GMV series with every week of the year present, empty weeks at zero sales."""
    t = _tables(spark, base)
    daily = kept_daily_sales(t, year)
    kept = ranked_categories(daily, year, RANK_MONTH, TOP_K).where(F.col("product_category").isNotNull())
    spine = kept.select("product_category", F.explode(week_spine(year)).alias("placed_week"))
    weekly = weekly_sales(daily).select("placed_week", "product_category", F.col("total_price").alias("_w"))
    filled = (spine.join(weekly, ["placed_week", "product_category"], "left")
                   .withColumn("weekly_sales", F.coalesce(F.col("_w"), F.lit(0).cast("decimal(38,2)"))
                               .cast("decimal(38,2)"))
                   .drop("_w"))
    return cumulative_growth(filled, ["product_category"]).select(
        "placed_week", "product_category", "weekly_sales", "gmv", "gmv_growth_rate")


def category_gmv_all_years(spark: SparkSession, base: str) -> DataFrame:
    """The category GMV report for every year: each year's November top three and their series."""
    t = _tables(spark, base)
    daily = kept_daily_sales(t, None).withColumn("sales_year", F.year("day"))
    nov = (daily.where(F.month("day") == RANK_MONTH)
                .groupBy("sales_year", "product_category").agg(F.sum("units").cast("bigint").alias("num_sold")))
    kept = top_k(nov, ["sales_year"], "product_category", "num_sold", TOP_K, "category_rank")
    out = gmv_series(daily, kept, ("sales_year",))
    return out.select(F.col("sales_year").cast("int"), "placed_week", "product_category", "gmv",
                      "gmv_growth_rate")


def seller_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Per seller and month of 2017: distinct orders, units, sales and the monthly active flag."""
    t = _tables(spark, base)
    pairs = items_with_orders(t.items, t.orders)
    per_order = (pairs.groupBy(F.trunc(F.to_date("placed_at"), "month").alias("placed_month"), "seller_id",
                               "order_id", "placed_at")
                      .agg(F.count(F.lit(1)).alias("_units"), F.sum("price").alias("_sales")))
    monthly = (per_order.groupBy("placed_month", "seller_id")
                        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_units").cast("bigint").alias("units"),
                             F.sum("_sales").cast("decimal(38,2)").alias("sales")))
    return monthly.withColumn("is_monthly_active", F.col("orders") >= DEFAULT_THRESHOLDS["month"])


def commerce_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Keys held by more than one row in each commerce table, with row and distinct-row counts."""
    t = _tables(spark, base)
    frames = {"shop_orders": t.orders, "order_items": t.items, "products": t.products}
    out = None
    for name, df in frames.items():
        keys = TABLE_KEYS[name]
        v = key_violations(df, keys).select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
            "row_count", "distinct_rows")
        out = v if out is None else out.unionByName(v)
    return out


def orphan_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Item rows whose order or product is unknown, with flags saying which lookup failed."""
    t = _tables(spark, base)
    known_orders = t.orders.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    known_products = t.products.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    items = t.items.select("order_id", "order_item_id", "product_id", "seller_id", "price")
    flagged = (items.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
                    .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                            F.col("_has_order").isNull().alias("missing_order"),
                            F.col("_has_product").isNull().alias("missing_product")))
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


def order_snapshot_table(spark: SparkSession, path: str) -> KeyedTable:
    """The current-orders table at ``path``: keyed by order_id, newest ``extracted_at`` wins."""
    return KeyedTable(spark, path, ["order_id"], ["extracted_at"], rule="row")


def merge_order_extracts(spark: SparkSession, path: str, extracts: DataFrame) -> DataFrame:
    """Merge a batch of order extracts into the current-orders table at ``path`` and read it back.

    Keeping the newest row per key is associative and idempotent, so batches
    may arrive in any order, and merging one again changes nothing.
    """
    return order_snapshot_table(spark, path).upsert(extracts.select(*ORDERS_SCHEMA.fieldNames()))


def orders_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every order, kept as a keyed table in the shared work folder."""
    t = _tables(spark, base)
    return merge_order_extracts(spark, work_dir(spark, "orders_latest_snapshot", path_tag(base)), t.orders)


def approx_monthly_distinct_sellers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sellers with a delivered order per month, all years (HyperLogLog++)."""
    t = _tables(spark, base)
    pairs = items_with_orders(t.items, t.orders, None)
    return (pairs.groupBy(F.trunc(F.to_date("placed_at"), "month").alias("placed_month"))
                 .agg(F.approx_count_distinct("seller_id", rsd).alias("approx_sellers")))


def approx_category_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of unit price per category, delivered orders of 2017."""
    t = _tables(spark, base)
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (sales_lines(t).groupBy("product_category")
                         .agg(F.count(F.lit(1)).alias("units"), q.alias("_q"))
                         .select("product_category", "units",
                                 F.col("_q")[0].cast("decimal(18,2)").alias("p50_price"),
                                 F.col("_q")[1].cast("decimal(18,2)").alias("p90_price")))
