"""Orders and sellers over time: open orders per day, active spells of sellers, and distinct sellers of any days.

All three bring the sales to one row per day (and seller) first, so what
follows grows with the calendar and not with the number of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import seconds_between
from tidemark.operators.checks import latest_per_key
from tidemark.plans import commerce as C
from tidemark.session import path_tag, work_dir
from tidemark.sources.keyed_table import KeyedTable
from tidemark.sources.tables import CommerceTables

NEVER_DELIVERED = ("canceled", "unavailable")
#: A seller without an order for this long is dormant.
DORMANT_DAYS = 30
TRAILING_DAYS = (7, 30, 90)
#: Registers of a day's sketch, as a power of two: a standard error of 0.8 %.
SKETCH_SIZE = 14


def open_orders(orders: DataFrame) -> DataFrame:
    """Orders placed, delivered and still open per day, from each order's newest row.

    An order adds one to the open orders on the day it was placed and takes it
    away on the day it was delivered, so a running sum over days gives the
    open ones without a row per order and day. Canceled and unavailable orders
    are left out, and so are delivered ones without a delivery time.
    """
    placed, delivered = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_timestamp")
    status = F.coalesce("order_status", F.lit(""))
    counted = (latest_per_key(orders, ["order_id"], ["extracted_at"])
               .where(placed.isNotNull() & ~status.isin(*NEVER_DELIVERED) & ((status != "delivered") | delivered.isNotNull())))

    def event(day, placed_orders: int, delivered_orders: int, opened: int):
        return F.struct(day.alias("calendar_date"), F.lit(placed_orders).alias("placed"),
                        F.lit(delivered_orders).alias("delivered"), F.lit(opened).alias("opened"))

    # An order delivered before it was placed closes on the day it was placed, so it is never open.
    events = F.array(event(placed, 1, 0, 1), event(delivered, 0, 1, 0),
                     event(F.when(delivered.isNotNull(), F.greatest(placed, delivered)), 0, 0, -1))
    daily = (counted.select(F.inline(events)).where("calendar_date IS NOT NULL").groupBy("calendar_date")
                    .agg(*[F.sum(c).alias(c) for c in ("placed", "delivered", "opened")]))
    span = daily.agg(F.min(F.when(F.col("placed") > 0, F.col("calendar_date"))).alias("first"), F.max("calendar_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("calendar_date"))
    so_far = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("placed", "delivered", "opened")]
    return (days.join(daily, "calendar_date", "left").select("calendar_date", *counts)
                .withColumn("open_orders", F.sum("opened").over(so_far)).drop("opened"))


def activity_spells(units: DataFrame, dormant_days: int = DORMANT_DAYS) -> DataFrame:
    """Spells in which a seller never went ``dormant_days`` without an order.

    ``units``: distinct order_id, seller_id, placed_at. All orders of one day
    lie in one spell, so only a seller's days are sorted, not its orders.
    """
    if dormant_days < 1:
        raise ValueError("orders of one day must lie in one spell")
    daily = units.groupBy("seller_id", F.to_date("placed_at").alias("day")).agg(
        F.min("placed_at").alias("first"), F.max("placed_at").alias("last"), F.count("*").alias("orders"))
    days, spells = (Window.partitionBy("seller_id").orderBy(c) for c in ("day", "spell_start"))
    awake = F.col("first") < F.lag("last").over(days) + F.make_dt_interval(F.lit(dormant_days))
    numbered = (daily.withColumn("starts", F.when(awake, 0).otherwise(1))
                     .withColumn("spell", F.sum("starts").over(days.rowsBetween(Window.unboundedPreceding, 0))))
    found = numbered.groupBy("seller_id", "spell").agg(
        F.min("first").alias("spell_start"), F.max("last").alias("spell_end"), F.sum("orders").alias("orders"))
    dormant = seconds_between("spell_end", F.lead("spell_start").over(spells)) / 86400
    return found.select("seller_id", "spell_start", "spell_end", "orders", dormant.alias("dormant_days"))


def daily_sellers(pairs: DataFrame) -> DataFrame:
    """``placed_date, sales, sellers``: for each day with sales, their number and a sketch of their sellers."""
    return pairs.groupBy(F.to_date("placed_at").alias("placed_date")).agg(
        F.count("*").alias("sales"), F.hll_sketch_agg("seller_id", SKETCH_SIZE).alias("sellers"))


def trailing_sellers(daily: DataFrame, range_days: tuple[int, ...] = TRAILING_DAYS) -> DataFrame:
    """About how many sellers sold something in the days up to each day of ``daily``, for every length of range."""
    number = F.datediff("placed_date", F.lit(dt.date(1970, 1, 1)))

    def sellers(days: int):
        # There is one row per day, so a single sorted run of them stays small.
        return F.hll_sketch_estimate(F.hll_union_agg("sellers").over(Window.orderBy(number).rangeBetween(1 - days, 0)))

    ranges = F.array(*[F.struct(F.lit(days).alias("range_days"), sellers(days).alias("approx_sellers")) for days in range_days])
    return daily.select("placed_date", ranges.alias("ranges")).select("placed_date", F.inline("ranges"))


def sellers_between(daily: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many sellers sold something from ``first`` to ``last``, both included."""
    merged = daily.where(F.col("placed_date").between(first, last)).agg(F.hll_union_agg("sellers").alias("sellers"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("sellers"), F.lit(0))).first()[0]


# --------------------------------------------------------------------------- jobs over a folder

def open_orders_by_day(spark: SparkSession, base: str) -> DataFrame:
    """How many orders were placed, delivered and on their way at the end of each day."""
    return open_orders(CommerceTables(spark, base).orders)


def seller_activity_spells(spark: SparkSession, base: str) -> DataFrame:
    """When each seller was active without a break of 30 days, and how long it lay dormant afterwards."""
    tables = CommerceTables(spark, base)
    return activity_spells(C.seller_orders(C.items_with_orders(tables.items, tables.orders, None)))


def trailing_distinct_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Sellers with a delivered order in the last 7, 30 and 90 days, from daily sketches that are kept between runs.

    A run replaces only days that have got more sales since. ``sellers_between``
    answers any other range from the kept table.
    """
    tables = CommerceTables(spark, base)
    daily = daily_sellers(C.items_with_orders(tables.items, tables.orders, None))
    kept = KeyedTable(spark, work_dir(spark, "daily_sellers", path_tag(base)), ["placed_date"], ["sales"], buckets=4)
    return trailing_sellers(kept.upsert(daily))
