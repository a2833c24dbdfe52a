"""Commerce tables kept current while order extracts and order items arrive as streams.

* ``orders_upsert``: order extracts merged into the current-orders keyed table,
  newest ``extracted_at`` winning, one version per micro-batch.
* ``daily_active_sellers``: items paired with delivered orders (a stream-static
  join), reduced to distinct (day, seller) pairs by the stream's own
  de-duplication state, so a late or repeated item never counts twice; each
  batch adds its new pairs to a per-day counter table.
* ``weekly_category_sales``: an update-mode streaming aggregation per week and
  category; each batch's updated totals replace those keys in the result.

All three keep no watermark: late rows must still count, so state is kept for
every key ever seen. That state is one small row per (day, seller) or per
(week, category), bounded by the result size rather than by the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import bucket
from tidemark.plans import commerce as C
from tidemark.session import path_tag, work_dir
from tidemark.sources.tables import ORDERS_SCHEMA, CommerceTables
from tidemark.streaming import state
from tidemark.streaming.sources import run_until_caught_up, stream_table


def orders_upsert(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Merge every order extract landed under ``landing`` into the keyed table at ``table_path``."""
    table = C.order_snapshot_table(spark, table_path)
    extracts = stream_table(spark, landing, "shop_orders", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*ORDERS_SCHEMA.fieldNames()), batch_id)

    run_until_caught_up(extracts.writeStream.foreachBatch(merge), checkpoint, "orders_upsert")
    return table.read()


def daily_active_sellers(spark: SparkSession, landing: str, tables: str, result_path: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Distinct sellers with a delivered unit per purchase date, from items streamed from ``landing``.

    ``tables`` holds the order rows read as a table.
    """
    orders = C.orders_in_scope(CommerceTables(spark, tables).orders, year=None)
    items = stream_table(spark, landing, "order_items", max_files)
    pairs = (items.join(orders, "order_id", "inner")
                  .select(bucket("placed_at", "day").alias("placed_date"), "seller_id")
                  .dropDuplicates(["placed_date", "seller_id"]))

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("placed_date", F.lit(1).cast("long").alias("active_sellers"))
        state.add_counts(spark, result_path, new, batch_id, ["placed_date"], ["active_sellers"])

    run_until_caught_up(pairs.writeStream.outputMode("append").foreachBatch(add), checkpoint,
                        "daily_active_sellers")
    return _result(spark, result_path, ["placed_date"], "placed_date date, active_sellers bigint")


def weekly_category_sales(spark: SparkSession, landing: str, tables: str, result_path: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Units and summed price per Monday-start week and category, all years, items streamed from ``landing``."""
    t = CommerceTables(spark, tables)
    orders = C.orders_in_scope(t.orders, year=None)
    items = stream_table(spark, landing, "order_items", max_files)
    sales = C.with_category(items.join(orders, "order_id", "inner"), t.products)
    totals = (sales.groupBy(bucket("placed_at", "week").alias("placed_week"), "product_category")
                   .agg(F.count(F.lit(1)).alias("units"),
                        F.sum("price").cast("decimal(38,2)").alias("total_price")))
    keys = ["placed_week", "product_category"]
    table = state.keyed_result_table(spark, result_path, keys)

    def replace(batch: DataFrame, batch_id: int) -> None:
        state.replace_keys(table, batch, batch_id)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(replace), checkpoint,
                        "weekly_category_sales")
    return _result(spark, result_path, keys,
                   "placed_week date, product_category string, units bigint, total_price decimal(38,2)")


def _result(spark: SparkSession, path: str, keys: list[str], ddl: str) -> DataFrame:
    df = state.read_result(spark, path, keys)
    return spark.createDataFrame([], ddl) if df is None else df.select(*[c.split()[0] for c in ddl.split(", ")])


# --------------------------------------------------------------------------- jobs over a folder

def _dirs(spark: SparkSession, name: str, base: str) -> tuple[str, str]:
    root = work_dir(spark, "streams", name, path_tag(base))
    return f"{root}/result", f"{root}/checkpoint"


def stream_orders_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current orders kept from the extracts under ``base`` read as a stream."""
    result, checkpoint = _dirs(spark, "orders_upsert", base)
    return orders_upsert(spark, base, result, checkpoint)


def stream_daily_active_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Daily active sellers kept from the order items under ``base`` read as a stream."""
    result, checkpoint = _dirs(spark, "daily_active_sellers", base)
    return daily_active_sellers(spark, base, base, result, checkpoint)


def stream_weekly_category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Weekly category sales kept from the order items under ``base`` read as a stream."""
    result, checkpoint = _dirs(spark, "weekly_category_sales", base)
    return weekly_category_sales(spark, base, base, result, checkpoint)
