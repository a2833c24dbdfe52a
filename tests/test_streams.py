"""Streaming jobs fed in stages, stopped and restarted, compared with SQL over everything landed.

Each test copies a table into a scratch landing folder in several appends:
newer rows before older ones, some rows again as repeated deliveries, and
old rows last as late arrivals. The stream is run until caught up after each
stage from the same checkpoint, which is how a stopped job restarts.
"""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from tidemark.plans import playlists
from tidemark.plans.statements import load_sql
from tidemark.sources.landed import ENVELOPES, LANDED_TABLES, read_landed_raw
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming import commerce as cs
from tidemark.streaming import landed as ls


def land(df, landing, name):
    df.write.mode("append").parquet(table_path(landing, name))


def split3(df, col):
    """Three parts by a hash of ``col``, plus a small slice of the first part delivered again."""
    h = F.pmod(F.xxhash64(col), F.lit(3))
    parts = [df.where(h == i) for i in range(3)]
    return parts, parts[0].where(F.pmod(F.xxhash64(col), F.lit(7)) == 0)


def copy_table(spark, src_base, landing, name):
    land(read_table(spark, src_base, name), landing, name)


def test_orders_upsert_newest_wins_across_restarts(spark, sf001, odd_dir, scratch):
    for base in (sf001, odd_dir):
        work = os.path.join(scratch, os.path.basename(base))
        landing = os.path.join(work, "landing")
        orders = read_table(spark, base, "shop_orders")
        cut = orders.agg(F.percentile_approx("extracted_at", 0.5)).first()[0]
        newer, older = orders.where(F.col("extracted_at") >= cut), orders.where(F.col("extracted_at") < cut)
        args = (os.path.join(work, "table"), os.path.join(work, "ck"))
        land(newer, landing, "shop_orders")
        cs.orders_upsert(spark, landing, *args)
        land(older, landing, "shop_orders")
        land(newer.limit(50), landing, "shop_orders")
        got = cs.orders_upsert(spark, landing, *args, max_files=1)
        assert_same_rows(got.collect(), duck_rows(load_sql("orders_latest_snapshot"), base))


def test_daily_active_sellers_late_and_repeated_items(spark, sf001, odd_dir, scratch):
    for base in (sf001, odd_dir):
        work = os.path.join(scratch, os.path.basename(base))
        landing = os.path.join(work, "landing")
        copy_table(spark, base, landing, "shop_orders")
        (a, b, c), again = split3(read_table(spark, base, "order_items"), "order_id")
        args = (landing, landing, os.path.join(work, "result"), os.path.join(work, "ck"))
        land(c, landing, "order_items")
        cs.daily_active_sellers(spark, *args)
        land(a, landing, "order_items")
        land(again, landing, "order_items")
        cs.daily_active_sellers(spark, *args)
        land(b, landing, "order_items")
        got = cs.daily_active_sellers(spark, *args, max_files=1)
        assert_same_rows(got.collect(), duck_rows(load_sql("stream_daily_active_sellers"), landing))
        assert_same_rows(got.collect(), duck_rows(load_sql("stream_daily_active_sellers"), base))


def test_weekly_category_sales_counts_every_delivery(spark, sf001, odd_dir, scratch):
    for base in (sf001, odd_dir):
        work = os.path.join(scratch, os.path.basename(base))
        landing = os.path.join(work, "landing")
        copy_table(spark, base, landing, "shop_orders")
        copy_table(spark, base, landing, "products")
        (a, b, c), again = split3(read_table(spark, base, "order_items"), "order_id")
        args = (landing, landing, os.path.join(work, "result"), os.path.join(work, "ck"))
        land(b, landing, "order_items")
        cs.weekly_category_sales(spark, *args)
        land(a, landing, "order_items")
        land(again, landing, "order_items")
        land(c, landing, "order_items")
        got = cs.weekly_category_sales(spark, *args, max_files=1)
        # Repeated item rows count each time, so the answer is over everything that landed.
        assert_same_rows(got.collect(), duck_rows(load_sql("stream_weekly_category_sales"), landing))


def stage_landed(spark, base, landing):
    """Land the three tables in three stages; returns a function running the given stage."""
    staged = {}
    for t in LANDED_TABLES:
        staged[t] = split3(read_landed_raw(spark, base, t), "crawl_id" if t == "listing_pages" else "playlist_id")

    def run(stage):
        for t, (parts, again) in staged.items():
            land(parts[stage], landing, t)
            if stage == 1:
                land(again, landing, t)
    return run


def test_landed_ingest_alerts_and_summary(spark, sf001, odd_dir, scratch):
    for base in (sf001, odd_dir):
        work = os.path.join(scratch, os.path.basename(base))
        landing = os.path.join(work, "landing")
        raw = os.path.join(work, "raw")
        run_stage = stage_landed(spark, base, landing)
        for stage in range(3):
            run_stage(stage)
            ingested = ls.ingest(spark, landing, raw, os.path.join(work, "ck_ingest"), max_files=2)
            alerts = ls.failed_alerts(spark, landing, os.path.join(work, "alerts"), os.path.join(work, "ck_alerts"))
            summary = ls.crawl_summary(spark, raw, os.path.join(work, "summary"), os.path.join(work, "ck_sum"))
        assert_same_rows(ingested.collect(), duck_rows(load_sql("stream_landed_ingest"), base))
        assert_same_rows(alerts.collect(), duck_rows(load_sql("stream_failed_response_alerts"), base))
        assert_same_rows(summary.collect(), duck_rows(load_sql("stream_crawl_summary"), base))


def test_playlist_tables_written_once_crawls_complete(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    raw = os.path.join(scratch, "raw")
    out = os.path.join(scratch, "tables")
    # Listing pages land first, documents and item pages later.
    for t in LANDED_TABLES:
        if t == "listing_pages":
            land(read_landed_raw(spark, sf001, t), landing, t)
    ls.ingest(spark, landing, raw, os.path.join(scratch, "ck_ingest"))
    early = ls.playlist_tables(spark, raw, out, os.path.join(scratch, "status"), os.path.join(scratch, "ck_pt"))
    batch = {r.crawl_id: r for r in playlists.playlist_tables(spark, sf001).collect()}
    # A crawl whose documents have not landed is not judged yet, unless a response already failed.
    for r in early.collect():
        assert not r.accepted
    for t in LANDED_TABLES:
        if t != "listing_pages":
            land(read_landed_raw(spark, sf001, t), landing, t)
    ls.ingest(spark, landing, raw, os.path.join(scratch, "ck_ingest"))
    final = ls.playlist_tables(spark, raw, out, os.path.join(scratch, "status"), os.path.join(scratch, "ck_pt"))
    got = {r.crawl_id: r for r in final.collect()}
    assert set(got) == set(batch)
    for cid, want in batch.items():
        assert got[cid].accepted == want.accepted
        if want.accepted:
            assert got[cid].tracks_records == want.track_rows
            assert got[cid].playlist_track_id_records == want.playlist_track_rows
            assert got[cid].category_playlist_records == want.category_playlist_rows


def test_stream_tables_read_back_like_batch_tables(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    raw = os.path.join(scratch, "raw")
    out = os.path.join(scratch, "tables")
    status = os.path.join(scratch, "status")
    for t in LANDED_TABLES:
        land(read_landed_raw(spark, sf001, t), landing, t)
    ls.ingest(spark, landing, raw, os.path.join(scratch, "ck_ingest"))
    ls.playlist_tables(spark, raw, out, status, os.path.join(scratch, "ck_pt"))

    rows = ls.accepted_rows(spark, out, status).persist()
    for name in playlists.TABLE_NAMES:
        want = playlists.accepted_table(spark, sf001, name)
        got = rows.where(F.col("table_name") == name)
        assert_same_rows(got.select(*want.columns).collect(), want.collect())
        absent = [c for c in ls.ALL_ROWS_COLUMNS if c not in want.columns]
        assert got.where(F.coalesce(*[F.col(c).cast("string") for c in absent]).isNotNull()).isEmpty()
    rows.unpersist()


def test_each_folder_is_written_by_few_tasks(spark, scratch):
    # Responses made up for this test: 40 listing pages of one crawl.
    pages = spark.range(40).select(F.lit(7).cast("long").alias("crawl_id"), F.lit("pop").alias("category_id"),
                                   F.col("id").cast("int").alias("page_offset"), F.lit(200).alias("http_status"),
                                   F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("fetched_at"),
                                   F.concat(F.lit('{"n": '), "id", F.lit("}")).alias("body"))
    landing = os.path.join(scratch, "landing")
    for table in LANDED_TABLES:
        rows = pages if table == "listing_pages" else spark.createDataFrame([], ENVELOPES[table])
        land(rows, landing, table)
    raw = ls.ingest(spark, landing, os.path.join(scratch, "raw"), os.path.join(scratch, "ck"))
    assert raw.count() == 40
    assert len(ls.read_raw(spark, os.path.join(scratch, "raw")).inputFiles()) == 1

    out = os.path.join(scratch, "links")
    links = spark.range(800).repartition(8).select((F.col("id") % 20).alias("crawl_id"), F.col("id").cast("string"))
    assert {tuple(r) for r in ls.write_by_crawl(links, out).collect()} == {(crawl, 40) for crawl in range(20)}
    written = spark.read.option("header", True).csv(out)
    assert written.count() == 800 and len(written.inputFiles()) == 20
