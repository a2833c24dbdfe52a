"""Keyed tables kept current by merging batches: order-free, rerun-safe, equal to a one-shot selection."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from tidemark.plans import commerce, crawls
from tidemark.plans import landed as L
from tidemark.plans.statements import load_sql
from tidemark.sources.tables import read_table


def test_order_snapshot_matches_sql(spark, sf001):
    got = commerce.orders_latest_snapshot(spark, sf001)
    assert_same_rows(got.collect(), duck_rows(load_sql("orders_latest_snapshot"), sf001))


def test_order_snapshot_batches_in_any_order(spark, sf001, odd_dir, scratch):
    for base in (sf001, odd_dir):
        orders = read_table(spark, base, "shop_orders")
        cut = orders.agg(F.percentile_approx("extracted_at", 0.5)).first()[0]
        newer, older = orders.where(F.col("extracted_at") >= cut), orders.where(F.col("extracted_at") < cut)
        path = os.path.join(scratch, os.path.basename(base), "orders")
        commerce.merge_order_extracts(spark, path, newer)
        commerce.merge_order_extracts(spark, path, older)
        again = commerce.merge_order_extracts(spark, path, older)
        assert_same_rows(again.collect(), duck_rows(load_sql("orders_latest_snapshot"), base))


def test_current_tracks_are_latest_accepted(spark, sf001):
    landed = L.Landed.read(spark, sf001)
    rows = crawls.track_updates(landed).collect()
    best = {}
    for r in rows:
        k = (r.crawl_time, r.crawl_id)
        if r.id not in best or k > best[r.id][0]:
            best[r.id] = (k, r)
    want = [tuple(r[c] for c in ("id", "crawl_id", "album_type", "name", "popularity", "uri"))
            for _, r in best.values()]
    assert_same_rows(crawls.current_tracks(spark, sf001).collect(), want)
