"""Small cases that shared tables don't hold: empty strings in CSV, clock changes, unreadable keyed tables."""

import datetime as dt

from tidemark.plans import crawls
from tidemark.plans import landed as L
from tidemark.sources import csv_sink


def test_csv_keeps_empty_strings_and_nulls(spark, scratch):
    rows = [("", 1), (None, 2), ("a", 3), ('"', 4), ("x,y", None)]
    df = spark.createDataFrame(rows, "s string, n int")
    csv_sink.write_csv_gzip(df, scratch + "/t")
    back = csv_sink.read_csv_table(spark, scratch + "/t", df.schema)
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_latency_ignores_clock_changes(spark, monkeypatch):
    start = dt.datetime(2018, 3, 11, 1, 30)
    facts = spark.createDataFrame([("s", 1, None, 0, 200, start, "", "", ""), ("s", 1, None, 50, 200, start + dt.timedelta(hours=2), "", "", "")],
                                  "source string, crawl_id long, playlist_id string, page_offset int, http_status int, "
                                  "fetched_at timestamp_ntz, body string, next_url string, category_id string")
    monkeypatch.setattr(L.Landed, "read", lambda *_: None)
    monkeypatch.setattr(L, "page_facts", lambda _: facts)
    monkeypatch.setattr(crawls, "crawl_starts", lambda _: facts.groupBy("crawl_id").agg({"fetched_at": "min"}).toDF("crawl_id", "started_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = crawls.crawl_item_latency(spark, "").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r.seconds_after_start for r in got) == [0.0, 7200.0]
