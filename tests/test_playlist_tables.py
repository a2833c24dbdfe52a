"""The six playlist tables against rows worked out by hand for three small crawls made up for the test."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.plans import crawls, playlists, validity
from tidemark.session import work_dir
from tidemark.sources import csv_sink
from tidemark.sources import landed as src

AT = dt.datetime(2024, 1, 1)


def track(name, artists, popularity=5):
    return {"id": name, "name": name.upper(), "popularity": popularity, "uri": f"u:{name}",
            "album": {"album_type": "single"}, "artists": [{"id": a, "name": a.upper()} for a in artists]}


def listing(*ids):
    entries = [{"id": i, "name": f"n-{i}", "description": "one\ntwo", "snapshot_id": "s",
                "tracks": {"href": f"h-{i}", "total": 3}} for i in ids]
    return json.dumps({"playlists": {"next": None, "total": len(ids), "items": entries}})


def document(playlist, tracks, followers=0, next_url=None):
    items = [{"added_at": "2024", "is_local": False, "track": t} for t in tracks]
    return json.dumps({"id": playlist, "followers": {"total": followers}, "tracks": {"next": next_url, "items": items}})


def test_tables_of_small_crawls(spark, scratch):
    pages = [(1, "c", 0, 200, AT, listing("p", "empty", "p")), (2, "c", 0, 200, AT, listing("q")),
             (3, "c", 0, 200, AT, listing("r"))]
    docs = [
        # A playlist listed twice, with a missing track and a track without artists; its row landed twice.
        *2 * [(1, "p", 200, AT, document("p", [track("t", ["a", "b"]), None, track("solo", [])], 7))],
        (1, "empty", 200, AT, document("empty", [])),
        # Two versions of one track, and a page that never landed: both crawls are rejected.
        (2, "q", 200, AT, document("q", [track("t", ["a"], 1), track("t", ["a"], 2)])),
        (3, "r", 200, AT, document("r", [track("t", ["a"])], 0, "https://api.test/r?offset=100&limit=100")),
    ]
    for name, rows in ((src.LISTING_PAGES, pages), (src.PLAYLIST_DOCS, docs), (src.ITEM_PAGES, [])):
        spark.createDataFrame(rows, src.ENVELOPES[name]).write.parquet(f"{scratch}/{name}.parquet")

    # The job's answer, twice: a second run replaces the tables and leaves nothing of the decoded responses behind.
    counts = {(1, "c", True, 3, 3, 3, 7, 9, 3), (2, "c", False, *6 * [None]), (3, "c", False, *6 * [None])}
    for _ in range(2):
        assert set(map(tuple, playlists.playlist_pipeline(spark, scratch, f"{scratch}/out").collect())) == counts
        assert os.listdir(work_dir(spark, "landed").removeprefix("file:")) == []
    with playlists.accepted_crawl_tables(spark, scratch) as (_, tables):
        schemas = {name: df.schema for name, df in tables.items()}
    written = csv_sink.read_tables(spark, schemas, f"{scratch}/out")
    got = {name: Counter(map(tuple, df.collect())) for name, df in written.items()}

    def entry(i):
        return (1, i, "onetwo", f"n-{i}", "s", f"h-{i}", 3)

    assert got["category_playlist_records"] == {entry("p"): 2, entry("empty"): 1}
    assert got["playlist_records"] == {(1, "p", 7): 2, (1, "empty", 0): 1}
    assert got["tracks_records"] == {(1, "t", "single", "T", 5, "u:t"): 1, (1, "solo", "single", "SOLO", 5, "u:solo"): 1,
                                     (1, None, None, None, None, None): 1}
    assert got["playlist_track_id_records"] == {(1, "p", "2024", "t"): 2, (1, "p", "2024", "solo"): 2,
                                                (1, "p", "2024", None): 2, (1, "empty", None, None): 1}
    assert got["track_artist_id_records"] == {(1, "a", "t"): 2, (1, "b", "t"): 2, (1, None, "solo"): 2, (1, None, None): 3}
    assert got["artists_records"] == {(1, "a", "A"): 1, (1, "b", "B"): 1, (1, None, None): 1}

    # Only the crawl that was accepted is tested; (rows tested, rows failed) by table and test.
    tested = {tuple(r[:3]): tuple(r[3:]) for r in validity.playlist_tables_validity(spark, scratch).collect()}
    assert tested == {
        (1, "category_playlist_records", "unique_id"): (3, 2), (1, "category_playlist_records", "filled_id"): (3, 0),
        (1, "playlist_records", "unique_id"): (3, 2), (1, "playlist_records", "filled_id"): (3, 0),
        (1, "tracks_records", "unique_id"): (3, 0), (1, "tracks_records", "filled_id"): (3, 1),
        (1, "artists_records", "unique_id"): (3, 0), (1, "artists_records", "filled_id"): (3, 1),
        (1, "playlist_track_id_records", "known_playlist"): (7, 0), (1, "playlist_track_id_records", "known_track"): (7, 0),
        (1, "track_artist_id_records", "known_track"): (9, 0), (1, "track_artist_id_records", "known_artist"): (9, 0),
    }


def test_current_views_of_small_crawls(spark, scratch):
    def at(day):
        return AT + dt.timedelta(days=day)

    # Crawl 2 is the newest accepted one of category c, crawl 3 has a failed response, and crawl 4 is older than all.
    pages = [(1, "c", 0, 200, at(1), listing("p", "q")), (2, "c", 0, 200, at(2), listing("p")), (3, "c", 0, 200, at(3), listing("p", "q")),
             (4, "d", 0, 200, at(0), listing("r"))]
    docs = [(1, "p", 200, at(1), document("p", [track("t1", ["a"]), track("t2", ["a"])])), (1, "q", 200, at(1), document("q", [track("t3", [])])),
            (2, "p", 200, at(2), document("p", [None, track("t1", ["a"], 9)])), (3, "p", 200, at(3), document("p", [track("t9", ["a"])])),
            (3, "q", 500, at(3), '{"error": {"status": 500}}'), (4, "r", 200, at(0), document("r", [track("t2", ["a"], 1)]))]
    for name, rows in ((src.LISTING_PAGES, pages), (src.PLAYLIST_DOCS, docs), (src.ITEM_PAGES, [])):
        spark.createDataFrame(rows, src.ENVELOPES[name]).write.parquet(f"{scratch}/{name}.parquet")

    def rows(job):
        return Counter(map(tuple, job(spark, scratch).collect()))

    assert rows(crawls.current_playlist_tracks) == Counter([
        ("p", 2, 0, "2024", None), ("p", 2, 1, "2024", "t1"), ("q", 1, 0, "2024", "t3"), ("r", 4, 0, "2024", "t2")])
    assert rows(crawls.current_tracks) == Counter([
        ("t1", 2, "single", "T1", 9, "u:t1"), ("t2", 1, "single", "T2", 5, "u:t2"), ("t3", 1, "single", "T3", 5, "u:t3")])
    assert rows(crawls.current_category_playlists) == Counter([
        ("c", 2, "p", "n-p", "s", "onetwo", 3), ("d", 4, "r", "n-r", "s", "onetwo", 3)])


def test_tables_are_replaced_together(spark, scratch):
    def tables(n, broken=False):
        rows = spark.range(n)
        return {"a": rows, "b": rows.select(F.when(F.lit(broken), F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))}

    def sizes():
        return [df.count() for df in csv_sink.read_tables(spark, {"a": "id long", "b": "id long"}, scratch).values()]

    csv_sink.write_tables(spark, tables(3), scratch)
    assert sizes() == [3, 3]
    with pytest.raises(Exception, match="stopped"):
        csv_sink.write_tables(spark, tables(5, broken=True), scratch)
    assert sizes() == [3, 3]
    for n in (4, 6):
        csv_sink.write_tables(spark, tables(n), scratch)
        assert sizes() == [n, n]


def test_validity_finds_broken_links(spark):
    def table(rows, columns):
        return spark.createDataFrame(rows, f"crawl_id long, {columns}")

    tables = {
        "category_playlist_records": table([(1, "p")], "id string"),
        "playlist_records": table([(1, "p"), (2, "q")], "id string"),
        "tracks_records": table([(1, "t"), (1, "t"), (1, "T")], "id string"),
        "artists_records": table([(1, None), (1, None)], "id string"),
        # q is a playlist of another crawl, and no track has a NULL id.
        "playlist_track_id_records": table([(1, "p", "t"), (1, "q", None), (1, "q", "T")], "playlist_id string, track_id string"),
        "track_artist_id_records": table([(1, None, "t"), (1, "a", "x")], "artist_id string, track_id string"),
    }
    crawls = spark.createDataFrame([(1,), (3,)], "crawl_id long")
    got = {tuple(r[:3]): tuple(r[3:]) for r in validity.check_tables(tables, crawls).collect()}
    assert len(got) == 24 and all(v == (0, 0) for k, v in got.items() if k[0] == 3)
    assert {k[1:]: v for k, v in got.items() if k[0] == 1 and v[1]} == {
        ("tracks_records", "unique_id"): (3, 2), ("artists_records", "unique_id"): (2, 2),
        ("artists_records", "filled_id"): (2, 2), ("playlist_track_id_records", "known_playlist"): (3, 2),
        ("playlist_track_id_records", "known_track"): (3, 1), ("track_artist_id_records", "known_track"): (2, 1),
        ("track_artist_id_records", "known_artist"): (2, 1),
    }
