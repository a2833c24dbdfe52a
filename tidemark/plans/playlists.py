"""The playlist job: landed responses of each crawl to six flat, validated tables.

A crawl is accepted when all its responses succeeded, its listing and each
playlist's pages form complete chains, every listed playlist has a document,
and no track id (NULL included) carries two different track rows. Each crawl is
judged on its own; only accepted crawls reach the output:

* ``category_playlist_records``: one row per listing entry, line feeds removed
  from the description;
* ``playlist_records``: follower count per listing entry;
* ``tracks_records``: distinct tracks, one row per id;
* ``playlist_track_id_records``: playlist-to-track links per entry and item;
* ``track_artist_id_records``: track-to-artist links per entry, item and credit;
* ``artists_records``: distinct (id, name) pairs.

A playlist listed twice is assembled once and its rows are repeated by its
listing multiplicity afterwards, so duplicated sides are never joined against
each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip_newlines
from tidemark.plans import landed as L
from tidemark.session import path_tag, work_dir
from tidemark.sources import csv_sink
from tidemark.sources import landed as src

TABLE_NAMES = ("category_playlist_records", "playlist_records", "tracks_records",
               "playlist_track_id_records", "track_artist_id_records", "artists_records")


def all_crawls(landed: L.Landed) -> DataFrame:
    """Every crawl seen in any landed table, with the category of its listing pages."""
    listing = landed.listing.groupBy("crawl_id").agg(F.min("category_id").alias("category_id"))
    ids = (landed.listing.select("crawl_id").unionByName(landed.docs.select("crawl_id"))
                 .unionByName(landed.pages.select("crawl_id")).distinct())
    return ids.join(listing, "crawl_id", "left")


def crawl_violations(landed: L.Landed, items: DataFrame) -> DataFrame:
    """Every reason a crawl is rejected, one row per crawl and finding."""
    cols = ["crawl_id", "check_name", "source", "playlist_id", "page_offset", "track_id"]
    none_str = F.lit(None).cast("string")
    none_int = F.lit(None).cast("int")
    failed = L.failed_responses(landed).select(
        "crawl_id", F.lit("failed_response").alias("check_name"), "source", "playlist_id", "page_offset",
        none_str.alias("track_id"))
    problems = L.chain_problems(landed)
    check = (F.when(F.col("kind") == "missing", "missing_page")
              .when(F.col("kind") == "unreachable", "extra_page").otherwise("bad_cursor"))
    chains = problems.select("crawl_id", check.alias("check_name"), "source", "playlist_id", "page_offset",
                             none_str.alias("track_id"))
    listed = L.listing_entries(landed.listing).select("crawl_id", "playlist_id").distinct()
    any_doc = landed.docs.select("crawl_id", "playlist_id").distinct()
    missing_docs = listed.join(any_doc, ["crawl_id", "playlist_id"], "left_anti").select(
        "crawl_id", F.lit("missing_document").alias("check_name"), F.lit(L.DOC_SOURCE).alias("source"),
        "playlist_id", none_int.alias("page_offset"), none_str.alias("track_id"))
    conflicts = L.track_conflicts(items).select(
        "crawl_id", F.lit("track_conflict").alias("check_name"), F.lit("tracks").alias("source"),
        none_str.alias("playlist_id"), none_int.alias("page_offset"), "track_id")
    return failed.unionByName(chains).unionByName(missing_docs).unionByName(conflicts).select(*cols)


def accepted_crawls(landed: L.Landed, items: DataFrame) -> DataFrame:
    """``crawl_id, category_id, accepted`` for every crawl."""
    rejected = crawl_violations(landed, items).select("crawl_id").distinct().withColumn("_bad", F.lit(True))
    return (all_crawls(landed).join(rejected, "crawl_id", "left")
                              .select("crawl_id", "category_id", F.col("_bad").isNull().alias("accepted")))


def build_tables(landed: L.Landed, items: DataFrame, accepted: DataFrame) -> dict[str, DataFrame]:
    """The six tables for the accepted crawls in ``accepted`` (``crawl_id`` rows)."""
    keep = accepted.select("crawl_id")
    entries = L.listing_entries(landed.listing).join(keep, "crawl_id", "left_semi")
    multiplicity = entries.groupBy("crawl_id", "playlist_id").agg(F.count(F.lit(1)).alias("_times"))
    listed_items = items.join(multiplicity, ["crawl_id", "playlist_id"], "inner")
    repeat = F.explode(F.sequence(F.lit(1), F.col("_times")))

    category_playlists = entries.select(
        "crawl_id", F.col("playlist_id").alias("id"), strip_newlines("description").alias("description"),
        "name", "snapshot_id", "tracks_url", "total_tracks")
    followers = (src.ok(landed.docs).join(keep, "crawl_id", "left_semi")
                    .select("crawl_id", "playlist_id", F.col("doc.followers.total").alias("followers")))
    playlists = (entries.select("crawl_id", "playlist_id")
                        .join(followers, ["crawl_id", "playlist_id"], "inner")
                        .select("crawl_id", F.col("playlist_id").alias("id"), "followers"))
    tracks = L.track_rows(listed_items).distinct().select("crawl_id", "id", "album_type", "name",
                                                          "popularity", "uri")
    playlist_tracks = (listed_items.select("crawl_id", "playlist_id", F.col("added_at").alias("playlist_added_at"),
                                           F.col("track.id").alias("track_id"), repeat.alias("_copy"))
                                   .drop("_copy"))
    credits = L.item_artists(listed_items.drop("_times")).join(multiplicity, ["crawl_id", "playlist_id"], "inner")
    track_artists = credits.select("crawl_id", "artist_id", "track_id", repeat.alias("_copy")).drop("_copy")
    artists = credits.select("crawl_id", F.col("artist_id").alias("id"),
                             F.col("artist_name").alias("name")).distinct()
    return {
        "category_playlist_records": category_playlists,
        "playlist_records": playlists,
        "tracks_records": tracks,
        "playlist_track_id_records": playlist_tracks,
        "track_artist_id_records": track_artists,
        "artists_records": artists,
    }


@contextmanager
def accepted_crawl_tables(spark: SparkSession, base: str) -> Iterator[tuple[DataFrame, dict[str, DataFrame]]]:
    """The accepted crawls under ``base``, one row each, and their six tables, which can be read inside the block."""
    with L.Landed.read(spark, base).settled() as landed:
        items = L.assembled_items(landed.docs, landed.pages)
        # One row per crawl, kept because each table filters by it more than once.
        ok = accepted_crawls(landed, items).where("accepted").checkpoint(eager=True)
        yield ok, build_tables(landed, items, ok)


def accepted_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the six tables for every accepted crawl under ``base``."""
    with accepted_crawl_tables(spark, base) as (_, tables):
        return tables[name].checkpoint(eager=True)


def playlist_pipeline(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Build, check and write the six tables for every accepted crawl.

    The checks run as an action before the first write, so a rejected crawl
    writes nothing. The six tables replace earlier ones together: until all are
    written, ``csv_sink.read_tables`` gives the earlier ones. Returns per
    crawl: category, accepted, and the row count written to each table (read
    back from the files), NULL when rejected.
    """
    with L.Landed.read(spark, base).settled() as landed:
        items = L.assembled_items(landed.docs, landed.pages)
        result = verdict = accepted_crawls(landed, items).checkpoint(eager=True)
        tables = build_tables(landed, items, verdict.where("accepted"))
        csv_sink.write_tables(spark, tables, out_dir)
        written = csv_sink.read_tables(spark, {name: df.schema for name, df in tables.items()}, out_dir)
    for name in TABLE_NAMES:
        counts = written[name].groupBy("crawl_id").agg(F.count(F.lit(1)).alias(name))
        result = result.join(counts, "crawl_id", "left")
    rows = {name: F.when(F.col("accepted"), F.coalesce(F.col(name), F.lit(0))).cast("bigint")
            for name in TABLE_NAMES}
    return result.select(
        "crawl_id", "category_id", "accepted",
        rows["category_playlist_records"].alias("category_playlist_rows"),
        rows["playlist_records"].alias("playlist_rows"),
        rows["tracks_records"].alias("track_rows"),
        rows["playlist_track_id_records"].alias("playlist_track_rows"),
        rows["track_artist_id_records"].alias("track_artist_rows"),
        rows["artists_records"].alias("artist_rows")).checkpoint(eager=True)


# --------------------------------------------------------------------------- jobs over a folder

def playlist_tables(spark: SparkSession, base: str) -> DataFrame:
    """Run the playlist job over ``base``, writing under the session's shared work folder."""
    out_dir = work_dir(spark, "playlist_tables", path_tag(base))
    return playlist_pipeline(spark, base, out_dir)


def crawl_violations_job(spark: SparkSession, base: str) -> DataFrame:
    """Every reason a crawl is rejected."""
    with L.Landed.read(spark, base).settled() as landed:
        return crawl_violations(landed, L.assembled_items(landed.docs, landed.pages)).checkpoint(eager=True)


def category_playlist_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per listing entry of each accepted crawl, line feeds removed from descriptions."""
    return accepted_table(spark, base, "category_playlist_records")


def playlist_records(spark: SparkSession, base: str) -> DataFrame:
    """Follower count of every listed playlist per listing entry of each accepted crawl."""
    return accepted_table(spark, base, "playlist_records")


def tracks_records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tracks of the listed playlists of each accepted crawl."""
    return accepted_table(spark, base, "tracks_records")


def playlist_track_id_records(spark: SparkSession, base: str) -> DataFrame:
    """Playlist-to-track links per listing entry and item of each accepted crawl."""
    return accepted_table(spark, base, "playlist_track_id_records")


def track_artist_id_records(spark: SparkSession, base: str) -> DataFrame:
    """Track-to-artist links per listing entry, item and credit of each accepted crawl."""
    return accepted_table(spark, base, "track_artist_id_records")


def artists_records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (id, name) artists of each accepted crawl."""
    return accepted_table(spark, base, "artists_records")
