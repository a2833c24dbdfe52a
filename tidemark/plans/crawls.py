"""Crawl analytics: timing, listing history and upserted current views.

A crawl's time is the least ``fetched_at`` of its listing pages; crawls of a
category are ordered by that time, ties by ``crawl_id``. Crawl-level tables
have one row per crawl, so windows over them are cheap; per-playlist and
per-track comparisons between consecutive crawls are joins keyed by
(crawl, id), never per-group collections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import seconds_between
from tidemark.functions.text import strip_newlines
from tidemark.plans import landed as L
from tidemark.plans import playlists as P
from tidemark.plans.commerce import orders_latest_snapshot
from tidemark.session import ensure_checkpoint_dir, path_tag, work_dir
from tidemark.sources import landed as src
from tidemark.sources.keyed_table import KeyedTable


def crawl_times(listing: DataFrame) -> DataFrame:
    """``crawl_id, category_id, crawl_time, previous_crawl_id`` for every crawl with listing pages."""
    crawls = listing.groupBy("crawl_id").agg(F.min("category_id").alias("category_id"),
                                            F.min("fetched_at").alias("crawl_time"))
    w = Window.partitionBy("category_id").orderBy("crawl_time", "crawl_id")
    return crawls.withColumn("previous_crawl_id", F.lag("crawl_id").over(w))


def crawl_starts(landed: L.Landed) -> DataFrame:
    """Least ``fetched_at`` of each crawl over all three tables."""
    rows = (landed.listing.select("crawl_id", "fetched_at").unionByName(landed.docs.select("crawl_id", "fetched_at"))
                  .unionByName(landed.pages.select("crawl_id", "fetched_at")))
    return rows.groupBy("crawl_id").agg(F.min("fetched_at").alias("started_at"))


def crawl_item_latency(spark: SparkSession, base: str) -> DataFrame:
    """Seconds between a crawl's start and the arrival of each of its landed rows."""
    landed = L.Landed.read(spark, base)
    facts = L.page_facts(landed).drop("next_url", "error_message", "category_id")
    starts = crawl_starts(landed)
    return (facts.join(starts, "crawl_id", "inner")
                 .select("source", "crawl_id", "playlist_id", F.col("page_offset").cast("int"), "http_status",
                         seconds_between("started_at", "fetched_at").alias("seconds_after_start")))


def listing_position_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each listed playlist's position per crawl and how far it moved since the category's previous crawl."""
    listing = src.listing_pages(spark, base)
    times = crawl_times(listing).select("crawl_id", "category_id", "previous_crawl_id")
    pos = (L.listing_entries(listing).groupBy("crawl_id", "playlist_id")
                                     .agg(F.min("entry_position").alias("entry_position")))
    prev = pos.select(F.col("crawl_id").alias("previous_crawl_id"), "playlist_id",
                      F.col("entry_position").alias("previous_position"))
    out = (pos.join(times, "crawl_id", "left")
              .join(prev, ["previous_crawl_id", "playlist_id"], "left"))
    return out.select("crawl_id", "playlist_id", "category_id", F.col("entry_position").cast("int"),
                      F.col("previous_position").cast("int"),
                      (F.col("previous_position") - F.col("entry_position")).cast("int").alias("moved"))


def unchanged_playlists(spark: SparkSession, base: str) -> DataFrame:
    """Listed playlists whose snapshot id equals the one listed in the category's previous crawl."""
    listing = src.listing_pages(spark, base)
    times = crawl_times(listing).where(F.col("previous_crawl_id").isNotNull()).select(
        "crawl_id", "category_id", "previous_crawl_id")
    listed = L.listing_entries(listing).select("crawl_id", "playlist_id", "snapshot_id").distinct()
    prev = listed.select(F.col("crawl_id").alias("previous_crawl_id"), "playlist_id",
                         F.col("snapshot_id").alias("_prev_snapshot"))
    out = (listed.where(F.col("snapshot_id").isNotNull()).join(times, "crawl_id", "inner")
                 .join(prev, ["previous_crawl_id", "playlist_id"], "inner")
                 .where(F.col("snapshot_id") == F.col("_prev_snapshot")))
    return out.select("crawl_id", "playlist_id", "category_id", "previous_crawl_id", "snapshot_id").distinct()


def category_listing_history(spark: SparkSession, base: str) -> DataFrame:
    """Playlists listed per crawl and the change in the listed set since the category's previous crawl."""
    listing = src.listing_pages(spark, base)
    ok = src.ok(listing)
    times = crawl_times(listing)
    entries = L.listing_entries(listing)
    counts = entries.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("entries"),
                                             F.countDistinct("playlist_id").alias("playlists"))
    first_total = (ok.where(F.col("page_offset") == 0)
                     .groupBy("crawl_id").agg(F.max("doc.playlists.total").alias("reported_total")))
    listed = entries.select("crawl_id", "playlist_id").where(F.col("playlist_id").isNotNull()).distinct()
    pairs = times.where(F.col("previous_crawl_id").isNotNull()).select("crawl_id", "previous_crawl_id")
    now = listed.join(pairs, "crawl_id")
    before = listed.select(F.col("crawl_id").alias("previous_crawl_id"), "playlist_id").join(pairs, "previous_crawl_id")
    added = (now.join(before, ["crawl_id", "previous_crawl_id", "playlist_id"], "left_anti")
                .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("_added")))
    removed = (before.join(now, ["crawl_id", "previous_crawl_id", "playlist_id"], "left_anti")
                     .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("_removed")))
    crawls_ok = ok.select("crawl_id").distinct()
    out = (crawls_ok.join(times, "crawl_id", "inner").join(counts, "crawl_id", "left")
                    .join(first_total, "crawl_id", "left").join(added, "crawl_id", "left")
                    .join(removed, "crawl_id", "left"))
    has_prev = F.col("previous_crawl_id").isNotNull()
    return out.select("crawl_id", "category_id", "crawl_time",
                      F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                      F.coalesce("playlists", F.lit(0)).cast("bigint").alias("playlists"),
                      "reported_total",
                      F.when(has_prev, F.coalesce("_added", F.lit(0))).cast("bigint").alias("added"),
                      F.when(has_prev, F.coalesce("_removed", F.lit(0))).cast("bigint").alias("removed"))


def playlist_follower_history(spark: SparkSession, base: str) -> DataFrame:
    """Followers of each playlist at every fetch and the change since its previous fetch."""
    docs = src.ok(src.playlist_docs(spark, base)).select(
        "playlist_id", "crawl_id", "fetched_at", F.col("doc.followers.total").alias("followers"))
    w = Window.partitionBy("playlist_id").orderBy("fetched_at", "crawl_id")
    prev = F.lag("followers").over(w)
    return docs.select("playlist_id", "crawl_id", "fetched_at", "followers", prev.alias("previous_followers"),
                       (F.col("followers") - prev).alias("follower_change"))


def track_popularity_history(spark: SparkSession, base: str) -> DataFrame:
    """Popularity of each track per crawl, with its maximum in the track's previous crawl."""
    landed = L.Landed.read(spark, base)
    times = crawl_times(landed.listing).select("crawl_id", "crawl_time")
    items = L.landed_items(landed.docs, landed.pages).where(F.col("track.id").isNotNull())
    per = (items.groupBy(F.col("track.id").alias("track_id"), "crawl_id")
                .agg(F.min("track.popularity").alias("min_popularity"),
                     F.max("track.popularity").alias("max_popularity"),
                     F.count(F.lit(1)).alias("occurrences")))
    per = per.join(times, "crawl_id", "left")
    w = Window.partitionBy("track_id").orderBy(F.col("crawl_time").asc_nulls_first(), "crawl_id")
    return per.select("track_id", "crawl_id", "crawl_time", "min_popularity", "max_popularity", "occurrences",
                      F.lag("max_popularity").over(w).alias("previous_max"))


def popularity_at(additions: DataFrame, readings: DataFrame) -> DataFrame:
    """``additions`` with the last popularity read at or before ``added_at``, and the last one of all.

    ``readings``: track_id, crawl_time, crawl_id, popularity, none of them null.
    A track has one reading per crawl, so its readings travel as one sorted
    array, and each addition looks up its time there. Both sides are shuffled
    once, and a track on very many playlists can be split over tasks.
    """
    known = readings.groupBy("track_id").agg(
        F.sort_array(F.collect_list(F.struct("crawl_time", "crawl_id", "popularity"))).alias("read"))
    until_then = F.filter("read", lambda reading: reading["crawl_time"] <= F.col("added_at"))
    return additions.join(known, "track_id", "left").select(
        *additions.columns, F.try_element_at(until_then, F.lit(-1))["popularity"].alias("popularity_then"),
        F.try_element_at("read", F.lit(-1))["popularity"].alias("popularity_now"))


def track_popularity_when_added(spark: SparkSession, base: str) -> DataFrame:
    """How popular each track was when a playlist added it, and how popular it is now."""
    landed = L.Landed.read(spark, base)
    added_at = F.col("added_at").try_cast("timestamp_ntz").alias("added_at")
    additions = (L.landed_items(landed.docs, landed.pages).select("playlist_id", F.col("track.id").alias("track_id"), added_at)
                  .where("track_id IS NOT NULL AND added_at IS NOT NULL").distinct())
    readings = track_popularity_history(spark, base).select("track_id", "crawl_time", "crawl_id", F.col("max_popularity").alias("popularity"))
    return popularity_at(additions, readings.where("crawl_time IS NOT NULL AND popularity IS NOT NULL"))


def playlist_track_changes(spark: SparkSession, base: str) -> DataFrame:
    """Tracks added to or removed from each playlist between consecutive fetches of it."""
    landed = L.Landed.read(spark, base)
    docs = src.ok(landed.docs).select("playlist_id", "crawl_id", "fetched_at")
    w = Window.partitionBy("playlist_id").orderBy("fetched_at", "crawl_id")
    fetches = (docs.withColumn("previous_crawl_id", F.lag("crawl_id").over(w))
                   .where(F.col("previous_crawl_id").isNotNull())
                   .select("playlist_id", "crawl_id", "previous_crawl_id"))
    sets = (L.assembled_items(landed.docs, landed.pages)
            .select("playlist_id", "crawl_id", F.col("track.id").alias("track_id"))
            .where(F.col("track_id").isNotNull()).distinct())
    now = sets.join(fetches, ["playlist_id", "crawl_id"]).withColumn("_now", F.lit(True))
    before = (sets.withColumnRenamed("crawl_id", "previous_crawl_id")
                  .join(fetches, ["playlist_id", "previous_crawl_id"]).withColumn("_before", F.lit(True)))
    keys = ["playlist_id", "crawl_id", "previous_crawl_id", "track_id"]
    both = now.join(before, keys, "full_outer")
    changed = both.where(F.col("_now").isNull() | F.col("_before").isNull())
    return changed.select("playlist_id", "crawl_id", "previous_crawl_id", "track_id",
                          F.when(F.col("_now"), F.lit("added")).otherwise(F.lit("removed")).alias("change_kind"))


# --------------------------------------------------------------------------- upserted current views
#
# Each view is a keyed table under the session's shared work folder. The rows of
# every accepted crawl are merged in, each carrying its crawl time, so a newer
# accepted crawl overwrites (tracks) or replaces (playlists, categories) the
# rows of its keys, whatever the order in which crawls are merged.

def _accepted_with_time(landed: L.Landed, items: DataFrame) -> DataFrame:
    verdict = P.accepted_crawls(landed, items).where("accepted").select("crawl_id")
    times = crawl_times(landed.listing).select("crawl_id", "crawl_time")
    return verdict.join(times, "crawl_id", "inner")


def playlist_track_updates(landed: L.Landed) -> DataFrame:
    """Playlist-to-track links of every accepted crawl that listed the playlist, with its crawl time."""
    items = L.assembled_items(landed.docs, landed.pages)
    accepted = _accepted_with_time(landed, items)
    listed = (L.listing_entries(landed.listing).select("crawl_id", "playlist_id").distinct()
               .join(accepted, "crawl_id", "inner"))
    return (items.join(listed, ["crawl_id", "playlist_id"], "inner")
                 .select("playlist_id", "crawl_id", "item_position",
                         F.col("added_at").alias("playlist_added_at"), F.col("track.id").alias("track_id"),
                         "crawl_time"))


def track_updates(landed: L.Landed) -> DataFrame:
    """Each track id's row in every accepted crawl holding it, with the crawl time."""
    items = L.assembled_items(landed.docs, landed.pages)
    accepted = _accepted_with_time(landed, items)
    tracks = (L.track_rows(items).where(F.col("id").isNotNull()).distinct()
              .join(accepted, "crawl_id", "inner"))
    return tracks.select("id", "crawl_id", "album_type", "name", "popularity", "uri", "crawl_time")


def category_playlist_updates(landed: L.Landed) -> DataFrame:
    """Listing entries of every accepted crawl with its category and crawl time."""
    items = L.assembled_items(landed.docs, landed.pages)
    accepted = _accepted_with_time(landed, items)
    cats = crawl_times(landed.listing).select("crawl_id", "category_id")
    entries = L.listing_entries(landed.listing).drop("category_id")
    return (entries.join(accepted.join(cats, "crawl_id"), "crawl_id", "inner")
                   .select("category_id", "crawl_id", F.col("playlist_id").alias("id"), "name", "snapshot_id",
                           strip_newlines("description").alias("description"), "total_tracks", "crawl_time"))


CURRENT_VIEWS = {
    # name: (keys, merge rule, update builder)
    "current_playlist_tracks": (["playlist_id"], "group", playlist_track_updates),
    "current_tracks": (["id"], "row", track_updates),
    "current_category_playlists": (["category_id"], "group", category_playlist_updates),
}


def current_view(spark: SparkSession, name: str, table_path: str, landed: L.Landed) -> DataFrame:
    """Merge the accepted crawls of ``landed`` into the keyed table at ``table_path`` and read it back."""
    keys, rule, updates = CURRENT_VIEWS[name]
    table = KeyedTable(spark, table_path, keys, ["crawl_time", "crawl_id"], rule=rule)
    return table.upsert(updates(landed)).drop("crawl_time")


def landed_requests(landed: L.Landed) -> DataFrame:
    """``crawl_id, requests``: how many responses of each crawl have landed, copies counted once."""
    ids = [part.select("crawl_id") for part in (landed.listing, landed.docs, landed.pages)]
    return ids[0].unionByName(ids[1]).unionByName(ids[2]).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("requests"))


def refresh_current_views(landed: L.Landed, folder: str, names: tuple[str, ...] = tuple(CURRENT_VIEWS)) -> None:
    """Merge into the named views below ``folder`` the crawls that landed, or grew, since their last refresh.

    ``<folder>/merged`` lists the crawls each view has seen. It is written
    last: after a stop the same crawls are merged once more, which changes
    nothing. Run one refresh of a folder at a time.
    """
    spark = landed.listing.sparkSession
    ensure_checkpoint_dir(spark)
    merged = KeyedTable(spark, f"{folder}/merged", ["crawl_id", "view"], ["requests"], buckets=4)
    views = F.explode(F.array(*[F.lit(name) for name in names])).alias("view")
    pending = merged.newer_rows(landed_requests(landed).select("crawl_id", views, "requests")).checkpoint(eager=True)
    if pending.isEmpty():
        return
    crawls = pending.select("crawl_id").distinct()
    fresh = L.Landed(*[part.join(crawls, "crawl_id", "left_semi") for part in (landed.listing, landed.docs, landed.pages)])
    with fresh.settled() as decoded:
        for name in names:
            current_view(spark, name, f"{folder}/{name}", decoded)
    merged.upsert(pending)


def _views_folder(spark: SparkSession, base: str) -> str:
    return work_dir(spark, "current", path_tag(base))


def _view_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A current view as kept, with the time of the crawl that each row comes from."""
    keys, rule, updates = CURRENT_VIEWS[name]
    rows = KeyedTable(spark, f"{folder}/{name}", keys, ["crawl_time", "crawl_id"], rule=rule).read()
    return updates(L.Landed.empty(spark)) if rows is None else rows


def _current_job(spark: SparkSession, base: str, name: str) -> DataFrame:
    folder = _views_folder(spark, base)
    refresh_current_views(L.Landed.read(spark, base), folder, (name,))
    return _view_table(spark, folder, name).drop("crawl_time")


def current_tables_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bring the order snapshot and the three current views up to date; how large and how recent each is now.

    Crawls and order extracts merged before are not merged again, and a run
    with nothing new writes no table. Superseded versions stay on disk until
    the owner of the folder removes them.
    """
    folder = _views_folder(spark, base)
    refresh_current_views(L.Landed.read(spark, base), folder)
    tables = [("orders_latest_snapshot", orders_latest_snapshot(spark, base), "order_id", "extracted_at")]
    tables += [(name, _view_table(spark, folder, name), keys[0], "crawl_time")
               for name, (keys, _, _) in CURRENT_VIEWS.items()]
    sizes = [rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct(key).alias("key_count"), F.max(time).alias("latest_at"))
             for name, rows, key, time in tables]
    return reduce(DataFrame.unionByName, sizes)


def current_playlist_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Upserted current track list of every playlist, from its latest accepted crawl."""
    return _current_job(spark, base, "current_playlist_tracks")


def current_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Upserted current track catalogue, one row per track id."""
    return _current_job(spark, base, "current_tracks")


def current_category_playlists(spark: SparkSession, base: str) -> DataFrame:
    """Upserted current playlist records of each category's latest accepted crawl."""
    return _current_job(spark, base, "current_category_playlists")
