"""Decoding and checking landed API responses.

The reads here are shared by the playlist tables and the crawl analytics:

* listing entries: one row per playlist entry of every successful listing page;
* assembled items: a playlist's first page (inside its document) followed by its
  continuation pages, each item at ``page offset + index``; a playlist with no
  items at all keeps one placeholder row with a NULL item;
* item artists: one row per artist credit of an item, NULL credits kept;
* cursors, failures, duplicate deliveries and broken page chains.

Items are produced by exploding each page where it lies, never by gathering a
playlist's pages into one array, so a very long playlist is spread over as many
tasks as its pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cursors import next_limit, next_offset
from tidemark.operators.chains import complete_chains, reachable_offsets
from tidemark.operators.nested import flatten_struct
from tidemark.session import ensure_checkpoint_dir, scratch_folder
from tidemark.sources import landed as src

LISTING_SOURCE = src.LISTING_PAGES
DOC_SOURCE = src.PLAYLIST_DOCS
PAGE_SOURCE = src.ITEM_PAGES


@dataclass
class Landed:
    """The three landed tables, each request once, bodies decoded into ``doc``."""

    listing: DataFrame
    docs: DataFrame
    pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "Landed":
        return cls(src.listing_pages(spark, base), src.playlist_docs(spark, base), src.item_pages(spark, base))

    @classmethod
    def empty(cls, spark: SparkSession) -> "Landed":
        """No responses, in the same columns."""
        return cls(*[src.decode(spark.createDataFrame([], src.ENVELOPES[table]), table)
                     for table in (LISTING_SOURCE, DOC_SOURCE, PAGE_SOURCE)])

    @contextmanager
    def settled(self) -> Iterator["Landed"]:
        """Decode everything once: the rows are written to the shared work folder and read from there.

        Jobs that use the tables several times then read only the columns and
        nested fields that each step needs, and a lost executor costs no
        decoding. The rows are removed when the block ends, so results must be
        written or checkpointed inside it.
        """
        spark = self.listing.sparkSession
        with scratch_folder(spark, "landed") as folder:
            def keep(df: DataFrame, table: str) -> DataFrame:
                df.write.parquet(f"{folder}/{table}")
                return spark.read.schema(df.schema).parquet(f"{folder}/{table}")

            yield Landed(keep(self.listing, LISTING_SOURCE), keep(self.docs, DOC_SOURCE), keep(self.pages, PAGE_SOURCE))


# --------------------------------------------------------------------------- entries and items

def listing_entries(listing: DataFrame) -> DataFrame:
    """One row per element of ``playlists.items`` of every 200 listing page, with its position."""
    ok = src.ok(listing)
    exploded = ok.select("crawl_id", "category_id", "page_offset", "fetched_at",
                         F.posexplode("doc.playlists.items").alias("_pos", "e"))
    return exploded.select(
        "crawl_id", "category_id",
        (F.col("page_offset") + F.col("_pos")).cast("int").alias("entry_position"),
        F.col("e.id").alias("playlist_id"), F.col("e.name").alias("name"),
        F.col("e.description").alias("description"), F.col("e.snapshot_id").alias("snapshot_id"),
        F.col("e.tracks.href").alias("tracks_url"), F.col("e.tracks.total").alias("total_tracks"),
        "fetched_at")


def landed_items(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Every item of every 200 document and 200 item page, dated by its row's ``fetched_at``.

    ``crawl_id, playlist_id, item_position, fetched_at, added_at, is_local, track``.
    """
    first = (src.ok(docs)
             .select("crawl_id", "playlist_id", "fetched_at",
                     F.posexplode("doc.tracks.items").alias("item_position", "item")))
    rest = (src.ok(pages)
            .select("crawl_id", "playlist_id", "fetched_at", "page_offset",
                    F.posexplode("doc.items").alias("_pos", "item"))
            .select("crawl_id", "playlist_id", "fetched_at",
                    (F.col("page_offset") + F.col("_pos")).alias("item_position"), "item"))
    return _item_columns(first.unionByName(rest))


def _item_columns(df: DataFrame) -> DataFrame:
    return df.select("crawl_id", "playlist_id", F.col("item_position").cast("int"), "fetched_at",
                     F.col("item.added_at").alias("added_at"), F.col("item.is_local").alias("is_local"),
                     F.col("item.track").alias("track"))


def assembled_items(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Items of every 200 document followed by its 200 continuation pages of the same crawl.

    A playlist with no items anywhere keeps one row at position 0 whose item
    fields are NULL. Continuation pages of a playlist without a 200 document
    are left out.
    """
    ok_docs = src.ok(docs)
    doc_keys = ok_docs.select("crawl_id", "playlist_id").distinct()
    first = ok_docs.select("crawl_id", "playlist_id", "fetched_at",
                           F.posexplode("doc.tracks.items").alias("item_position", "item"))
    cont_pages = src.ok(pages).join(doc_keys, ["crawl_id", "playlist_id"], "left_semi")
    rest = (cont_pages.select("crawl_id", "playlist_id", "fetched_at", "page_offset",
                              F.posexplode("doc.items").alias("_pos", "item"))
                      .select("crawl_id", "playlist_id", "fetched_at",
                              (F.col("page_offset") + F.col("_pos")).alias("item_position"), "item"))
    # Only documents with an empty first page can lack items; check those against the pages.
    empty_first = ok_docs.where(F.coalesce(F.size("doc.tracks.items"), F.lit(0)) <= 0)
    pages_with_items = (cont_pages.where(F.size("doc.items") > 0)
                                  .select("crawl_id", "playlist_id").distinct())
    placeholders = (empty_first.join(pages_with_items, ["crawl_id", "playlist_id"], "left_anti")
                               .select("crawl_id", "playlist_id", "fetched_at",
                                       F.lit(0).alias("item_position"),
                                       F.lit(None).cast(src.ITEM).alias("item")))
    return _item_columns(first.unionByName(rest).unionByName(placeholders))


def playlist_items_view(items: DataFrame) -> DataFrame:
    """The flat public form of assembled items."""
    t = F.col("track")
    return items.select(
        "crawl_id", "playlist_id", "item_position", "added_at", "is_local",
        t.getField("id").alias("track_id"), t.getField("name").alias("track_name"),
        t.getField("popularity").alias("popularity"), t.getField("uri").alias("uri"),
        t.getField("album").getField("album_type").alias("album_type"),
        F.when(t.getField("artists").isNotNull(), F.size(t.getField("artists"))).cast("int").alias("artist_count"))


def item_artists(items: DataFrame) -> DataFrame:
    """One row per item and artist credit; a NULL track or empty artist list keeps one NULL credit."""
    exploded = items.select("crawl_id", "playlist_id", "item_position", "fetched_at",
                            F.col("track.id").alias("track_id"),
                            F.posexplode_outer("track.artists").alias("artist_position", "artist"))
    return exploded.select("crawl_id", "playlist_id", "item_position",
                           F.col("artist_position").cast("int"),
                           F.col("artist.id").alias("artist_id"), F.col("artist.name").alias("artist_name"),
                           "track_id", "fetched_at")


def track_rows(items: DataFrame) -> DataFrame:
    """``crawl_id`` and the five track fields of each item, all NULL for a NULL track."""
    t = F.col("track")
    return items.select("crawl_id", t.getField("album").getField("album_type").alias("album_type"),
                        t.getField("id").alias("id"), t.getField("name").alias("name"),
                        t.getField("popularity").alias("popularity"), t.getField("uri").alias("uri"))


def track_conflicts(items: DataFrame) -> DataFrame:
    """Track ids (NULL included) with two or more distinct track rows within one crawl."""
    versions = track_rows(items).distinct()
    return (versions.groupBy("crawl_id", F.col("id").alias("track_id"))
                    .agg(F.count(F.lit(1)).alias("versions"),
                         F.min("popularity").alias("min_popularity"),
                         F.max("popularity").alias("max_popularity"))
                    .where(F.col("versions") >= 2))


# --------------------------------------------------------------------------- page facts

def page_facts(landed: Landed) -> DataFrame:
    """One row per distinct landed row of the three tables with its paging facts.

    ``source, crawl_id, category_id, playlist_id, page_offset, http_status,
    fetched_at, next_url, error_message``; documents sit at offset 0.
    """
    lp = landed.listing.select(
        F.lit(LISTING_SOURCE).alias("source"), "crawl_id", "category_id",
        F.lit(None).cast("string").alias("playlist_id"), "page_offset", "http_status", "fetched_at",
        "next_url", "error_message")
    pd = landed.docs.select(
        F.lit(DOC_SOURCE).alias("source"), "crawl_id", F.lit(None).cast("string").alias("category_id"),
        "playlist_id", F.lit(0).alias("page_offset"), "http_status", "fetched_at",
        "next_url", "error_message")
    ip = landed.pages.select(
        F.lit(PAGE_SOURCE).alias("source"), "crawl_id", F.lit(None).cast("string").alias("category_id"),
        "playlist_id", "page_offset", "http_status", "fetched_at",
        "next_url", "error_message")
    return lp.unionByName(pd).unionByName(ip)


def page_cursors(landed: Landed) -> DataFrame:
    """The next page's offset and limit read from each 200 page's ``next`` URL."""
    facts = page_facts(landed).where(F.col("http_status") == 200)
    return facts.select("source", "crawl_id", "playlist_id", F.col("page_offset").cast("int"),
                        "next_url", next_offset("next_url").alias("next_offset"),
                        next_limit("next_url").alias("next_limit"))


def failed_responses(landed: Landed) -> DataFrame:
    """Distinct landed rows whose status is not 200, with the error message of the body."""
    facts = page_facts(landed).where(F.col("http_status") != 200)
    return facts.select("source", "crawl_id", "category_id", "playlist_id",
                        F.col("page_offset").cast("int"), "http_status", "fetched_at",
                        "error_message")


def chain_links(landed: Landed) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Chains, pages and links of every listing and every playlist.

    Returns ``(chains, pages, links)`` keyed by ``chain_kind, crawl_id, chain_id``
    (``chain_id`` is the playlist id, or '' for a listing). A crawl seen in any
    table has a listing chain; a playlist has a chain when a document row of
    it was landed. ``pages`` holds the 200 pages with their next offsets.

    The page index (one narrow row per landed page, bodies dropped) is
    checkpointed once, so the rounds that follow links never decode JSON again.
    """
    ensure_checkpoint_dir(landed.listing.sparkSession)
    facts = page_facts(landed)
    key_cols = ["chain_kind", "crawl_id", "chain_id"]
    kind = F.when(F.col("source") == LISTING_SOURCE, F.lit("listing")).otherwise(F.lit("playlist"))
    chain_id = F.coalesce(F.col("playlist_id"), F.lit(""))
    index = facts.select(kind.alias("chain_kind"), "crawl_id", chain_id.alias("chain_id"), "source",
                         "page_offset", "http_status", "next_url",
                         next_offset("next_url").alias("next_offset")).checkpoint(eager=True)
    listing_chains = index.select(F.lit("listing").alias("chain_kind"), "crawl_id", F.lit("").alias("chain_id"))
    playlist_chains = index.where(F.col("source") == DOC_SOURCE).select(*key_cols)
    chains = listing_chains.unionByName(playlist_chains).distinct()
    pages = index.where(F.col("http_status") == 200)
    links = pages.where(F.col("next_offset").isNotNull()).select(
        *key_cols, F.col("page_offset").alias("src"), F.col("next_offset").alias("dst"))
    return chains, pages, links


def chain_problems(landed: Landed) -> DataFrame:
    """Missing, unreachable and bad-cursor pages of every chain.

    ``chain_kind, crawl_id, playlist_id, page_offset, source, kind``.
    """
    key_cols = ["chain_kind", "crawl_id", "chain_id"]
    chains, pages, links = chain_links(landed)
    # Plainly linked chains have no problems; only the rest are followed link by link.
    plain = complete_chains(pages, key_cols)
    chains = chains.join(plain, key_cols, "left_anti")
    pages = pages.join(plain, key_cols, "left_anti")
    links = links.join(plain, key_cols, "left_anti")
    reached = reachable_offsets(chains, links, key_cols)
    landed_offsets = pages.select(*key_cols, "page_offset").distinct()
    # Every page that a chain needs: its first one and all that a landed page names, also beyond a gap.
    named = (chains.select(*key_cols, F.lit(0).cast("long").alias("page_offset"))
                   .unionByName(links.select(*key_cols, F.col("dst").cast("long").alias("page_offset"))).distinct())
    missing = (named.join(landed_offsets, [*key_cols, "page_offset"], "left_anti")
                    .withColumn("kind", F.lit("missing")))
    unreachable = (landed_offsets.join(reached, [*key_cols, "page_offset"], "left_anti")
                                 .withColumn("kind", F.lit("unreachable")))
    bad = (pages.where(F.col("next_url").isNotNull() & F.col("next_offset").isNull())
                .select(*key_cols, "page_offset").distinct().withColumn("kind", F.lit("bad_cursor")))
    out = missing.unionByName(unreachable).unionByName(bad)
    playlist_id = F.when(F.col("chain_kind") == "playlist", F.col("chain_id"))
    source = (F.when(F.col("chain_kind") == "listing", F.lit(LISTING_SOURCE))
               .when(F.col("page_offset") == 0, F.lit(DOC_SOURCE)).otherwise(F.lit(PAGE_SOURCE)))
    return out.select("chain_kind", "crawl_id", playlist_id.alias("playlist_id"),
                      F.col("page_offset").cast("int"), source.alias("source"), "kind")


def missing_documents(landed: Landed) -> DataFrame:
    """Listed playlists without a 200 document in their crawl: ``crawl_id, playlist_id, category_id, doc_status``."""
    listed = (listing_entries(landed.listing)
              .groupBy("crawl_id", "playlist_id").agg(F.min("category_id").alias("category_id")))
    doc_status = (landed.docs.groupBy("crawl_id", "playlist_id")
                       .agg(F.max(F.when(F.col("http_status") == 200, 1).otherwise(0)).alias("_ok"),
                            F.max(F.when(F.col("http_status") != 200, F.col("http_status"))).alias("doc_status")))
    joined = listed.join(doc_status, ["crawl_id", "playlist_id"], "left")
    return (joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
                  .select("crawl_id", "playlist_id", "category_id", F.col("doc_status").cast("int")))


# --------------------------------------------------------------------------- jobs over a folder

def listing_entries_job(spark: SparkSession, base: str) -> DataFrame:
    """Every playlist entry of every category listing with its position."""
    return listing_entries(src.listing_pages(spark, base)).drop("fetched_at")


def playlist_items_job(spark: SparkSession, base: str) -> DataFrame:
    """All items of every fetched playlist, first page and continuation pages in order."""
    landed = Landed.read(spark, base)
    return playlist_items_view(assembled_items(landed.docs, landed.pages))


def item_artists_job(spark: SparkSession, base: str) -> DataFrame:
    """Every artist credit on every playlist item, NULL credits kept."""
    landed = Landed.read(spark, base)
    return item_artists(assembled_items(landed.docs, landed.pages)).drop("fetched_at")


def page_cursors_job(spark: SparkSession, base: str) -> DataFrame:
    """The paging cursor of every successful landed page."""
    return page_cursors(Landed.read(spark, base))


def failed_responses_job(spark: SparkSession, base: str) -> DataFrame:
    """Landed responses that did not succeed, with status and error message."""
    return failed_responses(Landed.read(spark, base))


def page_chain_violations_job(spark: SparkSession, base: str) -> DataFrame:
    """Pages missing from, or outside, the chain of next links of each listing and playlist."""
    return chain_problems(Landed.read(spark, base)).select("crawl_id", "playlist_id", "page_offset", "kind")


def missing_playlist_docs_job(spark: SparkSession, base: str) -> DataFrame:
    """Listed playlists without a successful document in the same crawl."""
    return missing_documents(Landed.read(spark, base))


def track_id_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    """Track ids with two or more different track rows within one crawl."""
    landed = Landed.read(spark, base)
    return track_conflicts(assembled_items(landed.docs, landed.pages))


def parsed_playlist_docs_job(spark: SparkSession, base: str) -> DataFrame:
    """Successful playlist documents as flat columns, with the first page's item count."""
    docs = src.ok(src.playlist_docs(spark, base))
    flat = flatten_struct(docs, "doc", keep=("crawl_id", "playlist_id", "fetched_at"))
    return flat.select("crawl_id", "playlist_id", "fetched_at", "id", "name", "description", "snapshot_id",
                       "followers_total", "tracks_total", "tracks_next",
                       F.when(F.col("tracks_items").isNotNull(), F.size("tracks_items"))
                        .cast("int").alias("first_page_items"))


def landed_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows delivered more than once, with their number of copies."""
    out = None
    for table in src.LANDED_TABLES:
        raw = src.read_landed_raw(spark, base, table)
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        playlist = F.col("playlist_id") if "playlist_id" in raw.columns else F.lit(None).cast("string")
        offset = F.col("page_offset") if "page_offset" in raw.columns else F.lit(0)
        part = copies.select(F.lit(table).alias("source"), "crawl_id", playlist.alias("playlist_id"),
                             offset.cast("int").alias("page_offset"), "copies")
        out = part if out is None else out.unionByName(part)
    return out


def crawl_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Volume and timing of each crawl: pages, documents, items, failures, start and end."""
    landed = Landed.read(spark, base)
    lp = landed.listing.select("crawl_id", "category_id", "http_status", "fetched_at",
                               F.lit(LISTING_SOURCE).alias("source"),
                               F.when(F.col("http_status") == 200,
                                      F.coalesce(F.size("doc.playlists.items"), F.lit(0))).alias("entries"),
                               F.lit(None).cast("int").alias("items"))
    pd = landed.docs.select("crawl_id", F.lit(None).cast("string").alias("category_id"), "http_status",
                            "fetched_at", F.lit(DOC_SOURCE).alias("source"), F.lit(None).cast("int").alias("entries"),
                            F.when(F.col("http_status") == 200,
                                   F.coalesce(F.size("doc.tracks.items"), F.lit(0))).alias("items"))
    ip = landed.pages.select("crawl_id", F.lit(None).cast("string").alias("category_id"), "http_status",
                             "fetched_at", F.lit(PAGE_SOURCE).alias("source"), F.lit(None).cast("int").alias("entries"),
                             F.when(F.col("http_status") == 200,
                                    F.coalesce(F.size("doc.items"), F.lit(0))).alias("items"))
    rows = lp.unionByName(pd).unionByName(ip)
    s = F.col("source")
    return (rows.groupBy("crawl_id")
                .agg(F.min("category_id").alias("category_id"),
                     F.count(F.when(s == LISTING_SOURCE, 1)).alias("listing_pages"),
                     F.count(F.when(s == DOC_SOURCE, 1)).alias("playlist_docs"),
                     F.count(F.when(s == PAGE_SOURCE, 1)).alias("item_pages"),
                     F.coalesce(F.sum("entries"), F.lit(0)).cast("bigint").alias("listed_entries"),
                     F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
                     F.count(F.when(F.col("http_status") != 200, 1)).alias("failed"),
                     F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("finished_at")))
