"""Landed API responses: one row per response, the raw JSON body kept as text.

Three tables hold them:

* ``listing_pages``: pages of a category's playlist listing,
* ``playlist_docs``: playlist documents, each holding its first page of items,
* ``item_pages``: further pages of a playlist's items.

Every row carries ``crawl_id`` (one run that lists one category and fetches what
it lists), ``http_status``, ``fetched_at`` and ``body``. Copies of a row can land
more than once; the decoding readers return each request once.

Bodies are decoded with ``from_json`` against schemas that name only the fields
the jobs read, which keeps the decoded rows narrow. A body that is not JSON
decodes to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import table_path

LISTING_PAGES = "listing_pages"
PLAYLIST_DOCS = "playlist_docs"
ITEM_PAGES = "item_pages"
LANDED_TABLES = (LISTING_PAGES, PLAYLIST_DOCS, ITEM_PAGES)
# Documents of playlists made by listeners: in the form of playlist documents, but never listed and without further pages.
FAN_PLAYLIST_DOCS = "fan_playlist_docs"

ENVELOPES = {
    LISTING_PAGES: T.StructType([
        T.StructField("crawl_id", T.LongType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]),
    PLAYLIST_DOCS: T.StructType([
        T.StructField("crawl_id", T.LongType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]),
    ITEM_PAGES: T.StructType([
        T.StructField("crawl_id", T.LongType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]),
}

ENVELOPES[FAN_PLAYLIST_DOCS] = ENVELOPES[PLAYLIST_DOCS]

ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("uri", T.StringType()),
    T.StructField("album", T.StructType([T.StructField("album_type", T.StringType())])),
    T.StructField("artists", T.ArrayType(ARTIST)),
])

ITEM = T.StructType([
    T.StructField("added_at", T.StringType()),
    T.StructField("is_local", T.BooleanType()),
    T.StructField("track", TRACK),
])

LISTING_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("tracks", T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("total", T.LongType()),
    ])),
])

LISTING_BODY = T.StructType([
    T.StructField("playlists", T.StructType([
        T.StructField("next", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("items", T.ArrayType(LISTING_ENTRY)),
    ])),
])

PLAYLIST_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("followers", T.StructType([T.StructField("total", T.LongType())])),
    T.StructField("tracks", T.StructType([
        T.StructField("next", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ])),
])

ITEM_PAGE_BODY = T.StructType([
    T.StructField("next", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
])

ERROR_BODY = T.StructType([
    T.StructField("error", T.StructType([T.StructField("message", T.StringType())])),
])

BODY_SCHEMAS = {
    LISTING_PAGES: LISTING_BODY,
    PLAYLIST_DOCS: PLAYLIST_BODY,
    ITEM_PAGES: ITEM_PAGE_BODY,
    FAN_PLAYLIST_DOCS: PLAYLIST_BODY,
}

# The columns that name one request of a table.
REQUEST_KEYS = {
    LISTING_PAGES: ["crawl_id", "page_offset"],
    PLAYLIST_DOCS: ["crawl_id", "playlist_id"],
    ITEM_PAGES: ["crawl_id", "playlist_id", "page_offset"],
    FAN_PLAYLIST_DOCS: ["crawl_id", "playlist_id"],
}

# Where a decoded body names the next page.
NEXT_FIELDS = {
    LISTING_PAGES: "doc.playlists.next",
    PLAYLIST_DOCS: "doc.tracks.next",
    ITEM_PAGES: "doc.next",
    FAN_PLAYLIST_DOCS: "doc.tracks.next",
}


def read_landed_raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Every landed row of one table as delivered, copies included."""
    return spark.read.schema(ENVELOPES[table]).parquet(table_path(base, table))


def decode(df: DataFrame, table: str) -> DataFrame:
    """Landed rows with ``doc`` (the body's used fields), ``next_url`` and ``error_message`` instead of the text.

    ``doc`` is NULL for a body that is not JSON; ``error_message`` is set for failed responses.
    """
    return (df.withColumn("doc", F.from_json("body", BODY_SCHEMAS[table]))
              .withColumn("next_url", F.col(NEXT_FIELDS[table]))
              .withColumn("error_message", F.when(F.col("http_status") != 200, error_message("body")))
              .drop("body"))


def responses(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Decoded responses of one table, each request once.

    Rows of one request are copies of one delivery, so they are told apart by
    the request's key. Only the decoded columns that a job uses are shuffled.
    """
    return decode(read_landed_raw(spark, base, table), table).dropDuplicates(REQUEST_KEYS[table])


def error_message(body: str | Column = "body") -> Column:
    """``error.message`` of a failed response body; NULL if absent or the body is not JSON."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, ERROR_BODY).getField("error").getField("message")


def ok(df: DataFrame) -> DataFrame:
    """Rows of successful responses."""
    return df.where(F.col("http_status") == 200)


def listing_pages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct listing pages with the body decoded into ``doc``."""
    return responses(spark, base, LISTING_PAGES)


def playlist_docs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct playlist documents with the body decoded into ``doc``."""
    return responses(spark, base, PLAYLIST_DOCS)


def item_pages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct item pages with the body decoded into ``doc``."""
    return responses(spark, base, ITEM_PAGES)
