"""Landed API responses processed as they arrive.

The three landed tables are read as streams with fixed schemas and brought to
one typed raw layout. From there:

* ``ingest`` appends each distinct landed row once to a raw Parquet table. The
  stream's de-duplication state holds one small row per landed row (its key
  columns and a SHA-256 of the body, never the body itself), and no watermark
  limits it, so a copy delivered hours later is still recognised.
* ``failed_alerts`` appends each distinct failed response, with its error
  message, to an alert table as soon as it lands.
* ``crawl_summary`` and ``playlist_tables`` read the raw table as a stream in
  turn. Because it holds each landed row once, the summary is a plain
  update-mode aggregation per crawl, and the playlist job re-judges only the
  crawls a micro-batch touched.

The raw table is partitioned by source and by a bucket of the crawl id, so the
playlist job reads back only the buckets of the crawls it re-judges. Rows are
brought together before they are written by bucket or by crawl, so the number of
files follows the data and not the number of tasks times the number of folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans import landed as L
from tidemark.plans import playlists as P
from tidemark.session import ensure_checkpoint_dir, path_tag, work_dir
from tidemark.sources import csv_sink
from tidemark.sources import landed as src
from tidemark.streaming import state
from tidemark.streaming.sources import run_until_caught_up, stream_table

RAW_BUCKETS = 64

RAW_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
    T.StructField("crawl_bucket", T.IntegerType()),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields if f.name != "crawl_bucket"]

# A landed row is told apart by every column, the body by its digest.
IDENTITY = ["source", "crawl_id", "category_id", "playlist_id", "page_offset", "http_status", "fetched_at",
            "_body_sha"]


def raw_rows(df: DataFrame, table: str) -> DataFrame:
    """One landed table in the raw layout: documents sit at offset 0, absent ids are NULL."""
    none = F.lit(None).cast("string")
    category = F.col("category_id") if table == src.LISTING_PAGES else none
    playlist = none if table == src.LISTING_PAGES else F.col("playlist_id")
    offset = F.lit(0) if table == src.PLAYLIST_DOCS else F.col("page_offset")
    return df.select(F.lit(table).alias("source"), "crawl_id", category.alias("category_id"),
                     playlist.alias("playlist_id"), offset.cast("int").alias("page_offset"), "http_status",
                     "fetched_at", "body")


def landed_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The three landed tables under ``landing`` as one stream in the raw layout."""
    parts = [raw_rows(stream_table(spark, landing, t, max_files), t) for t in src.LANDED_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop landed rows already seen in this stream, by every column with the body digested."""
    return rows.withColumn("_body_sha", F.sha2("body", 256)).dropDuplicates(IDENTITY).drop("_body_sha")


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table as a batch (committed files only)."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path)


def stream_raw(spark: SparkSession, raw_path: str, max_files: int | None = None) -> DataFrame:
    """New files of the raw table as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(raw_path)


def landed_from_raw(raw: DataFrame) -> L.Landed:
    """The three landed tables, bodies decoded, from raw-layout rows."""
    def part(table: str) -> DataFrame:
        cols = [f.name for f in src.ENVELOPES[table].fields]
        rows = raw.where(F.col("source") == table).select(*cols)
        return src.decode(rows, table)
    return L.Landed(part(src.LISTING_PAGES), part(src.PLAYLIST_DOCS), part(src.ITEM_PAGES))


# --------------------------------------------------------------------------- ingest and alerts

def ingest(spark: SparkSession, landing: str, raw_path: str, checkpoint: str,
           max_files: int | None = None) -> DataFrame:
    """Append every distinct landed row under ``landing`` to the raw table at ``raw_path``."""
    rows = distinct_rows(landed_stream(spark, landing, max_files))
    rows = rows.withColumn("crawl_bucket", F.pmod(F.col("crawl_id"), F.lit(RAW_BUCKETS)).cast("int"))
    # A folder is written by as many tasks as keep all of them busy, not by every task.
    slices = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // RAW_BUCKETS)
    rows = rows.repartition("source", "crawl_bucket", F.pmod(F.xxhash64("playlist_id", "page_offset"), F.lit(slices)))
    writer = (rows.writeStream.format("parquet").outputMode("append").option("path", raw_path)
                  .option("compression", "zstd").partitionBy("source", "crawl_bucket"))
    run_until_caught_up(writer, checkpoint, "landed_ingest")
    return read_raw(spark, raw_path).select(*RAW_COLUMNS)


ALERT_SCHEMA = "source string, crawl_id bigint, playlist_id string, page_offset int, http_status int, " \
               "fetched_at timestamp_ntz, error_message string"


def failed_alerts(spark: SparkSession, landing: str, alerts_path: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Append one alert per distinct failed response landed under ``landing``."""
    failed = landed_stream(spark, landing, max_files).where(F.col("http_status") != 200)
    alerts = distinct_rows(failed).select("source", "crawl_id", "playlist_id", "page_offset", "http_status",
                                          "fetched_at", src.error_message("body").alias("error_message"))
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", alerts_path)
    run_until_caught_up(writer, checkpoint, "failed_response_alerts")
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)


# --------------------------------------------------------------------------- per-crawl results

SUMMARY_KEYS = ["crawl_id"]


def crawl_summary(spark: SparkSession, raw_path: str, result_path: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Per-crawl counts of distinct landed rows, failures and first and last fetch times."""
    def count_of(table: str):
        return F.sum(F.when(F.col("source") == table, 1).otherwise(0)).cast("long")

    totals = (stream_raw(spark, raw_path, max_files).groupBy("crawl_id")
              .agg(count_of(src.LISTING_PAGES).alias("listing_pages"),
                   count_of(src.PLAYLIST_DOCS).alias("playlist_docs"),
                   count_of(src.ITEM_PAGES).alias("item_pages"),
                   F.sum(F.when(F.col("http_status") != 200, 1).otherwise(0)).cast("long").alias("failed"),
                   F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("finished_at")))
    table = state.keyed_result_table(spark, result_path, SUMMARY_KEYS)

    def replace(batch: DataFrame, batch_id: int) -> None:
        state.replace_keys(table, batch, batch_id)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(replace), checkpoint, "crawl_summary")
    cols = ["crawl_id", "listing_pages", "playlist_docs", "item_pages", "failed", "started_at", "finished_at"]
    df = state.read_result(spark, result_path, SUMMARY_KEYS)
    if df is None:
        return spark.createDataFrame([], "crawl_id bigint, listing_pages bigint, playlist_docs bigint, "
                                         "item_pages bigint, failed bigint, started_at timestamp_ntz, "
                                         "finished_at timestamp_ntz")
    return df.select(*cols)


# A crawl is still landing while one of these checks finds something.
WAITING_CHECKS = ("missing_page", "missing_document")


def judge_crawls(landed: L.Landed, items: DataFrame) -> DataFrame:
    """``crawl_id, category_id, complete, accepted`` for every crawl with a listing page.

    Complete: no page its chains point to and no listed document is still
    missing, or a response failed, which rejects the crawl whatever lands
    later. Accepted: complete and free of every violation.
    """
    violations = P.crawl_violations(landed, items)
    flags = violations.groupBy("crawl_id").agg(
        F.max(F.col("check_name").isin(*WAITING_CHECKS)).alias("_waiting"),
        F.max(F.col("check_name") == "failed_response").alias("_failed"),
        F.lit(True).alias("_bad"))
    crawls = landed.listing.groupBy("crawl_id").agg(F.min("category_id").alias("category_id"))
    judged = crawls.join(flags, "crawl_id", "left")
    waiting = F.coalesce(F.col("_waiting"), F.lit(False)) & ~F.coalesce(F.col("_failed"), F.lit(False))
    return judged.select("crawl_id", "category_id", (~waiting).alias("complete"),
                         F.col("_bad").isNull().alias("accepted"))


def write_by_crawl(df: DataFrame, path: str) -> DataFrame:
    """Write one playlist table as gzip CSV in a folder per crawl; ``crawl_id, rows`` of what was written.

    The rows of a crawl meet in one task, or in a few if they are many. They are
    computed once for both the files and the counts.
    """
    rows = df.persist()
    (rows.hint("rebalance", "crawl_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**csv_sink.CSV_OPTIONS).option("compression", "gzip").partitionBy("crawl_id").csv(path))
    counts = rows.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    rows.unpersist()
    return counts


def playlist_tables(spark: SparkSession, raw_path: str, out_dir: str, status_path: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Write the six playlist tables of each crawl once all its responses have landed.

    Each micro-batch names the crawls it touched; their rows are read back
    from the raw table (only their buckets), judged, and the tables of
    accepted complete crawls are written as gzip CSV, one ``crawl_id=``
    partition per crawl, replacing that crawl's earlier files. The status
    table records the verdict and written row counts of every complete crawl.
    """
    def build(batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(spark)
        touched = batch.select("crawl_id", "crawl_bucket").distinct().checkpoint(eager=True)
        buckets = [r[0] for r in touched.select("crawl_bucket").distinct().collect()]
        # One number per crawl is sent to the responses, so that their bodies stay where they are.
        rows = read_raw(spark, raw_path).where(F.col("crawl_bucket").isin(buckets)).join(
            F.broadcast(touched.select("crawl_id")), "crawl_id", "left_semi")
        with landed_from_raw(rows).settled() as landed:
            items = L.assembled_items(landed.docs, landed.pages)
            verdict = judge_crawls(landed, items).where("complete").checkpoint(eager=True)
            tables = P.build_tables(landed, items, verdict.where("accepted"))
            status = verdict.drop("complete")
            for name, df in tables.items():
                counts = write_by_crawl(df, f"{out_dir.rstrip('/')}/{name}")
                status = status.join(counts.withColumnRenamed("rows", name), "crawl_id", "left")
            status = status.select(
                "crawl_id", "category_id", "accepted",
                *[F.when(F.col("accepted"), F.coalesce(F.col(n), F.lit(0))).cast("long").alias(n)
                  for n in P.TABLE_NAMES])
            state.replace_keys(state.keyed_result_table(spark, status_path, ["crawl_id"]), status, batch_id)

    run_until_caught_up(stream_raw(spark, raw_path, max_files).writeStream.foreachBatch(build), checkpoint,
                        "playlist_tables")
    df = state.read_result(spark, status_path, ["crawl_id"])
    if df is None:
        return spark.createDataFrame([], "crawl_id bigint, category_id string, accepted boolean")
    return df


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    """Schema of one of the six playlist tables, from the plan alone (no job runs)."""
    empty = landed_from_raw(spark.createDataFrame([], RAW_SCHEMA))
    items = L.assembled_items(empty.docs, empty.pages)
    accepted = spark.createDataFrame([], "crawl_id bigint")
    return P.build_tables(empty, items, accepted)[name].schema


def accepted_table(spark: SparkSession, out_dir: str, status_path: str, name: str) -> DataFrame:
    """Rows of one playlist table written by the stream, for crawls whose latest verdict is accepted.

    A crawl written as accepted and rejected by a later row keeps its files,
    so readers go through the status table rather than the folder alone.
    """
    schema = table_schema(spark, name)
    data = T.StructType([f for f in schema.fields if f.name != "crawl_id"])
    path = f"{out_dir.rstrip('/')}/{name}"
    rows = csv_sink.read_csv_table(spark, path, data)
    status = state.read_result(spark, status_path, ["crawl_id"])
    if status is None:
        return spark.createDataFrame([], schema)
    ok = status.where("accepted").select("crawl_id")
    return rows.join(ok, "crawl_id", "left_semi").select(*schema.fieldNames())


# Columns of the six playlist tables when they are read as one.
ALL_ROWS_COLUMNS = {
    "id": "string", "description": "string", "name": "string", "snapshot_id": "string", "tracks_url": "string",
    "total_tracks": "bigint", "followers": "bigint", "album_type": "string", "popularity": "int", "uri": "string",
    "playlist_id": "string", "playlist_added_at": "string", "track_id": "string", "artist_id": "string",
}


def accepted_rows(spark: SparkSession, out_dir: str, status_path: str) -> DataFrame:
    """The six tables as written by the stream, in one: ``table_name``, ``crawl_id`` and every column, absent ones NULL."""
    def part(name: str) -> DataFrame:
        rows = accepted_table(spark, out_dir, status_path, name)
        columns = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
                   for c, kind in ALL_ROWS_COLUMNS.items()]
        return rows.select(F.lit(name).alias("table_name"), "crawl_id", *columns)

    return reduce(DataFrame.unionByName, [part(name) for name in P.TABLE_NAMES])


# --------------------------------------------------------------------------- jobs over a folder

def _root(spark: SparkSession, name: str, base: str) -> str:
    return work_dir(spark, "streams", name, path_tag(base))


def _raw(spark: SparkSession, base: str) -> str:
    """Run the ingest stream for ``base`` up to date and return the raw table's path."""
    root = _root(spark, "landed_ingest", base)
    ingest(spark, base, f"{root}/raw", f"{root}/checkpoint")
    return f"{root}/raw"


def stream_landed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The raw table of distinct landed rows, kept from the landed tables under ``base``."""
    return read_raw(spark, _raw(spark, base)).select(*RAW_COLUMNS)


def stream_failed_response_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for failed responses landed under ``base``."""
    root = _root(spark, "failed_response_alerts", base)
    return failed_alerts(spark, base, f"{root}/alerts", f"{root}/checkpoint")


def stream_crawl_summary(spark: SparkSession, base: str) -> DataFrame:
    """Running per-crawl counters over the raw table kept from ``base``."""
    raw = _raw(spark, base)
    root = _root(spark, "crawl_summary", base)
    return crawl_summary(spark, raw, f"{root}/result", f"{root}/checkpoint")


def stream_playlist_tables(spark: SparkSession, base: str) -> DataFrame:
    """Per-crawl status of the playlist tables built as crawls complete under ``base``."""
    raw = _raw(spark, base)
    root = _root(spark, "playlist_tables", base)
    return playlist_tables(spark, raw, f"{root}/tables", f"{root}/status", f"{root}/checkpoint")


def stream_playlist_tables_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the six playlist tables that the stream wrote for accepted crawls under ``base``.

    Brings the playlist stream up to date first; it shares that stream's
    checkpoint, so the two jobs take turns.
    """
    stream_playlist_tables(spark, base)
    root = _root(spark, "playlist_tables", base)
    return accepted_rows(spark, f"{root}/tables", f"{root}/status")
