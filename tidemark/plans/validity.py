"""Data tests on the six playlist tables: ids unique and filled, and links that lead somewhere.

Every test works on one count per crawl and id, so a track on many playlists is
a single row by the time tables are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import playlists as P

ID_TABLES = ("category_playlist_records", "playlist_records", "tracks_records", "artists_records")

# (table, column, table whose ids it must name, test)
LINKS = (
    ("playlist_track_id_records", "playlist_id", "playlist_records", "known_playlist"),
    ("playlist_track_id_records", "track_id", "tracks_records", "known_track"),
    ("track_artist_id_records", "track_id", "tracks_records", "known_track"),
    ("track_artist_id_records", "artist_id", "artists_records", "known_artist"),
)


def _result(counts: DataFrame, table: str, failed: dict) -> DataFrame:
    """Rows tested and failed per crawl, for each test and its condition on a counted id."""
    totals = counts.groupBy("crawl_id").agg(
        F.sum("n").alias("rows_tested"),
        *[F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(test) for test, condition in failed.items()])
    tests = F.inline(F.array(*[F.struct(F.lit(t).alias("test_name"), F.col(t).alias("rows_failed")) for t in failed]))
    return totals.select("crawl_id", F.lit(table).alias("table_name"), "rows_tested", tests)


def check_tables(tables: dict[str, DataFrame], crawls: DataFrame) -> DataFrame:
    """Twelve rows per crawl of ``crawls``: rows tested and failed by table and test.

    ``tables`` are the six playlist tables by name. A table without rows for a
    crawl was tested on zero rows. NULL counts as an id that NULL links name.
    """
    def counted(table: str, column: str) -> DataFrame:
        return tables[table].groupBy("crawl_id", F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))

    ids = {table: counted(table, "id") for table in ID_TABLES}
    results = [_result(ids[table], table, {"unique_id": F.col("n") > 1, "filled_id": F.col("id").isNull()})
               for table in ID_TABLES]
    for table, column, target, test in LINKS:
        links = counted(table, column)
        known = ids[target].select(F.col("crawl_id").alias("_crawl"), F.col("id").alias("_id"), F.lit(True).alias("_known"))
        found = links.join(known, (links["crawl_id"] == known["_crawl"]) & links["id"].eqNullSafe(known["_id"]), "left")
        results.append(_result(found, table, {test: F.col("_known").isNull()}))

    names = [(t, test) for t in ID_TABLES for test in ("unique_id", "filled_id")] + [(t, test) for t, _, _, test in LINKS]
    every = F.inline(F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(test).alias("test_name")) for t, test in names]))
    keys = ["crawl_id", "table_name", "test_name"]
    return (crawls.select("crawl_id", every).join(reduce(DataFrame.unionByName, results), keys, "left")
                  .select(*keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_tested", "rows_failed")]))


def playlist_tables_validity(spark: SparkSession, base: str) -> DataFrame:
    """Test the six playlist tables of every accepted crawl."""
    with P.accepted_crawl_tables(spark, base) as (crawls, tables):
        return check_tables(tables, crawls).checkpoint(eager=True)
