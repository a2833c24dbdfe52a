"""Gzip CSV output of named tables.

Each table becomes one folder of gzip part files with a header row. Tables
written in one go replace the earlier ones together: they go to the one of two
folders that holds no current tables, and count once a last small file names
that run. Quotes are escaped by doubling and no whitespace is trimmed,
so quotes, commas, leading or trailing spaces and line breaks inside values
survive a round trip (read back with ``multiLine``). An empty string is
written as ``""`` and NULL as nothing, and ``read_csv_table`` tells them apart.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_gzip(df: DataFrame, path: str) -> None:
    """Write one table as gzip CSV part files under ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("compression", "gzip").csv(path)


def last_run(spark: SparkSession, out_dir: str) -> int:
    """Number of the last complete run of ``write_tables`` into ``out_dir``; 0 before the first."""
    try:
        return spark.read.schema("run long").parquet(f"{out_dir}/runs").agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> None:
    """Write all ``tables`` below ``out_dir``, where they replace the tables of the run before, or none if one fails.

    Run one at a time. The tables before stay readable until the next run.
    """
    run = last_run(spark, out_dir) + 1
    for name, df in tables.items():
        write_csv_gzip(df, f"{out_dir}/{run % 2}/{name}")
    spark.createDataFrame([(run,)], "run long").coalesce(1).write.mode("append").parquet(f"{out_dir}/runs")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_csv_gzip`` back with its schema."""
    # An unquoted empty field is NULL and a quoted one is an empty string, unless both equal nullValue.
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0001").option("multiLine", "true")
                 .schema(schema).csv(path))


def read_tables(spark: SparkSession, schemas: Mapping[str, T.StructType], out_dir: str) -> dict[str, DataFrame]:
    """The tables that the last complete run wrote below ``out_dir``, by name."""
    folder = f"{out_dir}/{last_run(spark, out_dir) % 2}"
    return {name: read_csv_table(spark, f"{folder}/{name}", schema) for name, schema in schemas.items()}
