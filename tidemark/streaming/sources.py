"""Streaming reads of the input tables and the shared micro-batch runner.

Every stream reads Parquet with the table's fixed schema (a file stream never
infers one), so a new file with drifted columns fails loudly instead of
changing the plan. Progress lives in a checkpoint folder per query; rerunning
a query with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidemark.sources.landed import ENVELOPES
from tidemark.sources.tables import SCHEMAS


def table_glob(base: str, name: str) -> str:
    """Path matching ``<base>/<name>.parquet``, whether that is one file or a folder of part files.

    The braces make the path a glob: a file stream needs a folder or a glob,
    and ``{parquet}`` matches exactly the text ``parquet``.
    """
    return f"{base.rstrip('/')}/{name}.{{parquet}}"


def schema_of(name: str):
    if name in SCHEMAS:
        return SCHEMAS[name]
    if name in ENVELOPES:
        return ENVELOPES[name]
    raise KeyError(f"no fixed schema for table {name!r}")


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` as a stream of new files, ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(table_glob(base, name))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything that has arrived, in as many micro-batches as the source limits ask, then stop.

    A scheduler calls this repeatedly (or runs the same writer with a
    processing-time trigger to keep it always on); each run resumes from
    ``checkpoint``.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
