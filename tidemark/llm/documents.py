"""Shared pieces of the training-data operators: the input tables and spreading of large groups."""

from __future__ import annotations

import functools
import os
import tempfile
import zipfile

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


@functools.lru_cache(maxsize=1)
def send_library(context: SparkContext) -> None:
    """Let the executors import this package, whose functions run in their Python workers."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="tidemark-"), "tidemark.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)


def read_input(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One table below ``base``, such as ``documents`` (doc_id, text, lang, source, n_chars)."""
    send_library(spark.sparkContext)
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "documents")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for helper columns, each with underscores added until ``df`` has no such column."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder.

    Ids, hashes, counts and token files are kept this way, never texts.
    The rows outlive lost executors, and later steps don't repeat the work.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def meet_in_blocks(rows: DataFrame, key: str, spread: str, block_rows: int) -> DataFrame:
    """Add ``meet``, a number naming a group of bounded size in which rows of one ``key`` meet.

    Any two rows of a key share a ``meet`` value. A key with up to
    ``block_rows`` rows is one group. The rows of a larger key are dealt to
    blocks by the hash of ``spread`` and each pair of blocks is one group, so a
    row of a key with ``g`` blocks is repeated ``g`` times. Different keys can
    share a value by chance; users compare rows anyway. ``rows`` is read twice
    and should be settled.
    """
    large = (rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > block_rows)
                 .select(key, F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks")))
    large = settle(large)
    if large.isEmpty():
        return rows.withColumn("meet", F.xxhash64(key))
    others = F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1)
    own = F.pmod(F.xxhash64(spread), F.coalesce("_blocks", F.lit(1))).cast("int")
    return (rows.join(large, key, "left").withColumn("_own", own).withColumn("_other", F.explode(others))
                .withColumn("meet", F.when(F.col("_blocks").isNull(), F.xxhash64(key))
                            .otherwise(F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))))
                .drop("_own", "_other", "_blocks"))


def whole_groups(batches, key: str):
    """Regroup Arrow batches, sorted by the long column ``key``, so that no group is cut in two.

    Yields tables of whole groups. Memory holds one batch and the last group.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and held[0].column(key)[0].as_py() == keys[-1]:
            held.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        ready = (held or []) + ([batch.slice(0, cut)] if cut else [])
        if ready:
            yield pa.Table.from_batches(ready).combine_chunks()
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def split_at_groups(table: pa.Table, key: str, rows: int):
    """Cut a table of whole groups into parts of about ``rows`` rows, again of whole groups."""
    keys, begin = table.column(key).to_numpy(), 0
    while begin < len(keys):
        end = int(np.searchsorted(keys, keys[min(begin + rows, len(keys)) - 1], "right"))
        yield table.slice(begin, end - begin)
        begin = end
