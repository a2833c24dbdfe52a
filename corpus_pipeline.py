"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns documents with the same
columns; its result is written as Parquet and read again for the next one, so a
lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.documents import free_names, read_documents, read_input
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import score_quality
from tidemark.llm.simhash import near_duplicates
from tidemark.session import scratch_folder, work_dir


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents with (``left_semi``) or without (``left_anti``) their id among ``ids``."""
    (listed,) = free_names(docs, "listed")
    return docs.join(ids.select(F.col("doc_id").alias(listed)), F.col("doc_id").eqNullSafe(F.col(listed)), how)


def accept_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of low quality and toxic ones go."""
    return _only(docs, score_quality(docs, read_input(spark, base, "labels")).where("kept"), "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Lines that match an earlier line go, and with them documents that hold no other words."""
    # The operator's counts must not replace columns that happen to have their names.
    own = dict(zip(("n_lines", "n_removed"), free_names(docs, "n_lines", "n_removed")))
    left = remove_repeated_lines(docs.withColumnsRenamed(own))
    left = left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies stays, the one with the least id."""
    groups = near_duplicates(docs, shingle_words=3, most_bits=2)
    return _only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return _only(docs, find_leaks(docs, read_input(spark, base, "benchmark")), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sources near their target weights: each document as often as the mix takes it, numbered in ``copy``.

    That column replaces one of the same name.
    """
    docs = docs.drop("copy")
    taken_id, copies = free_names(docs, "taken_id", "copies")
    taken = mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias(taken_id), F.col("copies").alias(copies)).distinct()
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col(taken_id)))
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
                .select(*docs.columns, "copy"))


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``; only the last one's result stays in the shared work folder."""
    docs, result = read_documents(spark, base), work_dir(spark, "corpus", uuid.uuid4().hex)
    with scratch_folder(spark, "corpus-stages") as between:
        for number, (_, stage) in enumerate(STAGES, 1):
            path = result if number == len(STAGES) else f"{between}/{number}"
            stage(spark, docs, base).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
