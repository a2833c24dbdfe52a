"""Exact duplicate documents by content-defined chunk recipes.

A text is cut into chunks at sentence and line ends, so equal passages give
equal chunks wherever they stand. A chunk's identifier is a 64-bit hash, which
is verified: chunk texts are reduced to their distinct values once, and a hash
that two different texts share is flagged. A document then is its recipe, the
ordered list of identifiers, and two documents are equal if their recipes are.
Whole texts are never compared or shuffled as one value; chunk texts travel
once, after equal ones were combined on the map side.

Only built-in SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import settle

CHUNK_ENDS = "[\\n.!?。！？।]"


def chunk_pattern(least: int = 512, most: int = 4096) -> str:
    """A chunk ends at the first sentence or line end after ``least`` characters, or after ``most``."""
    return f"(?s).{{{least},{most}}}?{CHUNK_ENDS}|.{{1,{most + 1}}}"


def clashing_chunks(chunks: DataFrame) -> DataFrame:
    """``id`` of every identifier that stands for more than one chunk text. ``chunks``: id, chunk."""
    return (chunks.groupBy("id", "chunk").agg(F.lit(1).alias("_one"))
                  .groupBy("id").agg(F.count("*").alias("_texts"))
                  .where(F.col("_texts") > 1).select("id"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     chunk_id=F.xxhash64, pattern: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are equal if their texts are identical, byte for byte; a null
    text counts as empty, and empty texts equal each other. Of equal ones the
    row with the largest id stays. If that very row is repeated, one copy
    stays. A null id is smaller than any other. ``chunk_id`` names the hash
    that gives identifiers. An empty table gives an empty result.
    """
    pattern = pattern or chunk_pattern()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    recipes = settle(texts.select("doc_id", F.transform(chunks, lambda c: chunk_id(c)).alias("recipe"),
                                  F.sha2("text", 256).alias("text_sha256")))
    pieces = texts.select(F.explode(chunks).alias("chunk")).select(chunk_id("chunk").alias("id"), "chunk")
    clashing = settle(clashing_chunks(pieces))
    recipes = recipes.withColumn("longer", F.lit(None).cast("string"))
    if not clashing.isEmpty():
        # Recipes that hold an ambiguous identifier get a longer one beside it.
        unsure = (recipes.select("recipe").distinct().select("recipe", F.explode("recipe").alias("id"))
                         .join(clashing, "id", "left_semi").select("recipe").distinct()
                         .withColumn("unsure", F.lit(True)))
        recipes = (recipes.join(unsure, "recipe", "left")
                          .withColumn("longer", F.when(F.col("unsure"), F.col("text_sha256"))).drop("unsure"))
    groups = (recipes.groupBy("recipe", "longer").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                     .where(F.col("group_size") > 1))
    joined = recipes.alias("r").join(groups.alias("g"), (F.col("r.recipe") == F.col("g.recipe"))
                                     & F.col("r.longer").eqNullSafe(F.col("g.longer")), "left")
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id"))
    return (joined.select("r.doc_id", F.when(F.col("group_size").isNull(), F.col("r.doc_id"))
                          .otherwise(F.col("keep_id")).alias("keep_id"),
                          F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "r.text_sha256")
                  .withColumn("_copy", copy)
                  .select("doc_id", "keep_id", "group_size",
                          (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
                          "text_sha256"))
