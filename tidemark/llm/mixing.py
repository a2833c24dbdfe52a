"""Mixing sources to target weights by Pareto order sampling.

Each source has a target in words. A document's expected number of copies is
its source's target over its source's size, times its own weight. The whole
part is certain. The rest is an inclusion probability p, and documents are
ranked by (u / (1 - u)) / (p / (1 - p)) with u a uniform number drawn from the
document's id: the first ones in that order, up to the words still missing,
are an unequal-probability sample of fixed size (Rosen, "On sampling with
probability proportional to size", 1997).

Nothing is ranked in one task: ranks fall into bins, sums per bin give each
bin's start, and only rows of one bin are ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import settle

WORD = r"[^\x20\x09-\x0D]+"
RANK_BINS = 1 << 16


def source_targets(sized: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``source, source_size, target``: shares by weight, at most ``most`` times a source's size.

    ``sized``: source, size. Sources take ``weights`` in turn, ordered by code
    point with null last. What a full source leaves over goes to the others by
    weight until none is above its limit. There is one row per source here, so
    the single-task windows stay small.
    """
    listed = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    listed = listed.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    # Filled in order of limit over weight: the level at which a source is full.
    limit = F.lit(float(most)) * F.col("source_size")
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The first source that is not full fixes the level of all after it.
    leveled = listed.withColumn("limit", limit).withColumn("level", level)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    leveled = leveled.withColumn("fixed", open_level.over(everything)["level"])
    return leveled.select("source", "source_size",
                          F.least(F.col("limit"), F.coalesce(F.col("fixed") * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weight_col: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts words, ``copies`` is how often the mix takes the document
    (0 to ``most``) and ``taken`` is their product. ``weight_col`` may favour
    documents of a source; null or negative weights count as 0. Draws depend on
    ids and ``seed`` only, so reruns agree. Null and empty texts have size 0
    and cost nothing; a source with no words has target 0 and no copies. Rows
    that repeat an id are drawn alike. An empty table gives an empty result.
    """
    own = F.greatest(F.coalesce(F.col(weight_col).cast("double"), F.lit(0.0)), F.lit(0.0)) if weight_col else F.lit(1.0)
    sized = settle(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), own.alias("own"),
                               F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sized, weights, most)
    favour = sized.groupBy(F.col("source").alias("_s")).agg(F.sum(F.col("own") * F.col("size")).alias("_favour"))
    targets = targets.join(favour, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")

    expected = F.when(F.col("_favour") > 0, F.col("own") * F.col("target") / F.col("_favour")).otherwise(0.0)
    expected = F.least(expected, F.lit(float(most)))
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = (sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                 .drop("_source")
                 .withColumn("_expected", expected).withColumn("whole", F.floor("_expected"))
                 .withColumn("p", F.col("_expected") - F.col("whole"))
                 .withColumn("odds", F.when(F.col("p") > 0, (u / (1 - u)) * (1 - F.col("p")) / F.col("p")))
                 .withColumn("rank", F.col("odds") / (1 + F.col("odds")))
                 .withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
                 .drop("_expected", "odds", "_favour", "own"))
    rows = settle(rows)

    certain = rows.groupBy(F.col("source").alias("_source")).agg(
        F.max(F.col("target")).alias("_target"), F.sum(F.col("whole") * F.col("size")).alias("_whole"))
    left = certain.select("_source", (F.col("_target") - F.col("_whole")).alias("missing"))
    bins = rows.where("bin is not null").groupBy("source", "bin").agg(F.sum("size").alias("_words"))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(F.col("source").alias("_bsource"), F.col("bin").alias("_bin"),
                       F.coalesce(F.sum("_words").over(upto), F.lit(0)).alias("_before"))
    inside = (Window.partitionBy("source", "bin").orderBy("rank", "doc_id", "size")
                    .rowsBetween(Window.unboundedPreceding, -1))
    drawn = (rows.join(bins, F.col("source").eqNullSafe(F.col("_bsource")) & (F.col("bin") == F.col("_bin")), "left")
                 .withColumn("_at", F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
                 .join(left, F.col("source").eqNullSafe(F.col("_source")))
                 .withColumn("extra", F.coalesce(F.col("_at") + F.col("size") / 2 <= F.col("missing"), F.lit(False)))
                 .select("doc_id", "source", "size", "source_size", "target", "whole", "rank", "extra", "missing"))
    return _close_gap(settle(drawn))


def _close_gap(drawn: DataFrame) -> DataFrame:
    """Add or take back one document per source where that brings its words nearer to the target."""
    short = F.max("missing") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))
    gaps = drawn.groupBy(F.col("source").alias("_s")).agg(short.alias("gap"))
    off = F.abs(F.abs(F.col("gap")) - F.col("size"))
    fits = F.col("rank").isNotNull() & (F.col("extra") == (F.col("gap") < 0)) & (off < F.abs(F.col("gap")))
    swaps = (drawn.join(gaps, F.col("source").eqNullSafe(F.col("_s"))).where(fits)
                  .groupBy("_s").agg(F.min(F.struct(off.alias("off"), "rank", "doc_id")).alias("swap"))
                  .select("_s", F.col("swap.rank").alias("_rank"), F.col("swap.doc_id").alias("_id")))
    swapped = F.col("_s").isNotNull() | (F.col("_rank").isNotNull())
    out = drawn.join(swaps, F.col("source").eqNullSafe(F.col("_s")) & (F.col("rank") == F.col("_rank"))
                     & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    copies = (F.col("whole") + (F.col("extra") != swapped).cast("long")).alias("copies")
    return (out.select("doc_id", "source", "size", "source_size", "target", copies)
               .withColumn("taken", F.col("copies") * F.col("size")))
