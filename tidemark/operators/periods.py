"""Period statistics: counts per entity and period, activity flags, top-k, running totals.

The counting path aggregates to the finest grain (day) once and derives weeks
and months from those partial counts, so the large input is scanned and
shuffled a single time. Partial (map-side) aggregation keeps a hot entity from
skewing the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import bucket
from tidemark.functions.numeric import growth_ratio

DEFAULT_THRESHOLDS = {"day": 1, "week": 5, "month": 25}


def period_counts(df: DataFrame, entity: str, ts: str, grains: Sequence[str] = ("day", "week", "month"),
                  count_name: str = "orders_received") -> DataFrame:
    """Rows per entity and period for each grain: ``grain, period_start, <entity>, <count_name>``.

    Each input row counts once. A NULL entity is a group like any other.
    """
    daily = (df.groupBy(bucket(ts, "day").alias("day"), F.col(entity))
               .agg(F.count(F.lit(1)).alias("_n")))
    periods = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), bucket("day", g).alias("period_start")) for g in grains
    ]))
    return (daily.select(periods.alias("_p"), F.col(entity), "_n")
                 .groupBy(F.col("_p.grain").alias("grain"), F.col("_p.period_start").alias("period_start"),
                          F.col(entity))
                 .agg(F.sum("_n").alias(count_name)))


def threshold_for_grain(grain: str | Column, thresholds: Mapping[str, int]) -> Column:
    g = F.col(grain) if isinstance(grain, str) else grain
    expr = None
    for name, k in thresholds.items():
        expr = F.when(g == name, F.lit(k)) if expr is None else expr.when(g == name, F.lit(k))
    return expr


def with_active_flag(counts: DataFrame, thresholds: Mapping[str, int] = DEFAULT_THRESHOLDS,
                     count_col: str = "orders_received") -> DataFrame:
    """Add ``is_active``: 1 when the count reaches its grain's threshold."""
    k = threshold_for_grain("grain", thresholds)
    return counts.withColumn("is_active", F.when(F.col(count_col) >= k, 1).otherwise(0))


def active_counts(flagged: DataFrame) -> DataFrame:
    """Active entities per observed period, tagged with the month holding the period start.

    Flags are summed, so a period with rows but no active entity counts 0.
    """
    return (flagged.groupBy("grain", "period_start")
                   .agg(F.sum("is_active").cast("bigint").alias("num_active_sellers"))
                   .withColumn("placed_month", F.trunc("period_start", "month"))
                   .select("grain", "period_start", "placed_month", "num_active_sellers"))


def monthly_rollup(stats: DataFrame) -> DataFrame:
    """Per month: the monthly count and the mean weekly and daily counts.

    Months come from the monthly statistics; a week belongs to the month of its
    Monday, so a week starting in a month with no rows is dropped, and a month
    in which no observed week starts gets a NULL weekly mean. One aggregation
    replaces the month-to-week-to-day joins, whose fan-out repeats every value
    equally often and so leaves the means unchanged.
    """
    g = F.col("grain")
    n = F.col("num_active_sellers")
    return (stats.groupBy("placed_month")
                 .agg(F.max(F.when(g == "month", n)).alias("monthly_active_sellers"),
                      F.avg(F.when(g == "week", n).cast("double")).alias("avg_weekly_active_sellers"),
                      F.avg(F.when(g == "day", n).cast("double")).alias("avg_daily_active_sellers"))
                 .where(F.col("monthly_active_sellers").isNotNull()))


def top_k(df: DataFrame, group: Sequence[str], key: str, metric: str, k: int,
          rank_name: str = "rank") -> DataFrame:
    """The ``k`` rows per group with the largest ``metric``; ties by ``key`` ascending, NULL last.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a group's candidates are cut to ``k`` map-side.
    """
    order = [F.col(metric).desc(), F.col(key).asc_nulls_last()]
    w = Window.partitionBy(*[F.col(c) for c in group]).orderBy(*order) if group else None
    if w is None:
        raise ValueError("top_k needs a group; use a constant column for a single ranking")
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= k))


def previous(df: DataFrame, value: str, by: Sequence[str], order: str, name: str) -> DataFrame:
    """The previous row's ``value`` per ``by`` in ``order`` (NULL on the first row)."""
    return df.withColumn(name, F.lag(value).over(Window.partitionBy(*by).orderBy(order)))


def cumulative_growth(weekly: DataFrame, by: Sequence[str], order: str = "placed_week",
                      value: str = "weekly_sales", gmv: str = "gmv",
                      rate: str = "gmv_growth_rate") -> DataFrame:
    """Running total of ``value`` and its ratio to the previous row's running total.

    Both windows share partitioning and order, so Spark runs them on one shuffle
    and one sort. The input is already aggregated per period, so a hot key adds
    at most one row per period.
    """
    w = Window.partitionBy(*by).orderBy(order)
    running = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = weekly.withColumn(gmv, running.cast("decimal(38,2)"))
    return out.withColumn(rate, growth_ratio(F.col(gmv), F.lag(gmv).over(w)))
