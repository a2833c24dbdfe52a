"""What each filter of a cleaning chain removes, in every order in which the chain could run.

Filters overlap: a document that fails two of them is removed by whichever runs
first. Which filters have already run is a state of a lattice with one state
per subset, and running one more filter is an edge. Documents are counted once
per combination of failed filters, and every edge gets its removals from those
counts. The number of orders that pass through an edge is the number that reach
its lower state times the number that leave its upper one. Both come from one
pass over the lattice in each direction, so removals summed over all orders
(each filter's Shapley value times their number) need no order written out.
The steps of a single order are a path, read off the same edges.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import settle

#: Orders grow with the factorial of the filters: seven have 5,040.
MOST_FILTERS = 7


def orders_through_edges(filters: int) -> dict[tuple[int, int], int]:
    """For every edge ``(state, filter)``, how many orders of all filters take it.

    A state is a bit mask of the filters that have run.
    """
    full = (1 << filters) - 1
    edges = [(state, f) for state in range(full + 1) for f in range(filters) if not state >> f & 1]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    # Adding a filter makes the mask larger, so each state is settled before its edges are followed.
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state, f in edges}


def count_failures(rows: DataFrame, part: str, filters: list[str], marks: list[str]) -> DataFrame:
    """``part, failed, n`` and a count for each of ``marks``: documents by the set of filters that they fail.

    ``filters`` and ``marks`` name boolean columns; null counts as false.
    """
    failed = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    return (rows.groupBy(part, failed.alias("failed"))
                .agg(F.count("*").alias("n"), *[F.count_if(F.coalesce(name, F.lit(False))).alias(name) for name in marks]))


def edge_counts(failures: DataFrame, part: str, filters: int, marks: list[str]) -> DataFrame:
    """What each filter does in each state: one row per part and edge, zeros included."""
    ways = orders_through_edges(filters)
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(f).alias("filter"), F.lit(n).cast("long").alias("orders"))
                      for (state, f), n in ways.items()])
    bit = F.call_function("shiftleft", F.lit(1), F.col("edge.filter"))
    fails = F.col("failed").bitwiseAND(bit) != 0
    gone = F.col("failed").bitwiseAND(F.col("edge.state")) != 0

    def total(where: Column, what: str = "n") -> Column:
        return F.sum(F.when(where, F.col(what)).otherwise(0))

    counts = (failures.withColumn("edge", F.explode(edges))
                      .groupBy(part, "edge")
                      .agg(total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
                           total(fails & gone).alias("redundant"), total(F.col("failed") == bit).alias("unique_fails"),
                           *[total(fails & ~gone, name).alias(f"{name}_lost") for name in marks]))
    same = Window.partitionBy(part, "edge.filter")
    return (counts.withColumn("shapley", F.sum(F.col("removed") * F.col("edge.orders")).over(same))
                  .select("*", "edge.state", "edge.filter").drop("edge"))


def audit_filters(rows: DataFrame, part: str, filters: Mapping[str, str], marks: list[str]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``rows``: one row per document, with a boolean column for each filter
    (``filters`` gives each one's letter) that is true where the document fails
    it, and one for each of ``marks``, such as documents known to be good.

    Returns ``part``, ``filter_order`` (letters in running order), ``step``
    (from 1) and counts of documents: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing the step's filter but already removed),
    ``unique_fails`` (failing no other filter), ``<mark>_lost`` (removed by the
    step) and ``shapley``, what the step's filter removes summed over all
    orders. An empty table has no parts and gives no rows.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"orders of more than {MOST_FILTERS} filters are too many to list")
    letters = list(filters.values())
    counts = edge_counts(count_failures(rows, part, list(filters), marks), part, len(filters), marks)
    steps = [("".join(letters[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
             for order in itertools.permutations(range(len(letters))) for step in range(len(letters))]
    paths = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return (counts.join(F.broadcast(paths), ["state", "filter"])
                  .select(part, "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                          *[f"{name}_lost" for name in marks], "shapley"))


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, five failed filters and two marks for every row of ``docs`` (doc_id, text, source).

    * ``short``: fewer than 50 words;
    * ``repetitive``: fewer than 65 % of the words differ;
    * ``shouting``: more than 5 % of the characters are A to Z;
    * ``symbols``: one of ``#$%&*|`` occurs;
    * ``copy``: a row with a smaller doc_id has the same text.

    ``good`` and ``toxic`` are 1 in ``labels`` (doc_id, quality, toxic). Words
    lie between white space. A null text is empty and a null source an empty
    name; a null doc_id counts as the largest. Rows that repeat a doc_id are no
    copies of each other. Texts are compared by their SHA-256.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    # Split leaves an empty string before leading and after trailing white space.
    words = F.split("text", r"[\x20\x09-\x0D]+")
    n = F.size(F.array_remove(words, ""))
    rows = read.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), (n < 50).alias("short"),
        (100 * F.size(F.array_except(words, F.array(F.lit("")))) < 65 * n).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("shouting"),
        F.col("text").rlike("[#$%&*|]").alias("symbols"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Narrow rows are kept, so texts are read once for the two steps that follow.
    rows = settle(rows.join(marks, "doc_id", "left"))
    firsts = rows.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"))
    return rows.join(firsts, (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first")), "left").select(
        "part", "short", "repetitive", "shouting", "symbols", F.col("same").isNull().alias("copy"), "good", "toxic")
