"""URL allow and block rules answered by cascades of Bloom filters.

A rule is a host and a path prefix. The keys a URL can match are its host and
parent domains, each with the path prefixes of the lengths that rules have.
Over all those keys of a corpus a cascade is exact: the first filter holds the
listed keys, the second the keys that the first one wrongly lets through, the
third the listed keys that the second lets through, and so on until nothing is
wrong. The first filter takes more bits per listed key the more unlisted keys
there are, so about as many of these pass it as are listed. All levels together
stay in proportion to the rules, however large the corpus, and are sent to every
task; pages are judged in one pass without a join. (The scheme is that of CRLite, Larisch et al., 2017.)
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.documents import settle

HASHES = 4
BITS_PER_KEY = 8
#: Largest filter that is sent to tasks: 256 MiB, enough for some 40 million rules that occur among a trillion keys.
MOST_BITS = 1 << 31


def bit_positions(key: str, level: int, bits: int, hashes: int) -> list[int]:
    """Where ``key`` sets its bits in the filter of ``level``; each level hashes anew."""
    h = xxhash.xxh3_128_intdigest(key.encode(), seed=level)
    step, at = (h >> 64) | 1, h & 0xFFFFFFFFFFFFFFFF
    return [(at + i * step) % bits for i in range(hashes)]


class Cascade:
    """Exact membership for the keys it was built over: alternating filters, listed keys first.

    A filter is its number of hashes and its bits.
    """

    def __init__(self, filters: list[tuple[int, np.ndarray]]):
        self.filters = filters

    def passes(self, key: str, level: int) -> bool:
        hashes, words = self.filters[level]
        return all(int(words[b >> 6]) >> (b & 63) & 1 for b in bit_positions(key, level, len(words) * 64, hashes))

    def __contains__(self, key: str) -> bool:
        for level in range(len(self.filters)):
            if not self.passes(key, level):
                return level % 2 == 1
        return len(self.filters) % 2 == 1


def _filter(keys: DataFrame, level: int, others: int) -> tuple[int, np.ndarray]:
    """A Bloom filter of all ``key`` values; bits are merged by Spark before they reach the driver.

    About as many of ``others`` further keys pass it by chance as it has keys, or fewer.
    """
    n = keys.count()
    hashes, bits = max(HASHES, math.ceil(math.log2(max(1, others) / max(1, n)))), 64
    while bits < n * hashes * BITS_PER_KEY / HASHES:
        bits *= 2
    if bits > MOST_BITS:
        raise ValueError(f"{n} keys need a filter of {bits} bits, more than the {MOST_BITS} that are sent to tasks")

    def words(batches):
        for pdf in batches:
            at = np.array([b for k in pdf["key"] for b in bit_positions(k, level, bits, hashes)], dtype=np.int64)
            mask = np.left_shift(np.uint64(1), (at & 63).astype(np.uint64)).view(np.int64)
            yield pd.DataFrame({"word": at >> 6, "mask": mask})

    merged = keys.select("key").mapInPandas(words, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask"))
    out = np.zeros(bits // 64, dtype=np.uint64)
    for part in merged.toArrow().to_batches():
        out[part.column(0).to_numpy()] = part.column(1).to_numpy().view(np.uint64)
    return hashes, out


def _let_through(cascade: Cascade, level: int):
    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series([cascade.passes(k, level) for k in keys], dtype=bool)

    return passes


def build_cascade(universe: DataFrame, most_levels: int = 64) -> Cascade:
    """Cascade over ``universe`` (key, listed): distinct keys and whether each is on the list."""
    inside = universe.where("listed").select("key")
    outside = universe.where("not listed").select("key")
    filters: list[tuple[int, np.ndarray]] = []
    while not inside.isEmpty() or not filters:
        if len(filters) == most_levels:
            raise RuntimeError("the filter cascade did not end")
        level = len(filters)
        filters.append(_filter(inside, level, outside.count()))
        inside, outside = settle(outside.where(_let_through(Cascade(filters[:]), level)("key"))), inside
    return Cascade(filters)


def split_url(url) -> tuple:
    """``host, path`` columns: after the first ``://`` up to ``/ ? #``, then up to ``? #``; else both empty."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def url_keys(host, path, lengths: list[int]):
    """All rules that could fit a URL, as ``host + path prefix`` strings, longest first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sizes = F.array(*[F.lit(n) for n in sorted(lengths, reverse=True)]).cast("array<int>")
    fitting = F.filter(sizes, lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    by_length = F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key")))
    return F.transform(F.array_sort(by_length), lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules``: verdict, host, path, where a path starts with ``/``. A rule fits
    its host and all subdomains if the URL's path starts with the rule's; the
    longest fitting rule wins, and ``default`` holds where none fits. Null URLs
    and those without ``://`` have an empty host and path and get the default,
    as does every page if there are no rules.
    """
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    host, path = split_url(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    keyed = split.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths))
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict").distinct()
    asked = keyed.select(F.explode("keys").alias("key")).distinct()
    universe = settle(asked.join(listed, "key", "left").groupBy("key").agg(F.collect_set("verdict").alias("verdicts")))
    cascades = {v: build_cascade(universe.select("key", F.array_contains("verdicts", v).alias("listed")))
                for v in ("allow", "block")}

    def first_listed(batches):
        known: dict[str, str | None] = {}
        for pdf in batches:
            found = []
            if len(known) > 1_000_000:
                known.clear()
            for keys in pdf.pop("keys"):
                for key in keys:
                    if key not in known:
                        known[key] = next((v for v, cascade in cascades.items() if key in cascade), None)
                    if known[key]:
                        found.append((key, known[key]))
                        break
                else:
                    found.append((None, default))
            yield pdf.assign(rule=[r for r, _ in found], verdict=[v for _, v in found])

    id_type = split.schema["page_id"].dataType.simpleString()
    return keyed.mapInPandas(first_listed, f"page_id {id_type}, host string, path string, rule string, verdict string")


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) tuples."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")
