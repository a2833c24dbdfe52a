"""Training-data jobs over the tables in a folder: each takes ``(spark, folder)`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import decode_tokens, encode_texts, read_definition
from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.documents import read_documents, read_input
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.filter_audit import audit_filters, text_failures
from tidemark.llm.licences import scan_licences
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import score_quality
from tidemark.llm.repeats import kept_sha256, repeated_spans
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.spelling import count_words, spelling_variants
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.url_rules import judge_urls, rule_table

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are identical, and which one of each group stays."""
    return exact_duplicates(read_documents(spark, base))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without its strings of 200 bytes that occur elsewhere."""
    found = repeated_spans(read_documents(spark, base), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), kept_sha256("text", "spans").alias("kept_sha256"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    return mix_sources(read_documents(spark, base)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each document's text without lines that match an earlier line of the corpus."""
    return remove_repeated_lines(read_documents(spark, base).select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked at two or fewer bits."""
    return near_duplicates(read_documents(spark, base), shingle_words=3, most_bits=2)


def licence_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licence names and notices in each document, with where the names stand."""
    found = scan_licences(read_documents(spark, base))
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    best = F.array_max(F.map_values("notices"))
    return found.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
        joined(F.col("names")).alias("base_labels"), joined(F.concat("names", F.map_keys("notices"))).alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The allow or block verdict of every page's URL, and the rule behind it."""
    return judge_urls(read_input(spark, base, "pages"), rule_table(spark, URL_RULES))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, counted in flat token files."""
    return count_tokens(read_documents(spark, base))


def accepted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that the quality classifier keeps, with their scores."""
    return score_quality(read_documents(spark, base), read_input(spark, base, "labels")).where("kept")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, exact or with up to a fifth of their words edited."""
    return find_leaks(read_documents(spark, base), read_input(spark, base, "benchmark"), similarity=0.8)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again: how many tokens it has, and digests of its token ids and decoded text."""
    definition = read_definition()
    decoded = decode_tokens(encode_texts(read_documents(spark, base), definition), definition)
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove from each source, step by step in each of their 120 orders."""
    failures = text_failures(read_documents(spark, base), read_input(spark, base, "labels"))
    letters = {"short": "A", "repetitive": "B", "shouting": "C", "symbols": "D", "copy": "E"}
    return audit_filters(failures, "part", letters, ["good", "toxic"])


def spelling_groups(spark: SparkSession, base: str) -> DataFrame:
    """Words of five letters or more that occur at least three times, under their most used spelling."""
    words = count_words(read_documents(spark, base), slips=97)
    return spelling_variants(words.where("n >= 3 AND length(word) >= 5"))
