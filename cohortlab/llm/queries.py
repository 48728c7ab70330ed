"""Corpus jobs: each reads the tables of a folder and applies one operator."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    alignment,
    archive,
    decontaminate,
    filter_audit,
    mixing,
    pages,
    quality,
    repeats,
    sharding,
    simhash,
    token_counts,
    topk,
)
from cohortlab.llm.tables import read_table

#: Tokens by language and kind of source; sources that are not named here are curated.
BULK_SOURCES = ("src0",)
MIX_WEIGHTS = {
    ("bulk",): 0.3, ("curated",): 0.7,
    ("bulk", "en"): 0.7, ("bulk", "de"): 0.1, ("bulk", "fr"): 0.1, ("bulk", "es"): 0.1,
    ("curated", "en"): 0.55, ("curated", "de"): 0.15, ("curated", "fr"): 0.15, ("curated", "es"): 0.15,
}


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    labels = read_table(spark, folder, "labels").where(~held_out())
    return quality.fit(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, with the verdict at 0.3."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    name = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), name.alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with the number of edits."""
    found = decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "edits")


def words(text: str = "text") -> Column:
    return F.regexp_count(F.col(text), F.lit(r"\S+"))


def domain(source: str = "source") -> Column:
    return F.when(F.col(source).isin(*BULK_SOURCES), "bulk").otherwise("curated")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run of as many words as the corpus has reads, and
    in which pass, when languages and sources are mixed to their weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", domain().alias("domain"), "lang", "source", words().alias("words"))
    return mixing.mix(docs, ["domain", "lang", "source"], "words", MIX_WEIGHTS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = sharding.shuffle_into_shards(docs)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, as read back from there: what each record
    holds, and which page has its payload."""
    archives = archive.archive_pages(read_table(spark, folder, "pages"))
    found = archive.read_archives(archives, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner products."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", topk.quantised(F.col("embedding")).alias("embedding"))
    found = topk.top_k(vectors, F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = pages.main_text(read_table(spark, folder, "pages"), pages.train())
    return found.withColumn("n_chars", F.length("text").cast("long"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that come earlier."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary divide every document, and how common its
    links between the two are in the corpus."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligner = alignment.Aligner(files[0].read_text(), files[1].read_bytes())
    found = alignment.align_texts(read_table(spark, folder, "documents"), aligner)
    return found.withColumnRenamed("id", "doc_id")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 4,096."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, token_counts.piece_merges(tokenizer_file("piece_bpe_32k.model")))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
