"""Jobs over a data folder's tables, one per operator of this subpackage.

Each takes (spark, folder) and returns the operator's result over the whole
table, with the columns that a downstream check can compare: counts, flags and
hashes in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (decontamination, host_rules, infill, line_dedup, neighbours, ngram_join, packing, passages,
                          personal_data, quality_model, token_files, url_templates)
from tickwise.session import new_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The raw document table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the text rules and come from a host that does."""
    return host_rules.judge(documents(spark, folder)).select(
        "doc_id", *host_rules.SIGNALS, "base_failed", "kept", "host_failed")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to other documents, and a hash of what stays."""
    kept = line_dedup.drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how much of them, and of which items."""
    found = decontamination.contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 4096 ids, and a checksum of the ids laid there."""
    packed = packing.pack(documents(spark, folder), with_ids=True)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as binary files and describe what the files hold."""
    path = new_work_dir(spark, "tokens")
    token_files.write_tokens(documents(spark, folder), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds mail addresses, IP addresses, card and phone numbers.

    The counts and the hash cover identifiers written plainly; ``spans`` also has disguised ones.
    """
    def text_of(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    found = personal_data.find_personal_data(documents(spark, folder)).withColumn("plain", F.filter("spans", lambda x: ~x["disguised"]))
    kinds = F.transform("plain", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(text_of("plain"), 256).alias("base_sha256"), text_of("spans").alias("spans"))


#: Which sites the page table is wanted from: a rule holds for its host, all subdomains and every path it begins.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block by their URL alone."""
    return url_templates.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good and how harmful each document is likely to be, learned from the labelled ones."""
    return quality_model.rate_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: one group id per document."""
    return ngram_join.similar_groups(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which passages of 50 words or more each document shares with others."""
    found = passages.shared_passages(documents(spark, folder))
    return found.select("doc_id", F.size("passages").cast("long").alias("n_passages"), "passages")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rearranged for learning to fill in the middle, with hashes of the new text and of the old one put together again."""
    found = infill.fill_in_middle(documents(spark, folder))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def near_copy_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are near-copies of each other: links and one group id per vector."""
    return neighbours.near_copies(spark.read.parquet(f"{folder}/embeddings.parquet"))
