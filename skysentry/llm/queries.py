"""The operations over the tables of a data folder; each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysentry.llm import contamination, filter_audit, fingerprints, language_model, mixing, ngram_join, repeats, secrets, source_divergence, token_counts, toxicity, warc
from skysentry.sources.tables import read_table


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a ledger loaded with all documents."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.document_token_totals(read_table(spark, data_dir, "documents"), ranks, "byte_bpe_50k")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85% alike."""
    return ngram_join.ngram_components(read_table(spark, data_dir, "documents"), size=4, percent=85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from reviewed ones."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or reworded."""
    return contamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mixed_sources(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return fingerprints.compared_fingerprints(read_table(spark, data_dir, "documents"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token that looks like a credential, with the probability that it is one."""
    return secrets.scan_secrets(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    found = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as read back from WARC archives, in the order of the merged capture index."""
    index = warc.archived_pages(read_table(spark, data_dir, "pages"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *(c for c in index.columns if c not in first))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.language_model_scores(read_table(spark, data_dir, "documents"), held_out)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's use of terms differs from the other sources of its language, and by which terms."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def filter_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes at each step of every filter order, by language."""
    return filter_audit.filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
