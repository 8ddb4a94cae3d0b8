"""Queries that run each corpus operator on an input directory with its production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.llm import (
    boilerplate,
    chat,
    decontamination,
    language,
    licenses,
    mixing,
    quality,
    simhash,
    substrings,
    token_counts,
)
from rigtally.llm.license_templates import MARKERS, NOTICES

# Assigned cyclically to the sources, sorted in code point order.
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

_BEFORE_BLOCK_TAG_PATTERN = (
    r"(?i)(?=<(?:title|style|script|body|nav|div|article|h[1-6]|p|footer)[\s>])"
)


def read(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document word usage for a data mix 1.5 times the size of the corpus."""
    return mixing.plan_mix(read(spark, input_dir, "documents"), SOURCE_WEIGHTS).usage()


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment
    variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = token_counts.count_tokens(
        read(spark, input_dir, "documents"), tokenizer_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs = read(spark, input_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.train(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's basic counts, quality rule violations and ``kept`` flag."""
    base_rules = F.lit(["too_short", "repeated_words"])
    return quality.assess_quality(read(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def documents_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from each document."""
    docs = read(spark, input_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.strip_boilerplate(
        docs, host_col="source", count_col="n_removed_lines"
    )


def split_page_blocks(pages: DataFrame) -> DataFrame:
    """Extract each web page's host and insert a newline before each HTML block."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", _BEFORE_BLOCK_TAG_PATTERN, "\n").alias("html"),
        boilerplate.extract_host(F.col("url")).alias("host"),
    )


def pages_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove boilerplate HTML blocks, detected per host, from each web page."""
    pages = split_page_blocks(read(spark, input_dir, "pages"))
    return boilerplate.strip_boilerplate(
        pages, id_col="page_id", text_col="html", count_col="n_removed_lines"
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte passages and hash the remaining bytes."""
    zero = F.lit(0).cast("bigint")
    removed_bytes = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return substrings.remove_duplicate_substrings(
        read(spark, input_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report which item it contains."""
    docs = read(spark, input_dir, "documents")
    benchmark = read(spark, input_dir, "benchmark")
    return decontamination.detect_contamination(docs, benchmark)


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's license markers, their positions and all detected licenses."""
    scan_results = licenses.scan_licenses(
        read(spark, input_dir, "documents"), (*MARKERS, *NOTICES)
    )
    markers = F.filter("matches", lambda match: match["template"] < len(MARKERS))

    def format_labels(matches: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(matches["label"])))

    return scan_results.select(
        "doc_id",
        "n_words",
        F.size(markers).cast("bigint").alias("n_base"),
        F.array_min(markers["start"]).cast("bigint").alias("first_word"),
        F.array_max(markers["start"]).cast("bigint").alias("last_word"),
        format_labels(markers).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )


def formatted_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping any that are a prefix of another."""
    return chat.format_chats(read(spark, input_dir, "conversations"))
