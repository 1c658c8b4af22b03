"""Queries that apply each corpus operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import bpe
from parcelscope.llm.corpus import (
    train_corpus_language_model,
    train_corpus_toxicity_model,
    load_tokenizer,
    read_corpus_table,
)
from parcelscope.llm.decontamination import benchmark_overlap
from parcelscope.llm.html_text import extract_text
from parcelscope.llm.language_id import predict_language
from parcelscope.llm.minhash import MinHash
from parcelscope.llm.near_duplicates import near_duplicates
from parcelscope.llm.page_archives import PAGE_ID_HEADER, archive_pages
from parcelscope.llm.selection import is_held_out
from parcelscope.llm.tasks import prevent_inlining
from parcelscope.llm.token_counts import compute_length_histogram
from parcelscope.llm.toxicity import score_toxicity
from parcelscope.llm.warc import build_archive_index, read_archives
from parcelscope.workspace import new_scratch_path


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicates(docs, MinHash(shingle_words=4, threshold_pct=80))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences.

    The 20% holdout set is excluded from training.
    """
    toxicity = score_toxicity("text", train_corpus_toxicity_model(spark, data_dir))
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        toxicity["score"].alias("score"),
        (toxicity["score"] >= 0.5).cast("int").alias("predicted"),
        F.size(toxicity["offending"]).cast("long").alias("n_offending"),
        F.to_json(toxicity["offending"]).alias("offending"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability.

    The 20% holdout set is excluded from training.
    """
    prediction = predict_language("text", train_corpus_language_model(spark, data_dir))
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and all visible text from each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return pages.select("page_id", extract_text("html").alias("page")).select(
        "page_id", "page.*"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count documents by token length, with totals, quantiles and truncation statistics."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_length_histogram(docs, load_tokenizer(tokenizer_path))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back and return the record index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = archive_pages(pages, output_dir or new_scratch_path(spark, "archives"))
    return build_archive_index(read_archives(archives)).select(
        F.col("headers")[PAGE_ID_HEADER].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_headers")[PAGE_ID_HEADER].cast("long").alias("refers_to"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of the token IDs and decoded text."""
    tokenizer = load_tokenizer(tokenizer_path)
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", prevent_inlining(bpe.encode("text", tokenizer)).alias("ids")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram word overlap with the benchmark and the items it matches."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
