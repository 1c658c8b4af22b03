"""Turn raw documents into training tokens: python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which
also holds the classifier training data and the benchmark. All stages except the last only filter
rows, so they preserve the input schema regardless of column names. Every stage returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope import build_session
from parcelscope.llm import bpe
from parcelscope.llm.corpus import (
    train_corpus_language_model,
    train_corpus_toxicity_model,
    load_tokenizer,
    read_corpus_table,
)
from parcelscope.llm.decontamination import drop_contaminated
from parcelscope.llm.language_id import filter_by_language
from parcelscope.llm.minhash import MinHash
from parcelscope.llm.near_duplicates import drop_near_duplicates
from parcelscope.llm.tasks import limit_arrow_batch_size
from parcelscope.llm.toxicity import drop_toxic
from parcelscope.sources.results import OutputFolder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or miss the 0.5 language confidence threshold."""
    return filter_by_language(
        docs, train_corpus_language_model(spark, sf_dir), min_score=0.5
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a toxicity probability of at least 0.5. Null and empty texts are kept."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir), threshold=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per near-duplicate cluster. Texts without words are kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold_pct=80))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that overlap the benchmark by at least 5%, based on 13-word n-grams."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text, treating null as empty, and flag whether it round-trips."""
    limit_arrow_batch_size(spark)
    encoded = bpe.encode_with_round_trip_check("text", load_tokenizer())
    return docs.select(
        "doc_id",
        encoded["ids"].alias("token_ids"),
        F.size(encoded["ids"]).cast("long").alias("n_tokens"),
        encoded["round_trips"].alias("round_trips"),
    )


STAGES = [
    ("language_id", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet under the stage name."""
    output = OutputFolder(spark, output_dir, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(output / name, mode="overwrite")
        docs = output.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="the folder to save each stage's result in")
    folders = parser.parse_args()
    run(build_session(), folders.corpus_dir, folders.output_dir).show()
