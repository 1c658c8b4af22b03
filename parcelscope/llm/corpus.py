"""Read the Parquet tables in a corpus directory, train models on them, and load the tokenizer.

- `documents`: `doc_id`, `text`, `lang` (where known), and any additional columns.
- `labels`: `doc_id` and `toxic`, for a subset of the documents.
- `benchmark`: the `item_id` and `text` of benchmark items.
- `pages`: `page_id`, `url` and `html`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelscope.llm.bpe import ByteBpe
from parcelscope.llm.language_id import LanguageModel, train_language_model
from parcelscope.llm.selection import is_held_out
from parcelscope.llm.tasks import limit_arrow_batch_size
from parcelscope.llm.toxicity import ToxicityModel, train_toxicity_model
from parcelscope.sources.tables import InputError

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. Also applies `limit_arrow_batch_size` to the session."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_corpus_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on the corpus, excluding the holdout set."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return train_language_model(docs_df.filter(~is_held_out("doc_id")))


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled corpus documents, excluding the holdout set."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs_df, labels_df.filter(~is_held_out("doc_id")))


def load_tokenizer(path: str | None = None) -> ByteBpe:
    """Load the tokenizer at `path`, falling back to the default file in `$TOKENIZER_DIR`."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"Name a tokenizer, or the folder of {TOKENIZER_FILE} in TOKENIZER_DIR"
        )
    return ByteBpe.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
