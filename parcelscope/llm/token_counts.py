"""Exact token statistics from a histogram of document lengths in tokens.

The corpus is tokenized once and aggregated by length. The histogram is small, since n distinct
lengths require about n * n / 2 tokens, and its suffix sums give exact totals, quantiles and
truncation losses for any context limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.bpe import ByteBpe, token_count
from parcelscope.operators.ordering import with_running_totals
from parcelscope.workspace import materialize, scratch

_CUMULATIVE_DOCUMENTS_SQL = "(total_documents - documents_at_least + documents)"


def compute_length_histogram(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return one row per distinct token length, `n_tokens`, of the full `text` values in `docs`.

    Null or empty text has length 0, duplicate rows are counted separately, and empty input produces
    no rows. Only the `text` column is read. Each row also contains:

    - `documents`: the number of documents of exactly this length.
    - `documents_at_least`, `tokens_at_least`: document and token counts for this length or longer.
    - `total_documents`, `total_tokens`: document and token counts across all lengths.
    - `share_at_most`: the fraction of documents of this length or shorter.
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length.
    """
    counts = docs.groupBy(token_count("text", tokenizer).alias("n_tokens"))
    counts = counts.agg(F.count("*").alias("documents"))
    length = F.col("n_tokens")
    sum_columns = {
        "documents_at_least": "documents",
        "tokens_at_least": length * F.col("documents"),
    }
    with scratch(docs.sparkSession) as materializer:
        suffix_sums = with_running_totals(
            materializer(counts), [], [length.desc()], sum_columns, materializer
        ).withColumnsRenamed(
            {
                "documents_at_least_total": "total_documents",
                "tokens_at_least_total": "total_tokens",
            }
        )
        shorter_doc_tokens = F.col("total_tokens") - F.col("tokens_at_least")
        return materialize(
            suffix_sums.select(
                *(
                    "n_tokens",
                    "documents",
                    *sum_columns,
                    "total_documents",
                    "total_tokens",
                ),
                F.expr(f"{_CUMULATIVE_DOCUMENTS_SQL} / total_documents").alias(
                    "share_at_most"
                ),
                (shorter_doc_tokens + length * F.col("documents_at_least")).alias(
                    "truncated_tokens"
                ),
            )
        )


def compute_token_totals(histogram: DataFrame) -> DataFrame:
    """Return one row of total `documents`, total `tokens` and `longest` length; zeros if empty."""
    source_columns = {
        "documents": "total_documents",
        "tokens": "total_tokens",
        "longest": "n_tokens",
    }
    return histogram.agg(
        *(
            F.zeroifnull(F.max(source)).alias(name)
            for name, source in source_columns.items()
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return, for each quantile `share`, the smallest `n_tokens` covering that share of documents."""
    if not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError(f"Shares lie between 0 and 1, unlike some of {quantiles}")
    decimal_quantiles = F.lit([str(quantile) for quantile in quantiles]).cast(
        "array<decimal(13, 12)>"
    )
    exploded = histogram.withColumn("share", F.explode(decimal_quantiles))
    candidates = exploded.filter(
        f"{_CUMULATIVE_DOCUMENTS_SQL} >= share * total_documents"
    )
    by_quantile = candidates.groupBy(F.col("share").cast("double").alias("share"))
    return by_quantile.agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_losses(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` for each context `limit`."""
    if any(limit < 0 for limit in limits):
        raise ValueError(f"Limits cannot be negative, unlike some of {limits}")
    exploded = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    is_truncated = F.col("n_tokens") > F.col("limit")
    # Suffix sums decrease with length, so the maximum belongs to the shortest length over the limit.
    n_truncated_docs, truncated_doc_tokens = (
        F.max(F.when(is_truncated, F.col(name)).otherwise(0))
        for name in ("documents_at_least", "tokens_at_least")
    )
    tokens_lost = truncated_doc_tokens - F.col("limit") * n_truncated_docs
    return exploded.groupBy("limit").agg(
        n_truncated_docs.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
