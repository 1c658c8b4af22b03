"""Language identification: sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a
bounded sample, with shards running FTRL in parallel and their updates averaged after each pass.
A holdout split of the sample is then used for temperature scaling, so scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.arrays import make_struct_array
from parcelscope.llm.char_ngrams import FEATURES, ngram_counts, tf_idf
from parcelscope.llm.ftrl import Ftrl, fit_temperature, softmax
from parcelscope.llm.selection import sample_training_data
from parcelscope.llm.tasks import sanitize_text, map_texts, iter_text_slices
from parcelscope.workspace import scratch

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"
_LETTER = r"\p{L}"
_PASSAGE_BATCH_SIZE = 128
# Training passages cycle through these word counts, so the model also learns from short texts.
_PASSAGE_WORD_COUNTS = (1, 2, 4, 8, 16, 32, 64)
# One fold of the sample is held out for calibration, provided it has the minimum number of texts.
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_TEXTS = 20


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by `train_language_model`. Its size depends only on the language count."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        return tf_idf(texts, self.idf).dot(self.weights)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        probs = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs[:, 1:] = (
                softmax(self.logits(texts) / self.temperature) * has_letter[:, None]
            )
        labels = pa.array([UNDETERMINED, *self.languages])
        return make_struct_array(
            lang=labels.take(probs.argmax(axis=1)), score=probs.max(axis=1)
        )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of a text's most likely language, `lang`, and its probability, `score`.

    Ties are broken alphabetically. The result is 'und' with score 0 if the text is null or has no
    letters, or if the model has no languages. Long texts are not truncated and the prediction
    depends only on the text, so duplicate rows get the same result.
    """
    return map_texts(model.predict, text, "lang string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep rows whose `text` is classified as one of `languages` with at least `min_score`.

    `languages` defaults to all of the model's languages.
    """
    prediction = predict_language("text", model)
    allowed = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang"].isin(allowed) & (prediction["score"] >= min_score)
    )


def train_language_model(
    docs: DataFrame,
    learner: Ftrl = Ftrl(),
    max_sample_bytes: int = 16 << 20,
    max_languages: int = 64,
    shards: int = 8,
    passes: int = 2,
) -> LanguageModel:
    """Train on the labelled rows of `docs` (`doc_id`, `text`, `lang`) whose text has a letter.

    `doc_id` is used only for sampling. The sample is deduplicated, and the result is independent
    of input partitioning. Empty input produces a model with no languages.

    Args:
        max_sample_bytes: Maximum size of the text sample used to fit the weights and temperature.
        max_languages: Bounds the model size, at 1 MB per language. Exceeding it raises ValueError.
    """
    labelled_df = docs.select(
        "doc_id",
        F.col("lang").cast("string").alias("label"),
        sanitize_text("text").alias("text"),
    ).filter(F.isnotnull("label") & F.col("text").rlike(_LETTER))
    idf = _inverse_document_frequencies(labelled_df)
    sized_df = labelled_df.withColumn("n_bytes", F.octet_length("text"))
    with scratch(docs.sparkSession) as materialize:
        sample_df = sample_training_data(sized_df, max_sample_bytes, max_languages)
        sample_df = materialize(sample_df.select("text", "label", "weight").distinct())
        is_holdout = F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0
        split_counts = (
            sample_df.groupBy("label")
            .agg(F.count_if(is_holdout), F.count_if(~is_holdout))
            .collect()
        )
        languages = tuple(sorted(label for label, _, _ in split_counts))
        can_calibrate = (
            sum(n_holdout for _, n_holdout, _ in split_counts) >= _MIN_CALIBRATION_TEXTS
        )
        is_holdout &= F.col("label").isin(
            [label for label, _, n_train in split_counts if n_train and can_calibrate]
        )

        state = np.zeros((2, FEATURES, len(languages)), np.float32)
        for seed in range(passes if languages else 0):
            train_fn = partial(_train_shard, learner, state, idf, languages, seed)
            state = state + _average_shard_updates(
                sample_df.filter(~is_holdout), train_fn, state.shape, shards, seed
            )
        model = LanguageModel(languages, idf, np.asfortranarray(learner.weights(state)))
        return (
            _calibrate_model(model, sample_df.filter(is_holdout))
            if can_calibrate
            else model
        )


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Each task accumulates counts in a fixed-size array whose last entry is the number of texts.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES + 1, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_text_slices(batch["text"])
        ):
            np.add.at(counts, ngram_counts(texts).features.values, 1)
            counts[FEATURES] += len(texts)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "texts": counts[nonzero_indices]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    counts = np.zeros(FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + counts[FEATURES]) / (1 + counts[:FEATURES]))).astype(
        np.float32
    )


def _average_shard_updates(
    train_df: DataFrame,
    train_fn: Callable[[pa.Table], pa.Table],
    shape: tuple[int, ...],
    shards: int,
    seed: int,
) -> np.ndarray:
    """Run one pass per shard and average each feature's updates over the shards that saw it."""
    sharded_df = train_df.withColumn(
        "shard", F.pmod(F.xxhash64("text", F.lit(seed)), shards)
    )
    # Shards are hash-partitioned, so use extra partitions to reduce collisions.
    updates = sharded_df.repartition(3 * shards, "shard").groupBy("shard")
    updates = updates.applyInArrow(
        lambda shard: train_fn(shard), "cell long, change double"
    )
    mean_updates = (
        updates.groupBy("cell").agg(F.avg("change").alias("change")).toArrow()
    )
    delta = np.zeros(shape, np.float32)
    delta.flat[mean_updates["cell"].to_numpy()] = mean_updates["change"].to_numpy()
    return delta


def _train_shard(
    learner: Ftrl,
    start: np.ndarray,
    idf: np.ndarray,
    languages: tuple[str, ...],
    seed: int,
    shard: pa.Table,
) -> pa.Table:
    """Train for one pass over a shard's shuffled passages and return the sparse state delta."""
    shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
    passages = pa.array(
        [list(_split_passages(text)) for text in shard["text"].to_pylist()]
    )
    texts = passages.flatten()
    parent_indices = passages.value_parent_indices().to_numpy()
    labels = pc.index_in(shard["label"], pa.array(languages)).to_numpy()
    sample_weights = shard["weight"].to_numpy() / shard["weight"].to_numpy().mean()
    order = np.random.default_rng(seed).permutation(len(texts))
    state = start.copy()
    for offset in range(0, len(order), _PASSAGE_BATCH_SIZE):
        batch = order[offset : offset + _PASSAGE_BATCH_SIZE]
        rows = parent_indices[batch]
        learner.learn(
            state, tf_idf(texts.take(batch), idf), labels[rows], sample_weights[rows]
        )
    delta = (state - start).ravel()
    nonzero_indices = np.flatnonzero(delta)
    return pa.table(
        {"cell": nonzero_indices, "change": delta[nonzero_indices].astype(np.float64)}
    )


def _split_passages(text: str) -> Iterator[str]:
    words, offset = text.split(), 0
    for length in cycle(_PASSAGE_WORD_COUNTS):
        if offset >= len(words):
            return
        yield " ".join(words[offset : offset + length])
        offset += length


def _calibrate_model(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(model.logits(texts).tolist())

    logits = map_texts(compute_logits, "text", "array<double>").alias("logits")
    scored = holdout_df.select("label", "weight", logits).toArrow()
    temperature = fit_temperature(
        np.array(scored["logits"].to_pylist()).reshape(-1, len(model.languages)),
        pc.index_in(scored["label"], pa.array(model.languages)).to_numpy(),
        scored["weight"].to_numpy(),
    )
    return replace(model, temperature=temperature)
