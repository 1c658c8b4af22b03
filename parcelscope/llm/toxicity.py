"""Toxicity scoring by multiple-instance learning: sentence scores learned from document labels.

A document is toxic if any of its sentences is, so sentence scores are combined by noisy-or and the
combined score is fitted to the labels. A single insult is therefore not diluted by a long text, and
a document's score can be attributed to specific sentences.

Spark counts features over a size-bounded sample and selects as cues those overrepresented in toxic
documents. The sample is reduced to its cues and fitted on the driver, where an L1 penalty
determines which cues get a non-zero weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.arrays import RaggedArray, run_offsets, make_struct_array
from parcelscope.llm.near_duplicates import near_duplicates
from parcelscope.llm.noisy_or import Bags, fit_noisy_or, hazard, hazard_to_probability
from parcelscope.llm.selection import sample_training_data
from parcelscope.llm.sentences import Sentences
from parcelscope.llm.tasks import sanitize_text, iter_slice_bounds, map_texts
from parcelscope.workspace import scratch

_SCORE_TYPE = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)
# Minimum toxic document count and lift (toxic rate / clean rate) for a feature to become a cue.
_MIN_TOXIC_DOCUMENTS = 2
_MIN_LIFT = 3
_PREFILTER_SLOTS = 1 << 16
# Larger slices pre-aggregate more repeated features, which reduces shuffle volume.
_COUNTING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model in which a sentence's logit is `bias` plus the weights of its cues.

    `cues` holds the feature hashes in ascending order.
    """

    bias: float
    cues: np.ndarray
    weights: np.ndarray

    def score(self, threshold: float, texts: pa.Array) -> pa.StructArray:
        sentences = Sentences.of(texts)
        cue_indices = _find_cue_indices(sentences, self.cues)
        hazards = hazard(
            self.bias
            + RaggedArray(self.weights[cue_indices.values], cue_indices.offsets).sums()
        )
        hazards_by_text = RaggedArray(hazards, sentences.starts.offsets)
        scores = hazard_to_probability(hazards_by_text.sums())
        text_ids = hazards_by_text.owners()
        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, text_ids, hazards)
        is_top_contributor = (scores[text_ids] >= threshold) & (
            hazards == max_hazards[text_ids]
        )
        flagged_ids = np.flatnonzero(
            is_top_contributor | (hazard_to_probability(hazards) >= threshold)
        )
        spans = make_struct_array(
            start=sentences.starts.values[flagged_ids],
            end=sentences.ends[flagged_ids],
            score=hazard_to_probability(hazards[flagged_ids]),
        )
        offending = RaggedArray.of_owned(
            spans, text_ids[flagged_ids], len(texts)
        ).to_lists()
        return make_struct_array(score=scores, offending=offending)


def score_toxicity(
    text: Column | str, model: ToxicityModel, threshold: float = 0.5
) -> Column:
    """Return a struct of the text's toxicity probability, `score`, and its `offending` sentences.

    Offending sentences are those that reach `threshold`. If only the text as a whole reaches it,
    the highest-scoring sentence is returned, along with any ties. Each has a `score` and zero-based
    `start` and `end` offsets in code points. Text that is null or has no words scores 0. Long texts
    are not truncated, and the score depends only on the text, so duplicate rows score the same.
    """
    return map_texts(partial(model.score, threshold), text, _SCORE_TYPE)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `text` scores below the threshold."""
    return docs.filter(score_toxicity("text", model, threshold)["score"] < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_bytes: int = 48 << 20,
    l1_penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the `docs` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Null IDs and labels are ignored, and an ID with conflicting labels is treated as toxic. Exact
    and near duplicates with the same label together count as one document. If there are no toxic
    examples, the model scores everything 0.

    Args:
        max_sample_bytes: The maximum size of the training text, split equally between the labels.
        l1_penalty: The L1 penalty on each cue's weight, divided by the cue's toxic document count.
    """
    with scratch(docs.sparkSession) as materializer:
        sample = materializer(_sample_labelled_docs(docs, labels, max_sample_bytes))
        if sample.filter("toxic").isEmpty():
            return ToxicityModel(-np.inf, np.zeros(0, np.int64), np.zeros(0))
        duplicate_weights = materializer(_compute_duplicate_weights(sample))
        class_counts = dict(
            duplicate_weights.groupBy("toxic").agg(F.round(F.sum("share"))).collect()
        )
        sample = sample.join(F.broadcast(duplicate_weights), ["key", "toxic"])
        cue_counts = _select_cues(
            sample, class_counts[True], class_counts.get(False, 0)
        ).sort_by("feature")
        cues = cue_counts["feature"].to_numpy()
        bias, weights = fit_noisy_or(
            _build_bags(sample, cues), l1_penalty / cue_counts["toxic"].to_numpy()
        )
    return ToxicityModel(bias, cues[weights > 0], weights[weights > 0])


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Sample documents by size and label alone, so that only the sampled texts are shuffled."""
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("string").alias("label")
    )
    doc_sizes = texts.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("n_bytes")
    )
    sampled_ids = sample_training_data(
        doc_sizes.join(valid_labels, "doc_id"), max_bytes, max_labels=2
    )
    # Safe to broadcast: the sample's byte budget also caps its row count.
    sample = texts.join(F.broadcast(sampled_ids), "doc_id")
    sample = sample.select(
        "text", (F.col("label") == "1").alias("toxic"), "weight"
    ).distinct()
    return sample.withColumn("key", F.xxhash64("text", "toxic"))


def _compute_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Give each text a `share` of 1 / n, where n counts its near-duplicate group within its label."""
    groups = near_duplicates(sample.select(F.col("key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id")
    members = sample.select("key", "toxic").join(F.broadcast(groups), "key")
    group_weights = members.groupBy("component_id", "toxic").agg(
        (1 / F.count("*")).alias("share")
    )
    return members.join(F.broadcast(group_weights), ["component_id", "toxic"]).drop(
        "component_id"
    )


def _select_cues(sample: DataFrame, n_toxic: float, n_clean: float) -> pa.Table:
    """Return the features overrepresented in toxic documents, with their toxic document counts."""
    counts = sample.mapInArrow(
        _count_features, "feature long, toxic double, clean double"
    )
    # Round so that a duplicate group's weights add up to one regardless of summation order.
    totals = (F.round(F.sum(name), 8).alias(name) for name in ("toxic", "clean"))
    counts = counts.groupBy("feature").agg(*totals)
    toxic_rate = F.col("toxic") / n_toxic
    clean_rate = F.col("clean") / max(n_clean, 1)
    is_cue = (F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (
        toxic_rate >= _MIN_LIFT * clean_rate
    )
    return counts.filter(is_cue).select("feature", "toxic").toArrow()


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency, weighted by `share`, per slice of same-label texts."""
    for batch in batches:
        for is_toxic in (False, True):
            label_batch = batch.filter(pc.equal(batch["toxic"], is_toxic))
            texts = label_batch["text"]
            duplicate_weights = label_batch["share"].to_numpy()
            for start, stop in iter_slice_bounds(
                pc.binary_length(texts).to_numpy(), _COUNTING_SLICE_BYTES
            ):
                sentences = Sentences.of(texts[start:stop])
                text_ids = start + sentences.starts.owners()[sentences.holders]
                order = np.lexsort((text_ids, sentences.features))
                unique_indices = order[
                    run_offsets(sentences.features[order], text_ids[order])[:-1]
                ]
                features = sentences.features[unique_indices]
                weights_by_feature = RaggedArray(
                    duplicate_weights[text_ids[unique_indices]], run_offsets(features)
                )
                features = features[weights_by_feature.offsets[:-1]]
                counts = weights_by_feature.sums()
                yield pa.record_batch(
                    {
                        "feature": features,
                        "toxic": counts * is_toxic,
                        "clean": counts * (not is_toxic),
                    }
                )


def _build_bags(sample: DataFrame, cues: np.ndarray) -> Bags:
    def featurize(texts: pa.Array) -> pa.StructArray:
        sentences = Sentences.of(texts)
        cue_indices = _find_cue_indices(sentences, cues)
        matched_sentence_ids = np.flatnonzero(cue_indices.lengths)
        text_ids = sentences.starts.owners_at(matched_sentence_ids)
        cues_by_text = RaggedArray.of_owned(
            cue_indices.take(matched_sentence_ids).to_lists(), text_ids, len(texts)
        )
        return make_struct_array(
            size=sentences.starts.lengths, cued=cues_by_text.to_lists()
        )

    bag = map_texts(featurize, "text", "size long, cued array<array<long>>").alias(
        "bag"
    )
    featurized = sample.select("key", "toxic", "weight", "share", bag)
    table = featurized.toArrow().sort_by("key").flatten()
    bag_cues = table["bag.cued"].combine_chunks()
    sample_weights = table["weight"].to_numpy()
    duplicate_weights = table["share"].to_numpy()
    return Bags(
        labels=table["toxic"].to_numpy().astype(float),
        worth=duplicate_weights
        * sample_weights
        / np.average(sample_weights, weights=duplicate_weights),
        sizes=table["bag.size"].to_numpy(),
        features=RaggedArray.of_lists(bag_cues.flatten()),
        homes=bag_cues.value_parent_indices().to_numpy(),
    )


def _find_cue_indices(sentences: Sentences, cues: np.ndarray) -> RaggedArray:
    """Return, for each sentence, the distinct indices into `cues` of the features it contains."""
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[cues & (_PREFILTER_SLOTS - 1)] = True
    candidates = np.flatnonzero(prefilter[sentences.features & (_PREFILTER_SLOTS - 1)])
    cue_indices = (
        np.searchsorted(cues, sentences.features[candidates], side="right") - 1
    )
    is_cue = cues[cue_indices] == sentences.features[candidates]
    encoded_pairs = np.unique(
        sentences.holders[candidates[is_cue]] * len(cues) + cue_indices[is_cue]
    )
    sentence_ids, cue_indices = np.divmod(encoded_pairs, max(len(cues), 1))
    return RaggedArray.of_owned(cue_indices, sentence_ids, len(sentences.ends))
