"""Tests that a toxicity model trained only on document-level labels locates toxic sentences."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm.arrays import RaggedArray
from parcelscope.llm.noisy_or import Bags
from parcelscope.llm.queries import toxicity_scores
from parcelscope.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, rows

# Nonsense words used as placeholders for insults.
INSULTS = ("grumblefax", "grumblewit", "grumbleox", "grumbleby", "zwölp")


def create_labels_df(spark, data):
    return with_conflicting_columns(frame(spark, "doc_id long, toxic int", data))


def predict_toxicity(spark, model, texts):
    return [
        pred
        for (pred,) in rows(
            create_documents_df(spark, texts).select(score_toxicity("text", model))
        )
    ]


def make_training_examples():
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        words = generate_text(doc_id, rng.randint(4, 300)).split()
        if doc_id % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    return texts, labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_training_examples()
    edge_case_texts = [
        texts[0],
        (None, INSULTS[0]),
        (500, None),
        (501, ""),
        (502, INSULTS[0]),
    ]
    edge_case_labels = [(0, 0), (None, 1), (500, 1), (501, 0), (502, None), (999, 1)]
    docs_df = create_documents_df(spark, texts + edge_case_texts)
    return train_toxicity_model(
        docs_df, create_labels_df(spark, labels + edge_case_labels)
    )


def test_locates_toxic_sentences_in_long_text(spark, model):
    toxic_sentences = ["Kato 😀 ZWÖLP mi! ", "Ne grumbleton ra\n"]
    text = f"{generate_text('a', 4_000)} {toxic_sentences[0]}{generate_text('b', 16)}\n{toxic_sentences[1]}{generate_text('c', 8)}"
    (pred,) = predict_toxicity(spark, model, [text])
    assert [text[start:end] for start, end, _ in pred.offending] == toxic_sentences
    assert (
        pred.score
        >= 1 - np.prod([1 - sentence.score for sentence in pred.offending])
        > 0.9
    )


def test_long_clean_text_is_not_toxic_and_texts_without_words_score_zero(spark, model):
    long_pred, *empty_preds = predict_toxicity(
        spark, model, [generate_text("clean", 30_000), None, "", "?! ..."]
    )
    assert long_pred.score < 0.5 and long_pred.offending == []
    assert empty_preds == [(0.0, [])] * 3


def test_drop_toxic_keeps_clean_rows_unchanged(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_text(1, 9)),
            (1, generate_text(1, 9)),
            (None, None),
            (2, INSULTS[0]),
        ],
    )
    assert rows(drop_toxic(docs_df, model)) == rows(docs_df)[:3]


def test_near_duplicates_of_long_toxic_text_do_not_bias_training(spark):
    texts, labels = make_training_examples()
    clean_text = generate_text("long", 4_000, "bb")
    for doc_id in range(1_000, 1_300):
        words = clean_text.split()
        words[doc_id] = INSULTS[-1]
        texts.append((doc_id, " ".join(words)))
        labels.append((doc_id, 1))
    model = train_toxicity_model(
        create_documents_df(spark, texts), create_labels_df(spark, labels)
    )
    holdout_texts = [
        f"{generate_text(insult, 20)} {insult} {generate_text('end', 20)}"
        for insult in INSULTS
    ]
    clean_pred, *toxic_preds = predict_toxicity(
        spark, model, [clean_text, *holdout_texts]
    )
    assert [pred.score >= 0.5 for pred in toxic_preds] == [True] * len(INSULTS)
    assert clean_pred.score < 0.5


def test_learns_thousands_of_distinct_insults(spark):
    # Synthetic insults, too short to share a stem.
    insults = ["".join(letters) for letters in product("bcdfgjlpqvwxyzäöü", repeat=3)]
    # Both classes use the same prefixes, so the insult is the only signal for the toxic label.
    prefixes = ("Kato.", "Misu.")
    toxic_texts = [f"{prefix} {insult}" for prefix in prefixes for insult in insults]
    texts = toxic_texts + [
        f"{prefix} {n}" for prefix in prefixes for n in range(len(toxic_texts))
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = train_toxicity_model(
        create_documents_df(spark, texts), create_labels_df(spark, labels)
    )
    clean_pred, *toxic_preds = predict_toxicity(
        spark, model, [generate_text("held out", 16), *insults]
    )
    assert clean_pred.score < 0.5 <= min(pred.score for pred in toxic_preds)


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean"])
def test_model_trained_without_toxic_examples_scores_zero(spark, labels):
    model = train_toxicity_model(
        create_documents_df(spark, ["a word"]), create_labels_df(spark, labels)
    )
    assert predict_toxicity(spark, model, ["a word"]) == [(0.0, [])]


def test_single_toxic_example_produces_valid_model(spark):
    model = train_toxicity_model(
        create_documents_df(spark, ["a word"]), create_labels_df(spark, [(0, 1)])
    )
    assert 0.5 < predict_toxicity(spark, model, ["a word"])[0].score <= 1


def test_noisy_or_gradient_matches_finite_differences():
    features = RaggedArray(np.array([0, 1, 1, 0]), np.array([0, 2, 3, 4]))
    bags = Bags(
        *np.array([[1, 0], [1, 3], [5, 2]]), features, homes=np.array([0, 0, 1])
    )

    def loss(bias, w0, w1):
        def clean_probability(*logits):
            return np.prod(1 / (1 + np.exp(bias + np.array(logits))))

        return -np.log(1 - clean_probability(w0 + w1, w1, 0, 0, 0)) - 3 * np.log(
            clean_probability(w0, 0)
        )

    params = np.array([-2.0, 0.5, 1.5])
    numerical_gradient = [
        (loss(*params + step) - loss(*params - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert np.append(*bags.gradient(params[0], params[1:])) == pytest.approx(
        numerical_gradient, rel=1e-5
    )


def test_holdout_precision_and_recall_on_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    holdout_df = (
        toxicity_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    true_positives = F.sum(F.col("toxic") * F.col("predicted"))
    recall, precision = holdout_df.agg(
        true_positives / F.sum("toxic"), true_positives / F.sum("predicted")
    ).first()
    assert recall >= 0.88 and precision >= 0.95
