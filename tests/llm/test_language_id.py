"""Tests for language ID on held-out texts, and for FTRL and calibration against known values."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelscope.llm.arrays import RaggedArray
from parcelscope.llm.char_ngrams import FEATURES, ngram_counts, tf_idf
from parcelscope.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from parcelscope.llm.language_id import (
    filter_by_language,
    predict_language,
    train_language_model,
)
from parcelscope.llm.queries import document_languages
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, rows

LANGUAGES = ("aa", "bb", "cc")


def create_labelled_df(spark, data):
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string, lang string", data)
    )


def predict_languages(spark, model, texts):
    return [
        tuple(pred)
        for (pred,) in rows(
            create_documents_df(spark, texts).select(predict_language("text", model))
        )
    ]


@pytest.fixture(scope="module")
def training(spark):
    data = [
        (n, generate_text(n, 40, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(240)
    ]
    edge_cases = [
        (None, generate_text(0, 9), "aa"),
        (1, None, "bb"),
        (2, "12 !", "dd"),
        (3, "x", None),
        data[0],
    ]
    return create_labelled_df(spark, data + edge_cases)


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


def test_predicts_language_of_unseen_texts_using_full_text(spark, model):
    mixed_language_text = (
        f"{generate_text(0, 500, 'aa')} {generate_text(0, 60_000, 'bb')}"
    )
    texts = [
        *(generate_text("new", 3, lang).upper() for lang in LANGUAGES),
        mixed_language_text,
    ]
    predictions = predict_languages(spark, model, texts)
    assert model.languages == LANGUAGES
    assert [lang for lang, _ in predictions] == [*LANGUAGES, "bb"]
    assert all(0.5 < score <= 1 for _, score in predictions)
    assert np.count_nonzero(model.weights) < 0.01 * model.weights.size


def test_texts_without_letters_are_undetermined_and_ties_use_first_language(
    spark, model
):
    predictions = predict_languages(spark, model, [None, "", "12 ́?", "字"])
    assert predictions == [*[("und", 0.0)] * 3, ("aa", pytest.approx(1 / 3))]


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    docs_df = create_documents_df(
        spark, [generate_text(1, 9, "aa"), generate_text(1, 9, "bb"), None, "字"]
    )
    assert rows(filter_by_language(docs_df, model)) == rows(docs_df)[:2]
    assert rows(filter_by_language(docs_df, model, languages=["bb"]), "doc_id") == [
        (1,)
    ]


def test_training_is_independent_of_partitioning(training, model):
    retrained_model = train_language_model(training.repartition(5))
    assert retrained_model.temperature == model.temperature != 1.0
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-4)


def test_trains_on_zero_or_one_example(spark):
    empty_model, single_example_model = (
        train_language_model(create_labelled_df(spark, d))
        for d in ([], [(1, "word 1", "aa")])
    )
    assert predict_languages(spark, empty_model, ["word"]) == [("und", 0.0)]
    assert predict_languages(spark, single_example_model, ["word", None]) == [
        ("aa", 1.0),
        ("und", 0.0),
    ]


def test_ngrams_are_counted_within_padded_words():
    counts = ngram_counts(pa.array(["", "Ab, ab 7 b", "?"]))
    # Expected counts: 3 for 'b' and 'b '; 1 for ' b' and ' b ';
    # 2 for 'a', ' a', 'ab', ' ab', 'ab ' and ' ab '.
    assert counts.features.lengths.tolist() == [0, 10, 0]
    assert sorted(counts.values) == [1, 1, 2, 2, 2, 2, 2, 2, 3, 3]
    assert np.linalg.norm(
        tf_idf(pa.array(["ab b"]), np.ones(FEATURES)).values
    ) == pytest.approx(1)


def test_first_ftrl_update_matches_closed_form_and_keeps_weak_feature_at_zero():
    optimizer = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25)
    state = np.zeros((2, 2, 2))
    example = SparseRows(
        RaggedArray(np.array([0, 1]), np.array([0, 2])), np.array([1.0, 0.1])
    )
    optimizer.learn(state, example, np.array([0]), np.ones(1))
    # The gradient is 0.5, so the weight is (0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25).
    assert optimizer.weights(state) == pytest.approx(np.array([[0.4, -0.4], [0, 0]]))


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (4_000, 3))
    labels = (softmax(logits / 3).cumsum(axis=1) < rng.random((4_000, 1))).sum(axis=1)
    assert fit_temperature(logits, labels, np.ones(4_000)) == pytest.approx(3, rel=0.08)


def test_holdout_accuracy_and_calibration_on_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.01")
    ground_truth_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    holdout_df = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    accuracy, confidence = holdout_df.agg(F.avg(is_correct), F.avg("score")).first()
    assert accuracy >= 0.98 and abs(accuracy - confidence) < 0.05
