"""Tests for language identification on held-out documents and non-linguistic text."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from rowgate.llm.language import identify_language, train_language_model
from rowgate.llm.queries import document_languages, read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_sample_folder,
    with_clashing_columns,
)

LANGS = ["aa", "bb", "cc"]


def predict_languages(spark, model, texts):
    predictions_df = identify_language(
        with_clashing_columns(documents(spark, texts)), model
    )
    return [tuple(row.language) for row in predictions_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    # Each document ends with a short quote, usually in another language.
    texts = [
        generate_text(n, 300, LANGS[n % 3]) + "\n" + generate_text(n, 9, LANGS[n % 2])
        for n in range(30)
    ]
    return documents(
        spark, [*texts, None, "123", "ki"], langs=[*LANGS * 10, "aa", "dd", None]
    )


def test_accuracy_on_held_out_sample_documents(spark):
    labels_df = read_corpus(spark, get_sample_folder()).select("doc_id", "lang")
    held_out_df = (
        document_languages(spark, get_sample_folder())
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )


def test_handles_short_edge_case_and_unknown_language_texts(spark, labelled):
    model = train_language_model(labelled)
    assert model.languages == LANGS
    short_texts = [
        generate_text(-n, 2, lang).upper() for n, lang in enumerate(LANGS * 5)
    ]
    predictions = predict_languages(
        spark, model, [*short_texts, "γειά σου κόσμε", *EDGE_CASE_TEXTS]
    )
    assert [lang for lang, _ in predictions[:15]] == LANGS * 5
    assert predictions[15][1] < 0.2 and all(0 <= score <= 1 for _, score in predictions)
    assert [
        n for n, prediction in enumerate(predictions[16:]) if prediction == ("und", 0)
    ] == [0, 1, 2, 3, 5]
    assert predict_languages(spark, model, short_texts[4:5]) == predictions[4:5]


def test_scores_correct_for_saturated_filter_false_positives(spark, labelled):
    model = train_language_model(labelled, gram_sizes=[5], slot_bits=12)
    assert model.false_positive_rates.max() > 0.3
    unseen_text = "".join(np.random.default_rng(0).choice(list("αβγδεζηθικλμ"), 20_000))
    (_, unseen_score), (lang, score) = predict_languages(
        spark, model, [unseen_text, generate_text(-1, 200, "cc")]
    )
    assert unseen_score < 0.05 and lang == "cc" and score > 0.8


def test_supports_more_than_eight_languages(spark):
    letters = list("abcdefghijk")
    model = train_language_model(
        documents(spark, [c * 50 for c in letters], langs=letters)
    )
    assert [
        lang for lang, _ in predict_languages(spark, model, [c * 7 for c in letters])
    ] == letters


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    assert (
        predict_languages(spark, model, ["words"]) == [("und", 0)]
        and predict_languages(spark, model, []) == []
    )
