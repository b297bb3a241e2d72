"""Tests for language identification and toxicity classification on unseen texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.corpus import balanced_sample
from riskloom.llm.language import (
    fit_language_model,
    identify_languages,
    ngram_presence_matrix,
)
from riskloom.llm.toxicity import (
    fit_toxicity_model,
    fit_isotonic_regression,
    score_toxicity,
)
from riskloom.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import index_by_key, collect_rows

# Synthetic words that stand in for insults.
INSULTS = ["grolb", "snerkwad", "flubnik", "drozzle", "quogface", "blurg"]


def make_multilingual_rows(rng: random.Random, num_rows: int) -> list[tuple]:
    languages = rng.choices(list(SYLLABLES), weights=(8, 1, 1), k=num_rows)
    return [
        (doc_id, random_text(rng, rng.randrange(4, 80), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


def make_toxic_text(rng: random.Random, num_clean_words: int) -> str:
    insults = [
        rng.choice([word, f"{word.upper()}!"]) for word in rng.sample(INSULTS, 3)
    ]
    all_words = words(rng, num_clean_words) + insults
    return " ".join(rng.sample(all_words, len(all_words)))


@pytest.fixture(scope="module")
def language_model(spark):
    edge_case_rows = [
        (None, None, "aa"),
        (None, "1 2 3", "digits"),
        (None, "kaki", None),
    ]
    train_df = documents(
        spark, make_multilingual_rows(random.Random(17), 400) + edge_case_rows
    )
    return fit_language_model(train_df, sample_size=120, landmarks=30)


def test_identifies_language_of_unseen_texts(spark, language_model):
    rng = random.Random(18)
    mixed_language_text = (
        f"{random_text(rng, 5, 'aa')} {random_text(rng, 60_000, 'cc')}"
    )
    rows = [
        *make_multilingual_rows(rng, 200),
        (None, mixed_language_text, "cc"),
        (1, random_text(rng, 20).upper(), "aa"),
    ]
    predictions = collect_rows(
        identify_languages(documents(spark, rows * 2), language_model)
    )
    assert language_model.languages == tuple(SYLLABLES)
    assert len(predictions) == 2 * len(rows)
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1
        for row in predictions
    )


def test_non_alphabetic_text_is_undetermined_and_unseen_script_has_low_confidence(
    spark, language_model
):
    docs = documents(spark, enumerate([None, "", "12 😀 ?", "中文字符"]))
    *non_alphabetic, unseen_script = collect_rows(
        identify_languages(docs, language_model).orderBy("doc_id")
    )
    assert [(row["lang_pred"], row["score"]) for row in non_alphabetic] == [
        ("und", 0)
    ] * 3
    assert unseen_script["lang_pred"] in SYLLABLES and unseen_script["score"] < 0.5


def test_presence_matrix_counts_ngrams_once_and_respects_text_boundaries():
    presence = ngram_presence_matrix(pa.array(["ab", "", "c", "ababababab"]))
    assert presence.sum(axis=1).tolist() == [3, 0, 1, 8]
    assert (presence[3] == ngram_presence_matrix(pa.array(["ababa"]))[0]).all()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    columns = "IF(id < 2000, 0, id) AS key", "IF(id > 4990, 'b', 'a') AS label"
    df = spark.range(5000).selectExpr(*columns)
    sample, repartitioned_sample = (
        index_by_key(balanced_sample(df.repartition(n), "key", 40), "key")
        for n in (1, 7)
    )
    assert sample == repartitioned_sample
    assert Counter(row["label"] for row in sample.values()) == {"a": 20, "b": 9}


def test_sample_stays_balanced_when_a_label_is_mostly_duplicates(spark):
    columns = (
        "IF(id < 90000, id % 7, id) AS key",
        "IF(id < 90000, 'copied', 'varied') AS label",
    )
    sample = balanced_sample(spark.range(100_000).selectExpr(*columns), "key", 10)
    assert Counter(row["label"] for row in collect_rows(sample)) == {
        "copied": 5,
        "varied": 5,
    }


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(19)
    texts = [
        make_toxic_text(rng, 60) if doc_id % 8 == 0 else random_text(rng, 60)
        for doc_id in range(600)
    ]
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)]
    label_rows += [(None, 1), (600, 0), (601, None), (999, 1)]
    docs = documents(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    )
    return fit_toxicity_model(docs, labels(spark, label_rows * 2), sample_size=800)


def test_detects_insults_at_any_position_in_unseen_texts(spark, toxicity_model):
    rng = random.Random(20)
    long_text = random_text(rng, 40_000)
    toxic = [make_toxic_text(rng, rng.randrange(200)) for _ in range(50)]
    toxic.append(f"{long_text} {make_toxic_text(rng, 9)}")
    non_toxic = [
        *(random_text(rng, rng.randrange(900)) for _ in range(50)),
        long_text,
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = documents(
        spark, [*((1, text) for text in toxic), *((None, text) for text in non_toxic)]
    )
    rows = collect_rows(score_toxicity(docs, toxicity_model))
    prediction_counts = Counter((row["doc_id"], row["predicted"]) for row in rows)
    assert prediction_counts == {(1, 1): len(toxic), (None, 0): len(non_toxic)}
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )


def test_isotonic_regression_pools_adjacent_violators():
    scores, outcomes, weights = np.array(
        [[0, 0, 5, 9, 20], [0, 0, 1, 0, 1], [1, 1, 1, 3, 1]]
    )
    thresholds, probabilities = fit_isotonic_regression(scores, outcomes, weights)
    assert (thresholds.tolist(), probabilities.tolist()) == (
        [0, 5, 9, 20],
        [0, 0.25, 0.25, 1],
    )


def test_models_handle_empty_and_single_class_training_data(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "kaki grolb")])
    untrained_language = fit_language_model(empty_df)
    untrained_toxicity = fit_toxicity_model(empty_df, labels(spark, []))
    assert collect_rows(identify_languages(empty_df, untrained_language)) == []
    assert collect_rows(score_toxicity(empty_df, untrained_toxicity)) == []
    assert identify_languages(docs, untrained_language).first().lang_pred == "und"
    assert score_toxicity(docs, untrained_toxicity).first().predicted == 0
    single_class_model = fit_toxicity_model(docs, labels(spark, [(1, 1)]))
    assert score_toxicity(docs, single_class_model).first().predicted == 1
