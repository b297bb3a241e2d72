"""Test that scores match corpus-wide counts and that word classes beat the unigram baseline."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.class_model import (
    END,
    ClassModelSettings,
    fit_class_model,
    score_texts,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    split_words,
    words,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    configured,
    physical_plan,
    collect_rows,
)

FEW_COMMON_WORDS = ClassModelSettings(classes=6, clustered_words=30, common_words=60)


def generate_sentences(rng: random.Random, count: int) -> str:
    """Generate text from a synthetic grammar that cycles through three word classes."""
    return " ".join(
        words(rng, 1, lang)[0] for _ in range(count) for lang in ("aa", "bb", "cc")
    )


def tokens(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END]


def get_word_classes(model, input_words: list[str]) -> np.ndarray:
    class_by_word = dict(
        model.vocabulary.select("word", "own_class").dropna().collect()
    )
    fallback_classes = model.scorer.classes[
        model.scorer.units.of(pa.array(input_words))
    ]
    return np.array(list(map(class_by_word.get, input_words, fallback_classes)))


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(21)
    return [
        *(generate_sentences(rng, 20) for _ in range(150)),
        *EDGE_CASE_TEXTS * 2,
        f"{'W' * 99} " * 500,
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return fit_class_model(
        documents(spark, enumerate(training_texts)), FEW_COMMON_WORDS
    )


def test_scores_are_sums_over_all_tokens(spark, like_a_cluster, training_texts, model):
    counts = Counter(token for text in training_texts for token in tokens(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id: int | None, text: str | None) -> dict:
        doc_tokens = tokens(text)
        classes = get_word_classes(model, [END, *doc_tokens])
        score = float(model.steps[classes[:-1], classes[1:]].sum())
        score += sum(math.log10(counts[token] or 0.5) for token in doc_tokens)
        return {
            "doc_id": doc_id,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
            "score": score,
            "perplexity": 10 ** (-score / len(doc_tokens)),
        }

    texts = [
        *training_texts[140:],
        generate_sentences(random.Random(22), 20_000),
        "unseen " * 300,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1].upper())]
    assert_same_rows(
        score_texts(documents(spark, rows), model),
        [build_expected_row(*row) for row in rows],
    )


def test_salts_hot_word_seen_only_at_scoring_time(spark, like_a_cluster, model):
    scored = score_texts(documents(spark, enumerate(["unseen unseen"] * 200)), model)
    assert re.search(r"hashpartitioning\(word#\d+, _slice", physical_plan(scored))
    assert [(row["n_tokens"], row["n_known"]) for row in collect_rows(scored)] == [
        (3, 1)
    ] * 200


def test_reserves_probability_mass_for_unseen_words(model):
    vocabulary = model.vocabulary.toArrow()
    classes = get_word_classes(model, vocabulary["word"].to_pylist())
    known_word_mass = 10 ** model.steps[:, classes] @ vocabulary["count"].to_numpy()
    assert np.all((known_word_mass > 0.6) & (known_word_mass < 1))


def test_training_word_order_scores_higher_than_reversed(spark, model):
    text = generate_sentences(random.Random(23), 200)
    docs = documents(spark, enumerate([text, " ".join(reversed(text.split()))]))
    original_row, reversed_row = map(
        index_by_key(score_texts(docs, model), "doc_id").get, (0, 1)
    )
    assert original_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert (
        original_row["score"]
        > original_row["base_score"] + 0.3 * original_row["n_tokens"]
    )
    assert reversed_row["perplexity"] > 10 * original_row["perplexity"]


def test_words_with_same_suffix_are_classified_by_context(spark):
    grammatical = [
        text for i in range(30) for text in (f"the noun{i}zz", f"we verb{i}zz")
    ]
    swapped = [text for i in range(30) for text in (f"we noun{i}zz", f"the verb{i}zz")]
    texts = ["the cat", "we run"] * 1000 + grammatical * 20 + grammatical[:4] * 20
    settings = ClassModelSettings(classes=6, clustered_words=5, common_words=10)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        model = fit_class_model(documents(spark, enumerate(texts)), settings)
    scored = index_by_key(
        score_texts(documents(spark, enumerate(grammatical + swapped)), model), "doc_id"
    )
    assert all(scored[i]["score"] > scored[i + 60]["score"] + 1 for i in range(60))


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    empty_docs = documents(spark, [])
    model = fit_class_model(empty_docs)
    assert collect_rows(score_texts(empty_docs, model)) == []
    [row] = collect_rows(score_texts(documents(spark, [(1, "a b")]), model))
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (
        3,
        0,
        pytest.approx(0),
    )
    assert -math.inf < row["score"] < 0
