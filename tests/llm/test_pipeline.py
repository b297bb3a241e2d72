"""Tests that each corpus pipeline stage filters or modifies only the rows it targets."""

import random

import pytest

import corpus_pipeline
from riskloom.llm.corpus import DOCUMENT_COLUMNS
from riskloom.session import create_small_dataframe
from tests.llm.made_up import SYLLABLES, documents, apply_random_edits, random_text
from tests.support import assert_same_rows, index_by_key, collect_rows

SEEDED_RNG = random.Random(24)
BENCHMARK_ITEM = random_text(SEEDED_RNG, 30)
CLEAN_ROWS = [
    (doc_id, random_text(SEEDED_RNG, 90, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 10)
]
CLEAN_ROWS += [
    (40, random_text(SEEDED_RNG, 30_000), "aa"),
    (41, random_text(SEEDED_RNG, 50), None),
    (None, random_text(SEEDED_RNG, 50), "aa"),
]
NON_ALPHABETIC_ROWS = [(50, None, "aa"), (51, "", None), (52, "12 34", "bb")]
NEAR_DUPLICATE_ROW = (61, apply_random_edits(SEEDED_RNG, CLEAN_ROWS[3][1], 1), "aa")
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (60, *CLEAN_ROWS[1][1:]),
    NEAR_DUPLICATE_ROW,
    (None, *CLEAN_ROWS[4][1:]),
]
CONTAMINATED_ROWS = [
    (70, f"{random_text(SEEDED_RNG, 80)} {BENCHMARK_ITEM}", "aa"),
    (None, f"{BENCHMARK_ITEM} {random_text(SEEDED_RNG, 80)}", "aa"),
]

# The password is a fake test value.
TEXT_PREFIX = random_text(SEEDED_RNG, 60)
SECRET_ROW = (80, f"{TEXT_PREFIX} password: notARealOne123", "aa")
REDACTED_ROW = (80, f"{TEXT_PREFIX} [SECRET]", "aa")

ALL_ROWS = [
    *CLEAN_ROWS,
    *NON_ALPHABETIC_ROWS,
    *DUPLICATE_ROWS,
    *CONTAMINATED_ROWS,
    SECRET_ROW,
]
EXPECTED_ROWS_BY_STAGE = {
    "language_id": [*CLEAN_ROWS, *DUPLICATE_ROWS, *CONTAMINATED_ROWS, SECRET_ROW],
    "near_duplicates": [
        *CLEAN_ROWS,
        *NON_ALPHABETIC_ROWS,
        *CONTAMINATED_ROWS,
        SECRET_ROW,
    ],
    "decontamination": [*CLEAN_ROWS, *NON_ALPHABETIC_ROWS, *DUPLICATE_ROWS, SECRET_ROW],
    "secret_scan": [
        *CLEAN_ROWS,
        *NON_ALPHABETIC_ROWS,
        *DUPLICATE_ROWS,
        *CONTAMINATED_ROWS,
        REDACTED_ROW,
    ],
}


def write_tables(spark, output_dir, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), ALL_ROWS)


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_stage_affects_only_targeted_rows(spark, data_dir, name):
    actual_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, ALL_ROWS), data_dir
    )
    assert_same_rows(
        actual_df,
        collect_rows(
            documents(spark, EXPECTED_ROWS_BY_STAGE[name]).select(*DOCUMENT_COLUMNS)
        ),
    )


def test_tokenisation_is_lossless_for_every_row(spark, data_dir):
    rows = collect_rows(
        corpus_pipeline.tokenise(spark, documents(spark, ALL_ROWS), data_dir)
    )
    assert [row["lossless"] for row in rows] == [True] * len(ALL_ROWS)
    assert {row["doc_id"] for row in rows if not row["n_tokens"]} == {50, 51}


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(
    spark, data_dir
):
    docs = documents(spark, [(1, "kaki"), (2, "12")])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert list(index_by_key(filtered_df, "doc_id")) == [1]


def test_full_pipeline_keeps_each_clean_document_once(spark, data_dir):
    actual = index_by_key(corpus_pipeline.run(spark, data_dir), "doc_id")
    expected_lengths = {
        doc_id: len(text) for doc_id, text, _ in [*CLEAN_ROWS, REDACTED_ROW]
    }
    assert {
        doc_id: row["n_chars"] for doc_id, row in actual.items()
    } == expected_lengths


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])))
        == []
    )
