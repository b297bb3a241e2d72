"""Tests for queries on the sample tables, checked against reference SQL, brute force and held-out labels."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskloom.llm import definitions, queries
from riskloom.llm.bpe import DEFAULT_TOKENIZER_FILE
from tests.llm.test_class_model import tokens
from tests.llm.test_repeats import without_repeated_bytes
from tests.llm.test_secret_scan import find_pattern_spans
from tests.support import assert_same_rows, index_by_key, pairwise_roc_auc


def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def get_fold_index(row: dict, num_folds: int) -> int:
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


@pytest.fixture
def with_documents(spark, sample_dir):
    """Return a function that runs a query, asserts one row per document and joins the document columns."""

    def run_query(query) -> list[dict]:
        results_by_id = index_by_key(query(spark, sample_dir), "doc_id")
        docs = table(sample_dir, "documents")
        assert len(results_by_id) == len(docs)
        return [doc | results_by_id[doc["doc_id"]] for doc in docs]

    return run_query


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.repeated_words, definitions.REPEATED_WORDS_SQL, id="words"
        ),
        pytest.param(
            queries.closest_embeddings,
            definitions.CLOSEST_EMBEDDINGS_SQL,
            id="embeddings",
        ),
        pytest.param(
            queries.near_duplicate_components,
            definitions.NEAR_DUPLICATE_COMPONENTS_SQL,
            id="links",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        expected = [dict(zip(column_names, row)) for row in cursor.fetchall()]
    assert_same_rows(query(spark, sample_dir), expected)


def test_repeated_bytes_match_brute_force(with_documents):
    rows = with_documents(queries.repeated_bytes)
    expected_rows = without_repeated_bytes(
        [(row["doc_id"], row["text"]) for row in rows], 400
    )
    for row, expected in zip(rows, expected_rows):
        assert (row["n_bytes"], row["n_removed"]) == (
            expected["n_bytes"],
            expected["n_removed"],
        )
        assert row["n_spans"] == len(expected["spans"])
        assert row["kept_sha256"] == sha256(expected["kept"])


def test_benchmark_leaks_match_substring_search(spark, sample_dir):
    def normalize_texts(rows: list[dict], id_column: str) -> dict[int, str]:
        return {
            row[id_column]: " ".join(re.findall(r"[^\W_]+", row["text"].lower()))
            for row in rows
        }

    docs = normalize_texts(table(sample_dir, "documents"), "doc_id")
    items = normalize_texts(table(sample_dir, "benchmark"), "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    assert expected
    assert (
        index_by_key(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
        ).keys()
        == expected
    )


def test_identifies_language_of_held_out_documents(with_documents):
    rows = with_documents(queries.document_languages)
    assert all(row["held_out"] == (get_fold_index(row, 4) == 2) for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.97
    )


def test_secret_digests_and_counts_match_pattern_spans(with_documents):
    for row in with_documents(queries.document_secrets):
        spans = find_pattern_spans(row["text"])
        serialized_spans, kind_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        assert row["base_sha256"] == sha256(",".join(serialized_spans).encode())
        assert all(
            row[f"n_{kind}"] == kind_counts[kind]
            for kind in ("assign", "access", "hex")
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert serialized_spans or not row["spans"]


def test_token_digests_match_reference_tokenizer(with_documents):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE)
    )
    for row in with_documents(queries.token_round_trip):
        ids = np.array(
            reference_tokenizer.encode(row["text"], add_special_tokens=False).ids, "<u4"
        )
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), sha256(ids.tobytes()))
        assert row["decoded_sha256"] == sha256(row["text"].encode())


def test_detects_held_out_toxic_documents(spark, large_sample_dir):
    predictions = index_by_key(
        queries.document_toxicity(spark, large_sample_dir), "doc_id"
    )
    assert all(
        row["held_out"] == (get_fold_index(row, 5) == 0) for row in predictions.values()
    )
    labelled_rows = (
        row | predictions[row["doc_id"]] for row in table(large_sample_dir, "labels")
    )
    held_out_rows = [row for row in labelled_rows if row["held_out"]]
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in held_out_rows
    )
    assert pairwise_roc_auc(held_out_rows, "toxic") >= 0.95
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(with_documents):
    rows = with_documents(queries.document_likelihoods)
    train_counts = Counter(
        token
        for row in rows
        if get_fold_index(row, 10)
        for token in tokens(row["text"])
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    assert {row["train_tokens"] for row in rows} == {train_counts.total()}
    for row in rows:
        token_counts = np.array([train_counts[token] for token in tokens(row["text"])])
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(
            np.log10((token_counts + 0.1) / smoothed_total).sum()
        )
        assert row["held_out"] == (get_fold_index(row, 10) == 0)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
