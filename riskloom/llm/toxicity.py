"""Compression-based toxicity classification.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. A text is scored by the
window where the toxic dictionary saves the most bytes relative to the non-toxic one. The savings
are calibrated to a probability on out-of-fold texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_replace,
)

from riskloom.llm.compression import (
    MIN_CONTRAST,
    DictionaryPair,
    train_dictionary,
    encode_words,
)
from riskloom.llm.corpus import balanced_sample
from riskloom.llm.execution import (
    Columns,
    make_chunked_udf,
    limit_arrow_batches,
    map_chunks,
    store,
)
from riskloom.llm.texts import (
    as_lists,
    distinct_by_segment,
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from riskloom.scratch import short_lived_intermediates

FOLDS = 4
CANDIDATES_PER_ENTRY = 8
BACKGROUND_CODE_COUNT = 256

# Weight of the uncalibrated byte savings in the score, used to break ties left by calibration.
TIE_BREAKING_SHARE = 0.02
TIE_BREAKING_BYTES = 32


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and a calibration curve from ascending byte savings to toxicity probability."""

    dictionaries: DictionaryPair
    savings: np.ndarray
    chances: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each normalised text."""
        savings = self.dictionaries.savings(texts)
        calibrated = np.interp(savings, self.savings, self.chances)
        uncalibrated = (1 + np.tanh(savings / TIE_BREAKING_BYTES)) / 2
        return pa.array(calibrated + TIE_BREAKING_SHARE * (uncalibrated - calibrated))


def _normalise_text(text: Column) -> Column:
    return regexp_replace(lower(text), r"[^ a-z\p{L}\p{M}\p{N}]", " ")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 8000,
    dictionary_codes: int = 4096,
    window_words: int = 256,
) -> ToxicityModel:
    """Fit a model on the full texts of a class-balanced sample of up to ``sample_size`` documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); nulls are ignored. If either class is missing,
    all texts get the same score: near 1 if there were only toxic examples, otherwise near 0.
    """
    spark = docs.sparkSession
    labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "label IN (0, 1)"
    )
    label_counts = dict(labels.groupBy("label").count().collect())
    with short_lived_intermediates(spark):
        sampled_labels_df = broadcast(balanced_sample(labels, "doc_id", sample_size))
        sample_df = store(
            docs.select("doc_id", "text")
            .join(sampled_labels_df, "doc_id")
            .groupBy("draw", "label")
            .agg(_normalise_text(F.max("text")).alias("text"))
            .select("label", pmod(F.hash("text"), lit(FOLDS)).alias("fold"), "text")
        )
        *fold_pairs, final_pair = _train_dictionary_pairs(
            sample_df, dictionary_codes, window_words
        )
        targets, savings = _out_of_fold_savings(sample_df, fold_pairs)

    class_weights = [
        label_counts.get(label, 0) / max(1, np.sum(targets == label))
        for label in (0, 1)
    ]
    return ToxicityModel(
        final_pair,
        *fit_isotonic_regression(savings, targets, np.take(class_weights, targets)),
    )


def _extract_code_sets(
    sample_df: DataFrame, allowed_codes: np.ndarray | None = None
) -> DataFrame:
    def extract_codes(chunk: pa.RecordBatch) -> Columns:
        doc_indices, codes = distinct_by_segment(*encode_words(chunk["text"]))
        if allowed_codes is not None:
            doc_indices, codes = np.compress(
                np.isin(codes, allowed_codes), [doc_indices, codes], axis=1
            )
        offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(chunk)))
        return chunk["label"], chunk["fold"], as_lists(offsets, codes)

    return map_chunks(
        sample_df, extract_codes, "label int, fold int, codes array<long>"
    )


def _train_dictionary_pairs(
    sample_df: DataFrame, size: int, window_words: int
) -> list[DictionaryPair]:
    """Train one dictionary pair per held-out fold, then a final pair on the full sample.

    Every dictionary ends with the background codes that are common in both classes.
    """
    label_folds = [(label, fold) for label in (0, 1) for fold in range(FOLDS)]
    count_exprs = [
        expr(f"count_if(label = {label} AND fold = {fold}) AS n{label}{fold}")
        for label, fold in label_folds
    ]
    codes_df = _extract_code_sets(sample_df).select(
        "label", "fold", explode("codes").alias("code")
    )
    counts_df = store(codes_df.groupBy("code").agg(*count_exprs))
    label_counts = dict(sample_df.groupBy("label").count().collect())

    def get_fold_freqs(label: int) -> list[Column]:
        return [
            col(f"n{label}{fold}") / label_counts.get(label, 1) for fold in range(FOLDS)
        ]

    def get_top_codes(df: DataFrame, score: Column, limit: int) -> np.ndarray:
        return (
            df.orderBy(score.desc(), "code").limit(limit).toArrow()["code"].to_numpy()
        )

    def select_candidates(label: int) -> np.ndarray:
        """Return codes that may be discriminative for ``label`` when any one fold is held out."""
        freq = sum(get_fold_freqs(label))
        other_freqs = get_fold_freqs(1 - label)
        is_discriminative = freq >= MIN_CONTRAST * (
            sum(other_freqs) - greatest(*other_freqs)
        )
        return get_top_codes(
            counts_df.filter(is_discriminative & (freq > 0)),
            freq,
            CANDIDATES_PER_ENTRY * size,
        )

    background = get_top_codes(
        counts_df,
        least(sum(get_fold_freqs(0)), sum(get_fold_freqs(1))),
        BACKGROUND_CODE_COUNT,
    )
    code_sets = _extract_code_sets(
        sample_df, np.append(select_candidates(0), select_candidates(1))
    ).toArrow()
    code_lists = code_sets["codes"].combine_chunks()
    codes = code_lists.flatten()
    doc_indices = offsets_to_segment_ids(list_offsets(code_lists))
    is_toxic = code_sets["label"].to_numpy() == 1
    folds = code_sets["fold"].to_numpy()

    def build_dictionary(in_class: np.ndarray, in_train: np.ndarray) -> bytes:
        entries = train_dictionary(
            codes.to_numpy(),
            doc_indices,
            in_class & in_train,
            ~in_class & in_train,
            size,
        )
        return np.append(entries, background).tobytes()

    return [
        DictionaryPair(
            build_dictionary(is_toxic, folds != fold),
            build_dictionary(~is_toxic, folds != fold),
            window_words,
        )
        for fold in range(FOLDS + 1)
    ]


def _out_of_fold_savings(
    sample_df: DataFrame, fold_pairs: list[DictionaryPair]
) -> list[np.ndarray]:
    def compute_savings(chunk: pa.RecordBatch) -> Columns:
        folds = chunk["fold"].to_numpy()
        savings = np.zeros(len(chunk), np.int64)
        for fold, pair in enumerate(fold_pairs):
            savings[folds == fold] = pair.savings(chunk["text"].filter(folds == fold))
        return chunk["label"], savings

    savings_table = map_chunks(
        sample_df, compute_savings, "label int, saved long"
    ).toArrow()
    return [column.to_numpy() for column in savings_table.columns]


def fit_isotonic_regression(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
):
    """Fit a weighted isotonic regression with the pool adjacent violators algorithm.

    Returns the sorted distinct values and their non-decreasing fitted probabilities.
    """
    if not len(values):
        return np.zeros(1), np.zeros(1)
    unique_values, inverse = np.unique(values, return_inverse=True)
    pools = []
    for i in range(len(unique_values)):
        mask = inverse == i
        pool = np.array([weights[mask] @ targets[mask], weights[mask].sum(), 1], float)
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    weighted_sums, total_weights, pool_sizes = np.transpose(pools)
    return unique_values, np.repeat(
        weighted_sums / total_weights, pool_sizes.astype(int)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the full text, so identical texts get the same score. A null or empty
    text scores the same as any text that both dictionaries compress equally well.
    """
    limit_arrow_batches(docs.sparkSession)
    scored_df = docs.withColumn(
        "score", make_chunked_udf(model.score, "double")(_normalise_text(col("text")))
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
