"""Language identification by kernel ridge regression on a string kernel.

Similarity is measured by the byte n-grams, of all lengths up to four, that two texts share: a
normalised blended-spectrum presence kernel. A one-vs-rest regression is fitted for each language
in the span of a small set of landmark texts (the Nyström method).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, lower, when

from riskloom.llm.corpus import balanced_sample
from riskloom.llm.execution import make_chunked_udf, limit_arrow_batches, store
from riskloom.llm.texts import Bytes, as_lists
from riskloom.scratch import short_lived_intermediates

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
SLOT_BITS = 15
SLOTS = 2**SLOT_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
TEXTS_PER_MATMUL = 32
SOFTMAX_SCALE_GRID = np.geomspace(2, 32, 17)

# Regression targets are one-hot by language. The implicit undetermined class has this fixed output.
UNDETERMINED_OUTPUT = 0.15


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script, or false if it is null."""
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def ngram_presence_matrix(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking the hashed n-grams present in each text."""
    units = Bytes(texts)
    row_starts = np.repeat(np.arange(len(texts)) * SLOTS, np.diff(units.offsets))
    presence = np.zeros(len(texts) * SLOTS + 1, bool)
    ngrams = np.zeros(len(units.values) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        ngrams = (ngrams[:-1] << 8) | units.values[shift:]
        indices = row_starts[: len(ngrams)] + (
            (ngrams * HASH_MULTIPLIER) >> (32 - SLOT_BITS)
        )
        cross_boundary = (units.offsets[1:-1, None] - np.arange(1, shift + 1)).ravel()
        indices[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(indices))]
        ] = -1
        presence[indices] = True
    return presence[:-1].reshape(len(texts), SLOTS)


def _project_texts(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by ``matrix``."""
    product = np.empty((len(texts), matrix.shape[1]))
    for start in range(0, len(texts), TEXTS_PER_MATMUL):
        batch = slice(start, start + TEXTS_PER_MATMUL)
        presence = ngram_presence_matrix(texts[batch])
        nonzero_counts = np.array([max(1, np.count_nonzero(row)) for row in presence])
        product[batch] = (presence.astype(np.float32) @ matrix) / np.sqrt(
            nonzero_counts
        )[:, None]
    return product


def _softmax_probabilities(outputs: np.ndarray, scale: float) -> np.ndarray:
    outputs = np.pad(outputs, ((0, 0), (0, 1)), constant_values=UNDETERMINED_OUTPUT)
    exp_logits = np.exp(scale * (outputs - outputs.max(axis=1, keepdims=True)))
    return exp_logits[:, :-1] / exp_logits.sum(axis=1, keepdims=True)


def _normalise_text(text: Column) -> Column:
    return when(has_letter(text), concat(lit(" "), lower(text), lit(" ")))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose weights are the landmark vectors times their coefficients.

    Precomputing this product gives the same outputs as evaluating the kernel against each
    landmark, and makes the prediction cost independent of the number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    sharpness: float = 1.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each normalised text."""
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            probs = _softmax_probabilities(
                _project_texts(texts.drop_null(), self.weights), self.sharpness
            )
            names[is_valid] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[is_valid] = probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), scores], ["name", "score"]
        )


def fit_language_model(
    examples: DataFrame,
    sample_size: int = 6000,
    landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using at most ``sample_size`` distinct full texts.

    The sample and the landmarks are balanced across languages. Rows with no language or no
    letters are ignored.
    """
    spark = examples.sparkSession
    limit_arrow_batches(spark)
    labelled = examples.select(col("lang").alias("label"), "text")
    with short_lived_intermediates(spark):
        raw_sample = balanced_sample(labelled, "text", sample_size)
        sample = store(
            raw_sample.withColumn("text", _normalise_text(col("text")))
        ).dropna()
        basis = _landmark_vectors(balanced_sample(sample, "text", landmarks))
        if not basis.size:
            return LanguageModel((), np.empty((SLOTS, 0), np.float32))
        labels, kernel = _kernel_rows(sample, basis)
    # Otherwise Arrow retains the collected rows' memory for the lifetime of the process.
    pa.default_memory_pool().release_unused()

    languages, label_ids = np.unique(labels, return_inverse=True)
    coefficients, softmax_scale = _fit_kernel_ridge(
        kernel, (basis.T @ basis).astype(float), label_ids, ridge
    )
    return LanguageModel(
        tuple(languages), basis @ coefficients.astype(np.float32), softmax_scale
    )


def _landmark_vectors(landmark_texts: DataFrame) -> np.ndarray:
    def pack_presence_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(ngram_presence_matrix(texts), axis=1)), pa.binary()
        )

    rows = landmark_texts.select(
        make_chunked_udf(pack_presence_bits, "binary")("text")
    ).collect()
    packed = b"".join(sorted(row[0] for row in rows))
    vectors = (
        np.unpackbits(np.frombuffer(packed, np.uint8))
        .reshape(-1, SLOTS)
        .astype(np.float32)
    )
    vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True))
    return vectors.T


def _kernel_rows(sample: DataFrame, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    num_landmarks = basis.shape[1]
    packed = np.packbits(basis.T > 0, axis=1)
    scale = basis.max(axis=0)

    def compute_kernel(texts: pa.Array) -> pa.Array:
        kernel = (
            _project_texts(texts, np.unpackbits(packed, axis=1).astype(np.float32).T)
            * scale
        )
        return as_lists(np.arange(len(texts) + 1) * num_landmarks, kernel.ravel())

    kernel = make_chunked_udf(compute_kernel, "array<double>")("text").alias("kernel")
    rows = sample.select("label", "draw", kernel).toArrow()
    order = pc.sort_indices(
        rows, [("label", "ascending"), ("draw", "ascending")]
    ).to_numpy()
    values = pc.list_flatten(rows["kernel"]).to_numpy()
    return rows["label"].to_numpy()[order], values.reshape(-1, num_landmarks)[order]


def _fit_kernel_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, labels: np.ndarray, ridge: float
):
    """Return the landmark coefficients and the softmax scale that minimises leave-one-out error."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    retained = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, retained] / np.sqrt(eigenvalues[retained])
    features = kernel @ whitening
    targets = np.eye(labels.max() + 1)[labels]
    ridge_pinv = np.linalg.solve(
        features.T @ features + ridge * np.eye(retained.sum()), features.T
    )
    weights = ridge_pinv @ targets

    leverage = np.einsum("ij,ji->i", features, ridge_pinv)[:, None]
    loo_outputs = (features @ weights - leverage * targets) / (1 - leverage)
    errors = [
        np.square(_softmax_probabilities(loo_outputs, scale) - targets).sum()
        for scale in SOFTMAX_SCALE_GRID
    ]
    return whitening @ weights, SOFTMAX_SCALE_GRID[np.argmin(errors)]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to each row, based only on its full text.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken alphabetically.
    """
    limit_arrow_batches(docs.sparkSession)
    predict_udf = make_chunked_udf(model.predict, "struct<name: string, score: double>")
    predictions = docs.withColumn(
        "lang_pred", predict_udf(_normalise_text(col("text")))
    )
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.name"), "score": col("lang_pred.score")}
    )
