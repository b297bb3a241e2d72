"""Text scoring with a Brown class-based bigram model trained on the full corpus.

P(word | previous word) = P(class | previous class) * P(word | class). The most frequent words are
clustered individually, and the rest are pooled into suffix buckets. This keeps the bigram matrix
at a fixed size while still counting every token, and gives out-of-vocabulary words a class.
Each pooled word that meets the minimum count is then reassigned to the class that best fits its
contexts. The vocabulary is unbounded, so it stays in a DataFrame.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from riskloom.llm.execution import (
    Columns,
    make_chunked_udf,
    map_chunks,
    map_partitions,
    store,
)
from riskloom.llm.texts import (
    Bytes,
    Words,
    as_lists,
    iter_chunk_slices,
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from riskloom.llm.word_classes import aggregate_class_bigrams, cluster_by_exchange
from riskloom.operators.lookups import join_salted

END = "\n"
UNIGRAM_SMOOTHING = 0.1
UNSEEN_COUNT = 0.5
MAX_COMMON_WORD_LENGTH = 64
TOKEN_CHUNK_BYTES = 8 * 2**20
COUNT_ROWS_SCHEMA = "previous int, units array<int>, counts array<long>"


@dataclass(frozen=True)
class ClassModelSettings:
    """Hyperparameters. Up to ``common_words`` counts are sent to each task; the rest are joined.

    Words occurring at least ``least_count`` times are assigned a class from their own contexts.
    """

    classes: int = 48
    clustered_words: int = 1536
    pools: int = 509
    sweeps: int = 6
    common_words: int = 300_000
    least_count: int = 2


class TokenizedTexts(Words):
    """ASCII-lowercased word tokens, with an end token appended to each text."""

    def __init__(self, texts: pa.Array):
        super().__init__(pc.ascii_lower(texts))
        self.values = np.insert(self.values, self.offsets[1:], len(self.vocabulary))
        self.vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([END], self.vocabulary.type)]
        )
        self.offsets = self.offsets + np.arange(len(self.offsets))


@dataclass(frozen=True)
class ClusteringUnits:
    """The units to cluster: individual ``words`` (end token first), then the suffix buckets."""

    words: tuple[str, ...]
    pools: int

    def __len__(self) -> int:
        return len(self.words) + self.pools

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the clustering unit id of each word."""
        word_ids = (
            pc.index_in(words, pa.array(self.words, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        word_bytes = Bytes(words)
        padded = np.append([0, 0], word_bytes.values)
        ends = word_bytes.offsets[1:]
        suffixes = (
            256 * padded[ends] * (np.diff(word_bytes.offsets) > 1) + padded[ends + 1]
        )
        return np.where(
            word_ids >= 0, word_ids, len(self.words) + suffixes % self.pools
        )


@dataclass(frozen=True)
class Scorer:
    """The model state sent to every task. ``classes`` maps unit ids to class ids."""

    common_words: pa.Array
    common_counts: np.ndarray
    common_classes: np.ndarray
    units: ClusteringUnits
    classes: np.ndarray

    def __call__(self, chunk: pa.RecordBatch) -> Columns:
        """Return per-text common-word log-count sums, classes, and rare words with positions."""
        tokens = TokenizedTexts(chunk["text"])
        common_ids = (
            pc.index_in(tokens.vocabulary, self.common_words).fill_null(-1).to_numpy()
        )
        counts = np.append(self.common_counts, 0)[common_ids]
        is_common = counts > 0
        is_rare = ~is_common[tokens.values]
        overrides = np.append(self.common_classes, -1)[common_ids]
        classes = np.where(
            overrides >= 0, overrides, self.classes[self.units.of(tokens.vocabulary)]
        )

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, tokens.offsets[:-1])

        def sum_log_counts(smoothing: float) -> np.ndarray:
            return sum_by_text(
                np.log10(np.where(is_common, counts + smoothing, 1))[tokens.values]
            )

        to_lists = partial(as_lists, lengths_to_offsets(is_rare)[tokens.offsets])
        text_starts = tokens.offsets[offsets_to_segment_ids(tokens.offsets)]
        return (
            chunk["doc_id"],
            np.diff(tokens.offsets),
            sum_log_counts(UNIGRAM_SMOOTHING),
            sum_log_counts(0),
            as_lists(tokens.offsets, classes.astype(np.int16)[tokens.values]),
            to_lists(tokens.vocabulary.take(tokens.values[is_rare])),
            to_lists(np.flatnonzero(is_rare) - text_starts[is_rare]),
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: word counts, total and distinct token counts, and class assignments.

    ``own_class`` in the vocabulary is null for words that inherit their unit's class.
    ``steps[a, b]`` is log10(P(class b | class a) / total weight of the words in b).
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    scorer: Scorer
    steps: np.ndarray


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Count all unigrams and bigrams and cluster words into classes. Rows are not deduplicated.

    Transitions are smoothed towards the class priors. Each class reserves mass for unseen words
    based on its singleton count (Good-Turing), and each unseen word gets a pseudocount of 0.5.
    """
    texts_df = docs.select("text")
    counts_df = map_chunks(
        texts_df, _count_words, "word string, count long", TOKEN_CHUNK_BYTES
    )
    vocab_df = store(counts_df.groupBy("word").agg(F.sum("count").alias("count")))
    common_vocab, n_tokens, vocab_size = _select_common_words(
        vocab_df, settings.common_words
    )
    top_words = common_vocab["word"][: settings.clustered_words].to_pylist()
    units = ClusteringUnits(tuple(dict.fromkeys([END, *top_words])), settings.pools)

    bigrams = _count_bigrams(texts_df, units).astype(float)
    classes = cluster_by_exchange(bigrams, settings.classes, settings.sweeps)
    pooled_bigrams = aggregate_class_bigrams(bigrams, classes, settings.classes)
    overrides_df = _assign_pooled_word_classes(
        texts_df, units, classes, pooled_bigrams, settings.least_count
    )
    vocab_df = store(vocab_df.join(overrides_df, "word", "left"))
    common_vocab, _, _ = _select_common_words(vocab_df, settings.common_words)
    words = common_vocab["word"].combine_chunks()
    counts = common_vocab["count"].to_numpy()
    scorer = Scorer(
        words,
        counts,
        common_vocab["own_class"].fill_null(-1).to_numpy(),
        units,
        classes,
    )

    stats_df = _compute_text_stats(
        texts_df.withColumn("doc_id", lit(0).cast("long")), scorer, vocab_df
    )
    class_bigrams = _count_class_bigrams(stats_df, settings.classes)
    singleton_counts = np.bincount(
        classes, _count_singleton_words(vocab_df, units), settings.classes
    )
    transition_scores = np.log10(
        _transition_probabilities(class_bigrams)
        / (class_bigrams.sum(axis=1) + singleton_counts + UNSEEN_COUNT)
    )
    return ClassModel(vocab_df, n_tokens, vocab_size, scorer, transition_scores)


def _class_priors(bigrams: np.ndarray) -> np.ndarray:
    smoothed_counts = bigrams.sum(axis=1) + 1
    return smoothed_counts / smoothed_counts.sum()


def _transition_probabilities(bigrams: np.ndarray) -> np.ndarray:
    return (bigrams + bigrams.size * _class_priors(bigrams)) / (
        bigrams.sum(axis=1)[:, None] + bigrams.size
    )


def _assign_pooled_word_classes(
    texts_df: DataFrame,
    units: ClusteringUnits,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    min_count: int,
) -> DataFrame:
    """Run one exchange step for all pooled words in parallel, returning word and own_class.

    Each word gets the class that maximises the likelihood of its left and right context classes.
    Context counts are aggregated through a shuffle, so no task holds more than a batch of words.
    """
    log_lift = np.log(
        _transition_probabilities(class_bigrams) / _class_priors(class_bigrams)
    )
    gains = np.vstack([log_lift, log_lift.T])
    n_contexts = 2 * len(class_bigrams)

    def count_contexts(chunk: pa.RecordBatch) -> Columns:
        tokens = TokenizedTexts(chunk["text"])
        unit_ids = units.of(tokens.vocabulary)[tokens.values]
        positions = np.flatnonzero(unit_ids >= len(units.words))
        context_ids = np.array(
            [
                classes[unit_ids[positions - 1]],
                len(class_bigrams) + classes[unit_ids[positions + 1]],
            ]
        )
        pair_ids, counts = np.unique(
            np.int64(n_contexts) * tokens.values[positions] + context_ids,
            return_counts=True,
        )
        word_ids, lengths = np.unique(pair_ids // n_contexts, return_counts=True)
        to_lists = partial(as_lists, lengths_to_offsets(lengths))
        return (
            tokens.vocabulary.take(word_ids),
            to_lists(pair_ids % n_contexts),
            to_lists(counts),
        )

    def select_best_classes(words: pa.Array, counts: np.ndarray) -> Columns:
        is_frequent = counts.sum(axis=1) >= 2 * min_count
        return words.filter(is_frequent), 1 + (
            counts[is_frequent] @ gains[:, 1:]
        ).argmax(axis=1)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_word = []
        last_counts = np.zeros((0, n_contexts), np.int64)
        for batch in batches:
            words = pa.concat_arrays([*last_word, batch["word"]]).dictionary_encode()
            rows = words.indices.to_numpy()[len(last_word) :]
            rows = rows[offsets_to_segment_ids(list_offsets(batch["sides"]))]
            context_ids, batch_counts = (
                batch[name].flatten().to_numpy() for name in ("sides", "counts")
            )
            counts = np.zeros((len(words.dictionary), n_contexts), np.int64)
            counts[: len(last_word)] = last_counts
            np.add.at(counts.ravel(), rows * n_contexts + context_ids, batch_counts)
            # Carry the last word over, since its rows may continue in the next batch.
            last_word = [words.dictionary[-1:]]
            last_counts = counts[-1:]
            yield select_best_classes(words.dictionary[:-1], counts[:-1])
        if last_word:
            yield select_best_classes(*last_word, last_counts)

    schema = "word string, sides array<short>, counts array<long>"
    contexts_df = map_chunks(texts_df, count_contexts, schema, TOKEN_CHUNK_BYTES)
    sorted_df = contexts_df.repartition("word").sortWithinPartitions("word")
    return map_partitions(sorted_df, assign_classes, "word string, own_class int")


def _count_words(chunk: pa.RecordBatch) -> Columns:
    tokens = TokenizedTexts(chunk["text"])
    counts = np.bincount(tokens.values, minlength=len(tokens.vocabulary))
    return tokens.vocabulary.filter(counts > 0), counts[counts > 0]


def _select_common_words(
    vocab_df: DataFrame, max_words: int
) -> tuple[pa.Table, int, int]:
    """Return up to ``max_words`` from the top frequency bins, token count and vocabulary size."""
    frequency_bin = floor(8 * log2("count"))
    histogram = (
        vocab_df.groupBy(frequency_bin).agg(count("*"), F.sum("count")).collect()
    )
    n_words, n_tokens, selected_bins = 0, 0, []
    for bin_id, bin_words, bin_tokens in sorted(histogram, reverse=True):
        n_words = n_words + bin_words
        n_tokens = n_tokens + bin_tokens
        if n_words <= max_words:
            selected_bins.append(bin_id)
    is_eligible = (octet_length("word") <= MAX_COMMON_WORD_LENGTH) & is_valid_utf8(
        "word"
    )
    common_vocab = vocab_df.filter(
        frequency_bin.isin(selected_bins) & is_eligible
    ).toArrow()
    return (
        common_vocab.sort_by([("count", "descending"), ("word", "ascending")]),
        n_tokens,
        n_words,
    )


def _count_singleton_words(vocab_df: DataFrame, units: ClusteringUnits) -> np.ndarray:
    unit = make_chunked_udf(lambda words: pa.array(units.of(words)), "long")(
        "word"
    ).alias("unit")
    counts = dict(
        vocab_df.filter("count = 1").select(unit).groupBy("unit").count().collect()
    )
    return np.array([counts.get(unit, 0) for unit in range(len(units))])


def _count_bigrams(texts_df: DataFrame, units: ClusteringUnits) -> np.ndarray:
    """Count unit bigrams per partition, then sum the partial matrices by row through a shuffle."""
    n_units = len(units)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bigrams = np.zeros((n_units, n_units), np.int64)
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], TOKEN_CHUNK_BYTES):
                tokens = TokenizedTexts(batch["text"][chunk_slice])
                unit_ids = units.of(tokens.vocabulary)[tokens.values]
                np.add.at(bigrams.ravel(), np.roll(unit_ids, 1) * n_units + unit_ids, 1)
        return _to_sparse_rows(bigrams)

    return _sum_count_tables(
        map_partitions(texts_df, count_partition, COUNT_ROWS_SCHEMA), n_units
    )


def _sum_count_tables(counts_df: DataFrame, size: int) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _to_sparse_rows(_sum_to_dense(size, batches))

    counts_df = counts_df.repartition("previous")
    return _sum_to_dense(
        size,
        map_partitions(counts_df, sum_partition, COUNT_ROWS_SCHEMA)
        .toArrow()
        .to_batches(),
    )


def _to_sparse_rows(matrix: np.ndarray) -> Iterator[Columns]:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    rows, columns = np.nonzero(matrix[nonzero_rows])
    to_lists = partial(as_lists, lengths_to_offsets(np.bincount(rows)))
    yield nonzero_rows, to_lists(columns), to_lists(matrix[nonzero_rows[rows], columns])


def _sum_to_dense(size: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    matrix = np.zeros((size, size), np.int64)
    for batch in batches:
        rows = batch["previous"].to_numpy()[
            offsets_to_segment_ids(list_offsets(batch["units"]))
        ]
        columns, counts = (
            batch[name].flatten().to_numpy() for name in ("units", "counts")
        )
        np.add.at(matrix.ravel(), rows * size + columns, counts)
    return matrix


def _compute_text_stats(
    docs: DataFrame, scorer: Scorer, vocab_df: DataFrame
) -> DataFrame:
    """Compute per-text log-count sums, ``classes``, and rare-word class overrides (``moves``)."""
    schema = (
        "doc_id long, n_tokens long, base_score double, score double, classes array<short>,"
        " word array<string>, place array<int>"
    )
    scored_df = map_chunks(
        docs.select("doc_id", "text"), scorer, schema, TOKEN_CHUNK_BYTES
    )
    partial_sums_df = store(scored_df.withColumn("row", monotonically_increasing_id()))

    # Salt the join: words that are very long or were rare in training can still be hot keys.
    rare_words_df = partial_sums_df.select("row", inline(arrays_zip("word", "place")))
    class_override = when(isnotnull("own_class"), struct("place", "own_class"))
    rare_sums_df = (
        join_salted(rare_words_df, ["word"], vocab_df)
        .groupBy("row")
        .agg(
            count_if(isnull("count")).alias("unseen"),
            F.sum(log10(zeroifnull("count") + UNIGRAM_SMOOTHING)).alias("rare_base"),
            F.sum(log10(coalesce("count", lit(UNSEEN_COUNT)))).alias("rare_score"),
            collect_list(class_override).alias("moves"),
        )
    )
    return partial_sums_df.join(rare_sums_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - zeroifnull("unseen")).alias("n_known"),
        (col("base_score") + zeroifnull("rare_base")).alias("base_score"),
        (col("score") + zeroifnull("rare_score")).alias("score"),
        "classes",
        coalesce("moves", array()).alias("moves"),
    )


def _class_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current class of each token, after applying class overrides."""
    classes = batch["classes"].flatten().to_numpy().astype(np.int64)
    starts = lengths_to_offsets(batch["n_tokens"].to_numpy())[
        offsets_to_segment_ids(list_offsets(batch["moves"]))
    ]
    positions, overrides = (
        field.to_numpy() for field in batch["moves"].flatten().flatten()
    )
    classes[starts + positions] = overrides
    return np.roll(classes, 1), classes


def _count_class_bigrams(stats_df: DataFrame, n_classes: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bigrams = np.zeros((n_classes, n_classes), np.int64)
        for previous, current in map(_class_pairs, batches):
            np.add.at(bigrams.ravel(), previous * n_classes + current, 1)
        return _to_sparse_rows(bigrams)

    sequences_df = stats_df.select("n_tokens", "classes", "moves")
    return _sum_count_tables(
        map_partitions(sequences_df, count_partition, COUNT_ROWS_SCHEMA), n_classes
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each full text, returning doc_id, n_tokens, n_known, base_score, score and perplexity.

    ``score`` is the log10 probability under the class model, and ``base_score`` is the unigram
    baseline with add-0.1 smoothing. A null or empty text is scored as just the end token. Null and
    duplicate ids are preserved. A model trained on no text treats every token as out of vocabulary.
    """
    transition_scores = model.steps

    def add_transition_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            starts = lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
            score = batch["score"].to_numpy() + np.add.reduceat(
                transition_scores[_class_pairs(batch)], starts
            )
            yield batch["doc_id"], batch["n_tokens"], batch["n_known"], batch[
                "base_score"
            ], score

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored_df = map_partitions(
        _compute_text_stats(docs, model.scorer, model.vocabulary),
        add_transition_scores,
        schema,
    )
    smoothed_total = model.tokens + UNIGRAM_SMOOTHING * (model.distinct_tokens + 1)
    base_score = col("base_score") - col("n_tokens") * log10(lit(smoothed_total))
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scored_df.withColumns({"base_score": base_score, "perplexity": perplexity})
