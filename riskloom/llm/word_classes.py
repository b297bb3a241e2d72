"""Exchange clustering of words for a class-based bigram model (Martin, Liermann and Ney)."""

import numpy as np


def _entropy_terms(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def aggregate_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(num_classes)[classes]
    return one_hot.T @ (bigrams @ one_hot)


def cluster_by_exchange(
    bigrams: np.ndarray, num_classes: int, sweeps: int
) -> np.ndarray:
    """Assign a class to each word of a square bigram count matrix with equal row and column sums.

    Class 0 is reserved for word 0, the text boundary token. Every other word is moved in turn to
    the class that maximises the likelihood, until convergence or for at most ``sweeps`` passes.
    """
    word_counts = bigrams.sum(axis=1)
    classes = np.append(0, 1 + np.arange(len(bigrams) - 1) % (num_classes - 1))
    class_bigrams = aggregate_class_bigrams(bigrams, classes, num_classes)
    class_totals = class_bigrams.sum(axis=1)

    for _ in range(sweeps):
        prev_classes = classes.copy()
        for word in 1 + np.flatnonzero(word_counts[1:]):
            current_class = classes[word]
            self_count = bigrams[word, word]
            following = np.bincount(classes, bigrams[word], num_classes)
            preceding = np.bincount(classes, bigrams[:, word], num_classes)
            following[current_class] -= self_count
            preceding[current_class] -= self_count
            _update_class_counts(
                class_bigrams, current_class, -following, -preceding, -self_count
            )
            class_totals[current_class] -= word_counts[word]

            gains = _pair_gains(class_bigrams, following, preceding, self_count)
            gains -= 2 * (
                _entropy_terms(class_totals + word_counts[word])
                - _entropy_terms(class_totals)
            )
            classes[word] = best_class = 1 + gains[1:].argmax()
            _update_class_counts(
                class_bigrams, best_class, following, preceding, self_count
            )
            class_totals[best_class] += word_counts[word]
        if np.array_equal(prev_classes, classes):
            break
    return classes


def _update_class_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_count,
):
    class_bigrams[class_id] += following
    class_bigrams[:, class_id] += preceding
    class_bigrams[class_id, class_id] += self_count


def _pair_gains(
    class_bigrams: np.ndarray, following: np.ndarray, preceding: np.ndarray, self_count
):
    """Return the change in sum(n log n) over class bigrams from adding the word to each class."""
    baseline = _entropy_terms(class_bigrams)
    row_gains = _entropy_terms(class_bigrams + following) - baseline
    column_gains = _entropy_terms(class_bigrams + preceding[:, None]) - baseline
    diagonal_gains = (
        _entropy_terms(class_bigrams.diagonal() + following + preceding + self_count)
        - baseline.diagonal()
    )
    off_diagonal_gains = (
        row_gains.sum(axis=1)
        + column_gains.sum(axis=0)
        - (row_gains + column_gains).diagonal()
    )
    return off_diagonal_gains + diagonal_gains
