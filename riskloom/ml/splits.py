"""Deterministic train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from riskloom.functions.draws import random_uniform
from riskloom.operators.running import with_row_number

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST = "train", "test"


def with_split(
    df: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column, randomly assigned per ``key`` value, without a shuffle."""
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    is_test = random_uniform(key, seed, "split") < test_share
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == TEST)


def with_fold(
    df: DataFrame, key: str, label: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based, stratified ``fold`` to rows with a unique ``key`` and a 0/1 ``label``.

    Each class is assigned round-robin in random order, one from the first fold and the other from
    the last, so folds differ by at most one row both overall and per class.
    """
    if n_folds < 2:
        raise ValueError("at least two folds are needed")
    ranked_df = with_row_number(
        df, [label], [random_uniform(key, seed, "fold"), key], "fold"
    )
    return ranked_df.withColumn(
        "fold", expr(f"int(pmod(IF({label} = 0, fold, -1 - fold), {n_folds}))")
    )
