"""Business rules for interpreting transaction states, fraud scores and verdicts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, trim, upper, when

FLAG_THRESHOLD = 0.5

DECLINED = "DECLINED"
LOCKED = "LOCKED"
FRAUD = "fraud"
GENUINE = "genuine"


def is_declined(state_col: str = "state") -> Column:
    """Return whether the transaction state is ``DECLINED`` (case-insensitive)."""
    return upper(state_col) == DECLINED


def is_probability(score_col: str = "score") -> Column:
    """Return whether the score is in [0, 1]. Scorers log null or -1 on failure."""
    return col(score_col).between(0.0, 1.0)


def is_flagged(score_col: str = "score") -> Column:
    """Return whether the score is strictly above the fraud threshold."""
    return col(score_col) > FLAG_THRESHOLD


def normalise_verdict(verdict_col: str = "verdict") -> Column:
    """Trim and lowercase an agent's verdict. Return null unless it is ``fraud`` or ``genuine``."""
    normalised = trim(lower(verdict_col))
    return when(normalised.isin(FRAUD, GENUINE), normalised)
