"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, the results do not depend on row order or partitioning, and are stable when a
task is retried after executor loss.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_UNIFORM_RESOLUTION = 2**52


def random_int_below(upper_bound: int, key_col: str, seed: int, salt: str) -> Column:
    """Return an integer in ``[0, upper_bound)``. Different salts give independent values."""
    return pmod(xxhash64(lit(f"{salt}:{seed}"), key_col), lit(upper_bound))


def random_uniform(key_col: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1)."""
    return (
        random_int_below(_UNIFORM_RESOLUTION, key_col, seed, salt) + 0.5
    ) / _UNIFORM_RESOLUTION
