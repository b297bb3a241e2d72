"""SimHash fingerprints of sliding windows, and block keys for multi-index Hamming search."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    shiftleft,
    shiftrightunsigned,
    transform,
)

BITS = 64


class _BitVoteCounter:
    """Bit-sliced counter that sums votes for all 64 bit positions with an adder network.

    ``planes[k]`` lists the names of the columns whose set bits each count as 2**k votes.
    """

    def __init__(self, df: DataFrame):
        self.rows = df
        self.planes = defaultdict(list)
        self._names = (f"_vote{i}" for i in count())

    def add(self, vote_exprs: Sequence[str]) -> None:
        """Add SQL expressions to the count and reduce each bit plane to a single column."""
        pending = [(0, expr) for expr in vote_exprs]
        while pending:
            aliased = [(plane, sql, next(self._names)) for plane, sql in pending]
            self.rows = self.rows.selectExpr(
                "*", *(f"{sql} AS {name}" for _, sql, name in aliased)
            )
            for plane, _, name in aliased:
                self.planes[plane].append(name)
            pending = self._full_adders() or self._half_adder()

    def _full_adders(self) -> list[tuple[int, str]]:
        outputs = []
        for plane, names in self.planes.items():
            while len(names) >= 3:
                a, b, c = names.pop(), names.pop(), names.pop()
                carry = f"({a} & {b}) | ({c} & ({a} | {b}))"
                outputs += [(plane, f"{a} ^ {b} ^ {c}"), (plane + 1, carry)]
        return outputs

    def _half_adder(self) -> list[tuple[int, str]]:
        for plane, names in sorted(self.planes.items()):
            if len(names) == 2:
                a, b = names.pop(), names.pop()
                return [(plane, f"{a} ^ {b}"), (plane + 1, f"{a} & {b}")]
        return []

    def at_least(self, min_votes: int) -> str:
        """Return a SQL expression for the mask of bits with at least ``min_votes`` votes."""
        mask_expr = "-1L"
        for plane, [name] in sorted(self.planes.items()):
            mask_expr = f"({name} {'&' if min_votes >> plane & 1 else '|'} {mask_expr})"
        return mask_expr


def window_fingerprints(df: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Explode the 64-bit ``features`` into one row per window with start, size and fingerprint.

    Each fingerprint is the bitwise majority of the window's features. Windows start every
    ``stride`` features. ``sizes`` must be ascending, as each reuses the previous size's counts.
    """
    passthrough_cols = [name for name in df.columns if name != "features"]
    starts_expr = f"sequence(0, greatest(size(features) - {sizes[0]}, 0), {stride})"
    counter = _BitVoteCounter(df.selectExpr("*", f"explode({starts_expr}) AS start"))
    for prev_size, size in pairwise([0, *sizes]):
        counter.add(
            [
                f"coalesce(get(features, start + {i}), 0L)"
                for i in range(prev_size, size)
            ]
        )
        # explode() makes Spark codegen start a new method, keeping each small enough to compile.
        majority_expr = (
            f"explode(array({counter.at_least(size // 2 + 1)})) AS _of{size}"
        )
        counter.rows = counter.rows.selectExpr("*", majority_expr)
    fingerprints = ", ".join(f"_of{size}" for size in sizes)
    return (
        counter.rows.selectExpr(
            "*", f"posexplode(array({fingerprints})) AS (_which, fingerprint)"
        )
        .withColumn("size", array(*map(lit, sizes))[col("_which")])
        .filter("start + size <= size(features)")
        .select(*passthrough_cols, "start", "size", "fingerprint")
    )


def _blocks(
    fingerprint: Column, size: Column, num_blocks: int
) -> Iterator[tuple[Column, int]]:
    """Yield the key and bit width of each fingerprint block."""
    bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    for block, (low, high) in enumerate(pairwise(bounds)):
        prefix = shiftleft(
            size.cast("long") * num_blocks + block, math.ceil(BITS / num_blocks)
        )
        value = shiftrightunsigned(fingerprint, low).bitwiseAND(2 ** (high - low) - 1)
        yield prefix.bitwiseOR(value), high - low


def block_keys(fingerprint: Column, size: Column, num_blocks: int) -> Column:
    """Return one key per fingerprint block, encoding its bits, its index and the window size."""
    return array(*(key for key, _ in _blocks(fingerprint, size, num_blocks)))


def multiprobe_block_keys(fingerprint: Column, size: Column, num_blocks: int) -> Column:
    """Return each block's exact key plus a key for every single-bit flip of the block."""

    def build_probe_keys(key: Column, width: int) -> Column:
        flip_masks = lit([0, *(2**bit for bit in range(width))])
        return transform(flip_masks, lambda mask: key.bitwiseXOR(mask))

    return concat(
        *(build_probe_keys(*block) for block in _blocks(fingerprint, size, num_blocks))
    )
