"""Array column expressions that scale to very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    flatten,
    lit,
    size,
    transform,
    when,
    zip_with,
)

SCAN_BLOCK = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if nested lambdas reuse it."""
    return transform(F.array(value), lambda x: func(x))[0]


def sequence_from_one(stop: Column, step: int = 1) -> Column:
    """Return 1, 1 + step, ... up to ``stop`` inclusive. Empty, not descending, if ``stop < 1``."""
    sequence = F.sequence(lit(1), stop, lit(step))
    return when(stop >= 1, sequence).otherwise(F.array().cast("array<int>"))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive prefix scan of an array of non-negative integers using ``combine``.

    Appending to an array copies it, so the scan runs per block, seeded by a scan of block totals.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, value: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), value))

        return F.slice(
            aggregate(block, F.array(initial), append_prefix), 1, size(block)
        )

    def split_into_blocks(array: Column) -> Column:
        starts = sequence_from_one(size(array), SCAN_BLOCK)
        return transform(starts, lambda start: F.slice(array, start, SCAN_BLOCK))

    def scan_all_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return flatten(zip_with(blocks, scan_block(totals, lit(0)), scan_block))

    return bind_once(bind_once(values, split_into_blocks), scan_all_blocks)
