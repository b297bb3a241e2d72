"""Balancing two classes with synthetic rows of the rare one (SMOTE; Chawla et al., 2002).

A synthetic row lies at a random point between a rare-class row and one of its nearest neighbours.
"""

import functools
import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from riskloom.functions.draws import random_int_below, random_uniform
from riskloom.ml.encoding import Encoding, FeatureEncoder, Inputs, one_hot_values
from riskloom.ml.splits import SEED
from riskloom.operators.lookups import join_lookups
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.running import with_row_number
from riskloom.operators.skew import get_shuffle_partitions
from riskloom.scratch import materialise

log = logging.getLogger(__name__)

NEIGHBOURS = 5
MIN_MINORITY_ROWS = NEIGHBOURS + 1
MIN_SAMPLED_ROWS = 1000

# The share of true neighbours that a search has to reach. The first leaves a margin above 90%.
APPROXIMATE_RECALL = 0.94
EXACT_RECALL = 1.0


def once(compute: Callable) -> Callable:
    """Keep results with the examples. Threads that ask at the same time share one computation."""

    @functools.wraps(compute)
    def shared(self: "Examples", *arguments):
        call = compute.__name__, *arguments
        with self._locks.setdefault(call, threading.Lock()):
            if call not in self._computed:
                self._computed[call] = compute(self, *arguments)
        return self._computed[call]

    return shared


def _computed_once(compute: Callable) -> property:
    return property(once(compute))


def class_sizes(rows: DataFrame, label: str) -> tuple[int, int]:
    """The numbers of rows labelled 0 and 1."""
    return tuple(
        rows.selectExpr(f"count_if({label} = 0)", f"count_if({label} = 1)").first()
    )


class Examples:
    """Labelled rows with an encoding fitted on them, ready to be balanced.

    ``rows`` need a unique ``id`` and should be cheap to scan. The encoding and the neighbours are
    computed when first needed and then shared by everything that is trained on these examples.
    """

    def __init__(
        self, rows: DataFrame, label: str, inputs: Inputs, recall: float = EXACT_RECALL
    ):
        self.rows = rows.select("id", col(label).alias("label"), *inputs.names)
        self.inputs = inputs
        self.recall = recall
        self.class_sizes = class_sizes(rows, label)
        self._computed: dict[tuple, object] = {}
        self._locks: dict[tuple, threading.Lock] = {}

    @once
    def at_most(self, rows_per_class: int | None, seed: int) -> "Examples":
        """The same share of both classes, by lowest draw, whatever the order of the rows.

        The rare class is not thinned below ``FEWEST_DRAWN_ROWS``, or the bound if that is lower.
        Without a bound all examples are kept.
        """
        largest = max(self.class_sizes)
        if rows_per_class is None or largest <= rows_per_class:
            return self
        shares = [size * rows_per_class // largest for size in self.class_sizes]
        floors = [
            min(size, rows_per_class, MIN_SAMPLED_ROWS) for size in self.class_sizes
        ]
        kept = list(map(max, shares, floors))
        if kept != shares:
            log.warning(
                "the bound changes the class ratio: %s rows of %s",
                kept,
                self.class_sizes,
            )
        drawn = self.rows.withColumn("draw", random_uniform("id", seed, "fit"))
        generous = [
            (2 * kept[at] + 100) / max(size, 1)
            for at, size in enumerate(self.class_sizes)
        ]
        likely = materialise(drawn.filter(col("draw") < lit(generous)[col("label")]))
        placed = with_row_number(likely, ["label"], ["draw", "id"], "place")
        chosen = materialise(placed.filter(col("place") < lit(kept)[col("label")]))
        return Examples(chosen, "label", self.inputs, self.recall)

    @property
    def minority_label(self) -> int:
        """The label of the smaller class, 1 on a tie."""
        return int(self.class_sizes[1] <= self.class_sizes[0])

    @property
    def can_be_balanced(self) -> bool:
        """Whether every row of the smaller class has its full number of neighbours."""
        return min(self.class_sizes) >= MIN_MINORITY_ROWS

    @_computed_once
    def encoding(self) -> Encoding:
        """The encoding, fitted on both classes."""
        return FeatureEncoder(self.inputs).fit(self.rows)

    @_computed_once
    def minority(self) -> DataFrame:
        """``id``, ``numbers`` and ``slots`` of the rows of the smaller class."""
        rows = self.rows.filter(col("label") == self.minority_label)
        return materialise(self.encoding.encode(rows).select("id", "numbers", "slots"))

    @_computed_once
    def neighbours(self) -> DataFrame:
        """The nearest other minority rows of each minority row."""
        attributes = self.encoding.attributes
        fewest_first = sorted(
            range(len(attributes)), key=lambda at: attributes[at].categories
        )
        slots = expr(f"array({', '.join(f'slots[{at}]' for at in fewest_first)})")
        points = self.minority.withColumn("slots", slots)
        return nearest_neighbours(points, NEIGHBOURS, self.recall)

    def shortfall(self, ratio: float = 1.0) -> int:
        """How many synthetic rows bring the smaller class to ``ratio`` times the larger."""
        if not self.can_be_balanced:
            return 0
        return max(0, int(ratio * max(self.class_sizes)) - min(self.class_sizes))

    def balanced_class_sizes(self, ratio: float = 1.0) -> tuple[int, int]:
        """The numbers of rows labelled 0 and 1 once the synthetic ones are added."""
        added = self.shortfall(ratio)
        honest, fraud = self.class_sizes
        return (
            (honest, fraud + added) if self.minority_label else (honest + added, fraud)
        )

    def synthetic(self, ratio: float = 1.0, seed: int = SEED) -> DataFrame:
        """The synthetic rows, with the ``base_id``, ``neighbour_id`` and ``gap`` that made each.

        Indicators are interpolated like numbers, so ``slot_values`` may be fractions. Each row
        follows from the seed and its ``sample_no`` alone.
        """
        if not self.can_be_balanced:
            log.warning(
                "no synthetic rows: the rare class has %d rows, and needs %d",
                min(self.class_sizes),
                MIN_MINORITY_ROWS,
            )
        spark = self.rows.sparkSession
        samples = spark.range(
            1, self.shortfall(ratio) + 1, 1, get_shuffle_partitions(spark)
        )
        pair_count = max(1, min(self.class_sizes) * NEIGHBOURS)
        draws = samples.select(
            col("id").alias("sample_no"),
            random_int_below(pair_count, "id", seed, "pair").alias("pair"),
            random_uniform("id", seed, "gap").alias("gap"),
        )
        # Spark interprets a lambda element by element, so most rows are built without one.
        numbers = (
            f"starts[{at}] + gap * steps[{at}]"
            for at in range(len(self.inputs.numeric))
        )
        steady = "array_min(trends) = 0 AND array_max(trends) = 0"
        shifting = "transform(trends, t -> CASE t WHEN 0 THEN 1D WHEN 1 THEN gap ELSE 1 - gap END)"
        return join_lookups(draws, ["pair"], self._pairs).selectExpr(
            "sample_no",
            f"{self.minority_label} AS label",
            "base_id",
            "neighbour_id",
            "gap",
            f"CAST(array({', '.join(numbers)}) AS array<double>) AS numbers",
            "slots",
            f"IF({steady}, array_repeat(1D, size(trends)), {shifting}) AS slot_values",
        )

    def balanced(self, ratio: float = 1.0, seed: int = SEED) -> DataFrame:
        """The real rows, each with an ``id``, and the synthetic ones, with a ``sample_no``."""
        return self.real.unionByName(
            self.synthetic(ratio, seed), allowMissingColumns=True
        )

    @_computed_once
    def real(self) -> DataFrame:
        """The real rows alone, encoded, with ``slot_values`` like the synthetic ones."""
        encoded = self.encoding.encode(self.rows).withColumn(
            "slot_values", one_hot_values()
        )
        return encoded.select("id", "label", "numbers", "slots", "slot_values")

    @_computed_once
    def _pairs(self) -> DataFrame:
        """The line between each row and each neighbour, numbered from 0 so that one can be drawn.

        Numbers go from their ``starts`` by their ``steps``. The ``trends`` tell if a slot fades
        (-1), stays (0) or appears (1). Many rows are drawn from a line, and they share this work.
        """

        def ends(id_name: str, name: str) -> DataFrame:
            return self.minority.selectExpr(
                f"id AS {id_name}", f"struct(numbers, slots) AS {name}"
            )

        pairs = self.neighbours.selectExpr(
            f"position * {NEIGHBOURS} + place - 1 AS pair",
            "id AS base_id",
            "neighbour_id",
        )
        pairs = join_lookups(pairs, ["neighbour_id"], ends("neighbour_id", "other"))
        lines = pairs.join(ends("base_id", "base"), "base_id").selectExpr(
            "pair",
            "base_id",
            "neighbour_id",
            "base.numbers AS starts",
            "zip_with(base.numbers, other.numbers, (b, o) -> o - b) AS steps",
            "sort_array(array_union(base.slots, other.slots)) AS slots",
            """transform(slots, slot -> tinyint(array_contains(other.slots, slot))
                                        - tinyint(array_contains(base.slots, slot))) AS trends""",
        )
        return materialise(lines)
