"""Encode rows as feature vectors: standardised numeric features, then one-hot indicators.

An encoded row is stored as ``numbers`` plus its active ``slots`` in ascending order. Its size is
independent of category cardinality and, unlike the vectors from Spark ML's encoders, it can be
sorted, compared and interpolated with SQL functions, as oversampling requires. The vocabulary
stays in a DataFrame, whereas ``StringIndexer`` would collect it to the driver.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat, count, expr, lit, octet_length
from pyspark.sql.types import IntegralType

from riskloom.ml.vectors import with_sparse_vector
from riskloom.operators.lookups import broadcast_limit, join_lookups
from riskloom.operators.reshaping import unpivot_as_strings
from riskloom.operators.running import with_row_number
from riskloom.scratch import materialise
from riskloom.session import run_concurrently

VOCABULARY_SCHEMA = "attribute string, value string, slot int, n bigint"
CATEGORY_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Inputs:
    """A model's input columns, in slot order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        """All input column names."""
        return [*self.numeric, *self.categorical]


@dataclass(frozen=True)
class Scaling:
    """Standardisation parameters for a numeric input. ``scale`` is 1 if the input was constant."""

    name: str
    mean: float
    scale: float


@dataclass(frozen=True)
class Attribute:
    """The slot range of a categorical input, and its estimated vocabulary size in bytes."""

    name: str
    first_slot: int
    categories: int
    bytes: int


class FeatureEncoder(Estimator):
    """Fits numeric means and population standard deviations, and the categorical vocabulary."""

    def __init__(self, inputs: Inputs):
        super().__init__()
        self.inputs = inputs

    def _fit(self, dataset: DataFrame) -> "Encoding":
        scalings, (attributes, vocabulary) = run_concurrently(
            dataset.sparkSession,
            lambda: _fit_scalings(dataset, self.inputs),
            lambda: fit_vocabulary(dataset, self.inputs),
        )
        return Encoding(scalings, attributes, vocabulary)


class Encoding(Model, MLReadable, MLWritable):
    """A fitted encoding. As a pipeline stage it adds the vector column ``features``.

    Null numeric values are imputed with the mean, and null or unseen categories set no slot.
    ``provenance`` is saved with the model to record how the input columns were derived.
    """

    def __init__(
        self,
        scalings: list[Scaling],
        attributes: list[Attribute],
        vocabulary: DataFrame,
        provenance: dict | None = None,
    ):
        super().__init__()
        self.scalings = scalings
        self.attributes = attributes
        self.vocabulary = vocabulary
        self.provenance = provenance or {}

    @property
    def vector_size(self) -> int:
        """The number of slots in the feature vector."""
        return len(self.scalings) + sum(
            attribute.categories for attribute in self.attributes
        )

    @property
    def slots_by_input(self) -> dict[str, slice]:
        """The slot range of each input column."""
        slot_ranges = [(scaling.name, i, 1) for i, scaling in enumerate(self.scalings)]
        slot_ranges += [(a.name, a.first_slot, a.categories) for a in self.attributes]
        return {
            name: slice(start, start + length) for name, start, length in slot_ranges
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``numbers`` (standardised values) and ``slots`` (one-hot indices) columns."""
        broadcast_threshold = broadcast_limit(df.sparkSession)
        joined_df, slot_columns = df, []
        for attribute in self.attributes:
            slot_columns.append(f"_slot_of_{attribute.name}")
            lookup_df = self.vocabulary.filter(
                f"attribute = '{attribute.name}'"
            ).selectExpr("value AS _category", f"slot AS {slot_columns[-1]}")
            joined_df = joined_df.withColumn(
                "_category", expr(f"string({attribute.name})")
            )
            if attribute.bytes <= broadcast_threshold:
                joined_df = joined_df.join(broadcast(lookup_df), "_category", "left")
            else:
                joined_df = join_lookups(
                    materialise(joined_df), ["_category"], lookup_df
                )
        numbers_sql = ", ".join(
            f"coalesce((double({s.name}) - {s.mean!r}D) / {s.scale!r}D, 0D)"
            for s in self.scalings
        )
        slots_sql = ", ".join(f"coalesce({name}, -1)" for name in slot_columns)
        return joined_df.selectExpr(
            *df.columns,
            f"array({numbers_sql}) AS numbers",
            f"array_remove(array({slots_sql}), -1) AS slots",
        )

    def named_numbers(self) -> list[Column]:
        """Return each element of ``numbers`` as a column aliased to its input name."""
        return [expr(f"numbers[{i}] AS {s.name}") for i, s in enumerate(self.scalings)]

    def entries(self, slot_values: Column) -> tuple[Column, Column]:
        """Return the sparse vector indices and values, using ``slot_values`` for ``slots``."""
        numeric_slots = lit(list(range(len(self.scalings))))
        return concat(numeric_slots, "slots"), concat("numbers", slot_values)

    def vectors(
        self, encoded_df: DataFrame, keep_columns: list[str], slot_values: Column
    ) -> DataFrame:
        """Select ``keep_columns`` and a ``features`` vector, with ``slot_values`` in ``slots``."""
        indices, values = self.entries(slot_values)
        return with_sparse_vector(
            encoded_df, keep_columns, "features", self.vector_size, indices, values
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vectors(self.encode(dataset), dataset.columns, one_hot_values())

    def write(self) -> MLWriter:
        """Return a writer so that the encoding can be saved with its pipeline."""
        return _EncodingWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader for a saved encoding."""
        return _EncodingReader()


class _EncodingWriter(MLWriter):
    def __init__(self, encoding: Encoding):
        super().__init__()
        self.encoding = encoding

    def saveImpl(self, path: str) -> None:
        metadata = {
            "scalings": [vars(scaling) for scaling in self.encoding.scalings],
            "attributes": [vars(attribute) for attribute in self.encoding.attributes],
            "provenance": self.encoding.provenance,
        }
        DefaultParamsWriter.saveMetadata(
            self.encoding, path, self.sparkSession, metadata
        )
        self.encoding.vocabulary.write.parquet(f"{path}/vocabulary")


class _EncodingReader(MLReader):
    def load(self, path: str) -> Encoding:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return Encoding(
            [Scaling(**scaling) for scaling in metadata["scalings"]],
            [Attribute(**attribute) for attribute in metadata["attributes"]],
            self.sparkSession.read.schema(VOCABULARY_SCHEMA).parquet(
                f"{path}/vocabulary"
            ),
            metadata["provenance"],
        )


def one_hot_values() -> Column:
    """Return the values for the ``slots`` of a non-synthetic row, which are all 1."""
    return expr("array_repeat(1D, size(slots))")


def fit_vocabulary(df: DataFrame, inputs: Inputs) -> tuple[list[Attribute], DataFrame]:
    """Count the categories and assign each a slot, ordered by attribute and then by code point."""
    counts_df = materialise(
        unpivot_as_strings(df, [], inputs.categorical)
        .groupBy("attribute", "value")
        .agg(count("*").alias("n"))
    )
    stats_df = counts_df.groupBy("attribute").agg(
        count("*"), F.sum(octet_length("value") + CATEGORY_OVERHEAD_BYTES)
    )
    stats = {
        name: (cardinality, num_bytes)
        for name, cardinality, num_bytes in stats_df.collect()
    }
    sizes = [stats.get(name, (0, 0)) for name in inputs.categorical]
    first_slots = accumulate(
        (cardinality for cardinality, _ in sizes), initial=len(inputs.numeric)
    )
    attributes = [
        Attribute(name, first_slot, *size)
        for name, first_slot, size in zip(inputs.categorical, first_slots, sizes)
    ]

    first_slot = " ".join(f"WHEN '{a.name}' THEN {a.first_slot}" for a in attributes)
    vocabulary = with_row_number(
        counts_df, ["attribute"], ["value"], "rank"
    ).selectExpr(
        "attribute",
        "value",
        f"int(rank + CASE attribute {first_slot} END) AS slot",
        "n",
    )
    return attributes, materialise(vocabulary)


def _fit_scalings(df: DataFrame, inputs: Inputs) -> list[Scaling]:
    """Fit scalings. Integer columns are summed exactly, so partitioning cannot affect them."""

    def build_moments_sql(name: str) -> str:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        decimal_sql = f"CAST({name if is_integral else 'NULL'} AS decimal(19, 0))"
        return f"""struct(
            count({name}) AS n, avg(double({name})) AS mean, var_pop(double({name})) AS variance,
            try_sum({decimal_sql}) AS total, try_sum({decimal_sql} * {decimal_sql}) AS squares)"""

    stats = df.selectExpr(*map(build_moments_sql, inputs.numeric)).first()
    return [
        _scaling_from_moments(name, moments)
        for name, moments in zip(inputs.numeric, stats)
    ]


def _scaling_from_moments(name: str, moments: Row) -> Scaling:
    mean = moments.mean or 0
    variance = moments.variance or 0
    if moments.total is not None and moments.squares is not None:
        mean = Fraction(moments.total) / moments.n
        variance = Fraction(moments.squares) / moments.n - mean**2
    return Scaling(name, float(mean), math.sqrt(variance) or 1.0)
