"""Detect skewed groups that are too large for one task, and split them into buckets.

Detection uses a small sample. Sampling affects only partitioning, never results: a misestimated
group is processed more slowly but produces the same output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
    struct,
)

MIN_BUCKET_ROWS_SETTING = "spark.riskloom.minSliceRows"
DEFAULT_MIN_BUCKET_ROWS = 50_000
SAMPLES_PER_BUCKET = 16
BUCKETS_PER_PARTITION = 4
SAMPLE_SEED = 7

ROW_GROUP_BYTES = 128 * 2**20
MIN_BYTES_PER_TASK = 400 * 2**10

GROUP_COLUMN = "_group"
BUCKET_COLUMN = "_slice"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate from file sizes and statistics. Triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if higher."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across the available cores before expensive per-row work.

    A table that fits in one Parquet row group is read by a single task and is cheap to shuffle.
    A larger one already has enough partitions and is returned unchanged.
    """
    size = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size <= ROW_GROUP_BYTES
        else df
    )


@dataclass(frozen=True)
class SkewedGroups:
    """The largest groups of a table, and the number of buckets to split each into.

    There are at most a few groups and buckets per shuffle partition, regardless of table size,
    so their metadata can be broadcast. Keys are packed in a struct, which makes comparisons
    null-safe.
    """

    keys: tuple[str, ...]
    sizes: DataFrame
    sample_rate: float

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of non-skewed groups and the rows of skewed groups."""
        groups = broadcast(self.sizes.select(GROUP_COLUMN))
        is_skewed = struct(*self.keys) == col(GROUP_COLUMN)
        return df.join(groups, is_skewed, "left_anti"), df.join(
            groups, is_skewed, "left_semi"
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt each skewed group across its buckets, in no order. Other rows get bucket 0.

        The salt is derived from the input partition id, so identical rows are spread too, and a
        retried task assigns every row to the same bucket.
        """
        salt = expr("coalesce(spark_partition_id() % _slices, 0)")
        return (
            self._with_slice_count(df).withColumn(BUCKET_COLUMN, salt).drop("_slices")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every bucket of its group, to match rows salted by ``scatter``."""
        all_salts = expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
        return (
            self._with_slice_count(df)
            .withColumn(BUCKET_COLUMN, all_salts)
            .drop("_slices")
        )

    def ranges(self, df: DataFrame, order_by: Sequence[Column | str]) -> "Ranges":
        """Compute balanced ranges for each skewed group from sampled quantiles of ``order_by``."""
        group_key = struct(*self.keys)
        sort_key = struct(*order_by)
        quantiles = "transform(sequence(0L, _slices - 1), i -> _all[i * size(_all) div _slices])"
        bounds = (
            df.select(group_key.alias(GROUP_COLUMN), sort_key.alias("_place"))
            .sample(self.sample_rate, SAMPLE_SEED)
            .join(broadcast(self.sizes), GROUP_COLUMN)
            .filter(
                f"rand({SAMPLE_SEED + 1}) * _sampled < _slices * {SAMPLES_PER_BUCKET}"
            )
            .groupBy(GROUP_COLUMN, "_slices")
            .agg(sort_array(collect_list("_place")).alias("_all"))
            .selectExpr(GROUP_COLUMN, f"{quantiles} AS _starts")
        )
        # Collect the bounds to the driver so that every later use sees the same buckets.
        collected = bounds.toArrow()
        max_buckets = max(
            (len(group_bounds) for group_bounds in collected["_starts"]), default=1
        )
        bounds = df.sparkSession.createDataFrame(collected, bounds.schema)
        return Ranges(group_key, sort_key, bounds, max_buckets)

    def _with_slice_count(self, df: DataFrame) -> DataFrame:
        counts = broadcast(self.sizes.select(GROUP_COLUMN, "_slices"))
        return df.join(counts, struct(*self.keys) == col(GROUP_COLUMN), "left").drop(
            GROUP_COLUMN
        )


@dataclass(frozen=True)
class Ranges:
    """The lower bounds of the consecutive range buckets of each skewed group."""

    group: Column
    place: Column
    starts: DataFrame
    most_slices: int

    def assign(self, df: DataFrame, hot_only: bool = False) -> DataFrame:
        """Assign each row to a bucket by binary search.

        Rows of non-skewed groups get a null bucket, or are dropped if ``hot_only`` is set.
        """
        join_type = "inner" if hot_only else "left"
        bucketed = df.join(
            broadcast(self.starts), self.group == col(GROUP_COLUMN), join_type
        )
        bucketed = bucketed.withColumns(
            {"_place": self.place, BUCKET_COLUMN: expr("nvl2(_starts, 0, NULL)")}
        )
        for bit in reversed(range((self.most_slices - 1).bit_length())):
            candidate = f"{BUCKET_COLUMN} + {1 << bit}"
            next_bucket = (
                f"IF(get(_starts, {candidate}) <= _place, {candidate}, {BUCKET_COLUMN})"
            )
            bucketed = bucketed.withColumn(BUCKET_COLUMN, expr(next_bucket))
        return bucketed.drop(GROUP_COLUMN, "_place", "_starts")


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> SkewedGroups | None:
    """Return the groups that fill at least two buckets, or None. Scans the key columns once.

    Only the largest few per shuffle partition are returned. Any other group is smaller than an
    average partition and does not need splitting.
    """
    spark = df.sparkSession
    min_bucket_rows = int(
        spark.conf.get(MIN_BUCKET_ROWS_SETTING, str(DEFAULT_MIN_BUCKET_ROWS))
    )
    if estimate_size_bytes(df) < 2 * min_bucket_rows:
        return None
    sample_rate = min(1.0, SAMPLES_PER_BUCKET / min_bucket_rows)
    bucket_budget = BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    largest_groups = (
        df.select(struct(*keys).alias(GROUP_COLUMN))
        .sample(sample_rate, SAMPLE_SEED)
        .groupBy(GROUP_COLUMN)
        .agg(count("*").alias("_sampled"))
        .filter(col("_sampled") >= 2 * min_bucket_rows * sample_rate)
        .orderBy(desc("_sampled"))
        .limit(bucket_budget)
    )
    collected = largest_groups.toArrow()
    if not collected.num_rows:
        return None
    sampled_per_bucket = max(
        min_bucket_rows * sample_rate,
        sum(collected["_sampled"].to_pylist()) / bucket_budget,
    )
    sizes = spark.createDataFrame(collected, largest_groups.schema).withColumn(
        "_slices", ceil(col("_sampled") / sampled_per_bucket).cast("int")
    )
    return SkewedGroups(tuple(keys), sizes, sample_rate)
