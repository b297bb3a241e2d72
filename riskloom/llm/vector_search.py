"""Exact top-k search by integer inner product, with a KD-tree per shard.

Each query block first searches a single shard. A query's k-th best result from that shard is then
used as a lower bound to prune the tree search in all other shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from riskloom.llm.execution import store
from riskloom.llm.kd_tree import LAST_ID, LOWEST_SCORE, KDTree
from riskloom.llm.texts import list_offsets

QUERIES_PER_PASS = 2048
MATCH_COLUMNS = ["query_id", "vec_id", "score"]


@dataclass(frozen=True)
class SearchLayout:
    """Target row counts per shard, query block and tree leaf. These do not affect the result."""

    shard_rows: int = 16_384
    block_rows: int = 16_384
    leaf_rows: int = 256


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``embedding`` as floor(component * ``scale``), returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    quantised = transform(
        "embedding", lambda value: floor(value.cast("double") * scale)
    )
    valid_df = embeddings.filter(isnotnull("vec_id") & is_finite)
    return valid_df.select(col("vec_id").cast("long"), quantised.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as query_id, rank, vec_id and score.

    Both inputs use the output schema of ``quantise``. A candidate with the query's id is excluded,
    and ties go to the smaller id. Rows are deduplicated by id, keeping the smallest vector. Shorter
    vectors, including empty ones, are zero-padded. Components and scores are clamped to the 64-bit
    integer range.
    """
    candidates, num_shards = _assign_hash_buckets(
        candidates, "shard", layout.shard_rows
    )
    queries, num_blocks = _assign_hash_buckets(queries, "block", layout.block_rows)
    initial_shard = col("block") % num_shards

    def search(queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        cogrouped = queries_df.groupBy("shard", "block").cogroup(
            candidates_df.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda query_table, shard_table: _search_shard(
                query_table, shard_table, k, layout.leaf_rows
            ),
            ", ".join(f"{name} long" for name in MATCH_COLUMNS),
        )

    def explode_range(stop: int, start: Column = lit(0), step: int = 1) -> Column:
        return explode(sequence(start.cast("long"), lit(stop - 1), lit(step)))

    null_bounds = {
        "kth_score": lit(None).cast("long"),
        "kth_id": lit(None).cast("long"),
    }
    initial_shards_df = candidates.filter(col("shard") < num_blocks)
    initial_matches_df = store(
        search(
            queries.withColumns({"shard": initial_shard, **null_bounds}),
            initial_shards_df.withColumn(
                "block", explode_range(num_blocks, col("shard"), num_shards)
            ),
        )
    )
    bounds_df = _rank_matches(initial_matches_df).filter(col("rank") == k)
    bounds_df = bounds_df.selectExpr(
        "query_id AS vec_id", "score AS kth_score", "vec_id AS kth_id"
    )
    is_other_shard = col("shard") != initial_shard
    better_matches_df = search(
        queries.join(bounds_df, "vec_id", "left")
        .withColumn("shard", explode_range(num_shards))
        .filter(is_other_shard),
        candidates.withColumn("block", explode_range(num_blocks)).filter(
            is_other_shard
        ),
    )
    return _rank_matches(initial_matches_df.unionByName(better_matches_df)).filter(
        col("rank") <= k
    )


def _assign_hash_buckets(
    df: DataFrame, bucket_col: str, bucket_size: int
) -> tuple[DataFrame, int]:
    df = store(df.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    num_buckets = max(1, math.ceil(df.count() / bucket_size))
    return (
        df.withColumn(
            bucket_col, pmod(xxhash64(lit(bucket_col), "vec_id"), lit(num_buckets))
        ),
        num_buckets,
    )


def _rank_matches(matches: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score")


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    lengths_by_column = [np.diff(list_offsets(column)) for column in columns]
    dim_indices = np.arange(
        max(lengths.max(initial=1) for lengths in lengths_by_column)
    )
    matrices = [
        np.zeros((len(column), len(dim_indices)), np.int64) for column in columns
    ]
    for matrix, column, lengths in zip(matrices, columns, lengths_by_column):
        matrix[dim_indices < lengths[:, None]] = (
            column.combine_chunks().flatten().to_numpy()
        )
    return matrices


def _search_shard(
    query_table: pa.Table, shard_table: pa.Table, k: int, leaf_rows: int
) -> pa.Table:
    if not len(query_table) or not len(shard_table):
        return pa.table([np.empty(0, np.int64)] * len(MATCH_COLUMNS), MATCH_COLUMNS)
    queries, points = _to_matrices(query_table["vector"], shard_table["vector"])
    tree = KDTree(shard_table["vec_id"].to_numpy(), points, leaf_rows)
    query_ids = query_table["vec_id"].to_numpy()
    kth_scores = query_table["kth_score"].fill_null(LOWEST_SCORE).to_numpy()[:, None]
    kth_ids = query_table["kth_id"].fill_null(LAST_ID).to_numpy()[:, None]

    scores = kth_scores.repeat(k, axis=1)
    ids = kth_ids.repeat(k, axis=1)
    for start in range(0, len(queries), QUERIES_PER_PASS):
        batch = slice(start, start + QUERIES_PER_PASS)
        tree.improve(query_ids[batch], queries[batch], scores[batch], ids[batch])
    is_new = (scores != kth_scores) | (ids != kth_ids)
    return pa.table(
        [query_ids[np.nonzero(is_new)[0]], ids[is_new], scores[is_new]], MATCH_COLUMNS
    )
