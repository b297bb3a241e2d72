"""K-nearest-neighbour search for every point, without an all-pairs comparison.

A point has numeric features in ``numbers`` and one category index per attribute in ``slots``. The
squared distance is that of the one-hot encoded vectors: the squared numeric differences, plus 2
for each attribute that differs. The search is branch and bound over a packed R-tree, stored as
DataFrames:

1. Sort the points so that similar ones are adjacent, and split them into equal-sized leaves.
2. Search within each ``home``, a group of a few consecutive leaves. This gives every point a
   search radius that bounds the distance to its true neighbours.
3. Build bounding boxes around the leaves, and around groups of boxes. Each point traverses the
   tree with one join per level, pruning the boxes outside its radius.
4. Search the remaining candidate leaves, and keep the nearest points overall.

An approximate search visits only the few best-ranked boxes on each level.

No task holds more than one home group, or one leaf and a bounded number of query points.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sqrt,
    struct,
)

from riskloom.operators.leaf_search import nearest_in_leaf
from riskloom.operators.lookups import join_lookups
from riskloom.operators.picking import top_n_per_key
from riskloom.operators.running import with_row_number
from riskloom.operators.skew import get_shuffle_partitions
from riskloom.scratch import materialise
from riskloom.session import create_small_dataframe

RECALL_SAMPLE_SIZE = 1000

# Grids of increasing resolution, starting with just the sign. Sorting by their cells from coarse
# to fine keeps nearby points close in the sort order.
_GRID_CELLS = """flatten(transform(array(1e-9, 0.25D, 0.5D, 1D, 2D, 4D, 8D, 32D, 256D),
                         fineness -> transform(numbers, x -> floor(x * fineness))))"""
_POINT_COLUMNS = ["position", "numbers", "slots"]
_QUERY_COLUMNS = ["id", "position", "exact"]


@dataclass(frozen=True)
class TreeShape:
    """Tree and task sizes, and the initial per-level box limit for approximate search."""

    leaf_points: int = 256
    leaves_per_home: int = 4
    fan_out: int = 32
    visitors_per_task: int = 16_384
    boxes_per_level: int = 8


def nearest_neighbours(
    points: DataFrame,
    count: int = 5,
    recall: float = 1.0,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each ``id``, excluding the point itself.

    Each row has the neighbour's rank (``place``), ``neighbour_id`` and ``distance``. ``position``
    is a zero-based index of the ids. Both it and tie-breaking are independent of input order and
    partitioning. Pruning works best if the lowest-cardinality attributes come first in ``slots``.

    With a ``recall`` below 1, the search is approximate and every point has the same box limit.
    An evenly spaced sample is also searched exactly, and the limit is doubled until the recall
    measured on that sample reaches the target.
    """
    if not 0 < count < shape.leaf_points:
        raise ValueError("count must be positive and smaller than a leaf")
    points = materialise(points.select("id", "numbers", "slots", lit(0).alias("tree")))
    num_points, dimensions, attributes = points.selectExpr(
        "count(*)", "max(size(numbers))", "max(size(slots))"
    ).first()
    id_type = points.schema["id"].dataType.simpleString()
    if num_points < 2:
        schema = f"id {id_type}, position long, place int, neighbour_id {id_type}, distance double"
        return create_small_dataframe(points.sparkSession, [], schema)
    count, num_leaves = min(count, num_points - 1), max(
        1, num_points // shape.leaf_points
    )

    order_by = ["slots", expr(_GRID_CELLS), "numbers", "id"]
    indexed = with_row_number(points, ["tree"], order_by, "position").selectExpr(
        "id",
        *_POINT_COLUMNS,
        f"least(position div {shape.leaf_points}, {num_leaves - 1}) AS leaf",
        f"leaf div {shape.leaves_per_home} AS home",
    )
    neighbours_ddl = f"found array<struct<squared: double, neighbour_id: {id_type}>>"
    members = materialise(_search_home_leaves(indexed, count, neighbours_ddl))
    levels = _build_box_levels(
        members, num_leaves, shape.fan_out, dimensions, attributes
    )

    def search(queries: DataFrame, max_boxes: int | None) -> DataFrame:
        candidates = queries.select(*_QUERY_COLUMNS, "found")
        if levels:
            visits = _find_candidate_leaves(
                queries, levels, shape, max_boxes, dimensions, attributes
            )
            candidates = candidates.union(
                _search_visited_leaves(visits, members, count, shape)
            )
        pairs = candidates.select(*_QUERY_COLUMNS, inline("found"))
        nearest_first = ["squared", "neighbour_id"]
        nearest = top_n_per_key(pairs, ["position", "exact"], nearest_first, count)
        return materialise(nearest.withColumn("distance", sqrt("squared")))

    output_columns = ["id", "position", "place", "neighbour_id", "distance"]
    if recall >= 1:
        return search(members.withColumn("exact", lit(True)), None).select(
            output_columns
        )
    is_sampled = f"position % {max(1, num_points // RECALL_SAMPLE_SIZE)} = 0"
    search_modes = expr(f"explode(IF({is_sampled}, array(false, true), array(false)))")
    max_boxes = shape.boxes_per_level
    while True:
        nearest = search(members.withColumn("exact", search_modes), max_boxes)
        if _estimate_recall(nearest.filter(is_sampled)) >= recall:
            return nearest.filter("NOT exact").select(output_columns)
        max_boxes *= 2


def _estimate_recall(sample_results: DataFrame) -> float:
    max_exact_squared = "max(IF(exact, squared, NULL)) OVER (PARTITION BY position)"
    labelled = sample_results.selectExpr(
        "exact", f"int(squared <= {max_exact_squared}) AS is_true"
    )
    return labelled.filter("NOT exact").agg(avg("is_true")).first()[0]


def _repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count, so AQE does not coalesce small but CPU-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _search_home_leaves(
    indexed: DataFrame, count: int, neighbours_ddl: str
) -> DataFrame:
    def search(home_points: pa.Table) -> pa.Table:
        return home_points.append_column(
            "found", nearest_in_leaf(home_points, home_points, count)
        )

    schema = f"{indexed.schema.toNullable().toDDL()}, {neighbours_ddl}"
    return (
        _repartition_fixed(indexed, "home").groupBy("home").applyInArrow(search, schema)
    )


def _slot_bloom_bits(attribute: int) -> str:
    """Return SQL for a slot's two Bloom filter bits. If either is unset, the slot is absent."""
    slot = f"slots[{attribute}]"
    return f"shiftleft(1L, {slot} % 48) | shiftleft(1L, 48 + {slot} div 48 % 16)"


def _build_box_levels(
    members: DataFrame, num_leaves: int, fan_out: int, dimensions: int, attributes: int
) -> list[DataFrame]:
    """Build one DataFrame per tree level above the leaves, lowest first.

    Each row holds a parent id (``inside``) and its child ``boxes``. A box stores the range of each
    numeric dimension and a 64-bit Bloom filter of each attribute's slots.
    """
    leaf_bounds = [f"min(numbers[{d}]) AS low{d}" for d in range(dimensions)]
    leaf_bounds += [f"max(numbers[{d}]) AS high{d}" for d in range(dimensions)]
    leaf_bounds += [
        f"bit_or({_slot_bloom_bits(a)}) AS set{a}" for a in range(attributes)
    ]
    parent_bounds = [f"min(low{d}) AS low{d}" for d in range(dimensions)]
    parent_bounds += [f"max(high{d}) AS high{d}" for d in range(dimensions)]
    parent_bounds += [f"bit_or(set{a}) AS set{a}" for a in range(attributes)]

    # Duplicates of one vector can fill any number of leaves; only the first such leaf is needed.
    vector = "struct(slots, numbers)"
    constant_vector = (
        f"IF(min({vector}) = max({vector}), min({vector}), NULL) AS sole_vector"
    )
    boxes = (
        members.groupBy(col("leaf").alias("box"))
        .agg(*map(expr, [*leaf_bounds, constant_vector]))
        .withColumn("mixed_box", expr("IF(sole_vector IS NULL, box, NULL)"))
    )
    boxes = top_n_per_key(boxes, ["sole_vector", "mixed_box"], ["box"], 1)

    boxes = boxes.drop("sole_vector", "mixed_box", "place")
    levels = []
    while fan_out ** len(levels) < num_leaves:
        children = collect_list(struct(*boxes.columns)).alias("boxes")
        parents = boxes.groupBy(expr(f"box div {fan_out} AS inside"))
        parents = materialise(parents.agg(children, *map(expr, parent_bounds)))
        levels.append(parents.select("inside", "boxes"))
        boxes = parents.drop("boxes").withColumnRenamed("inside", "box")
    return levels


def _find_candidate_leaves(
    queries: DataFrame,
    levels: list[DataFrame],
    shape: TreeShape,
    max_boxes: int | None,
    dimensions: int,
    attributes: int,
) -> DataFrame:
    """Return one row per query point and non-home ``leaf`` whose box overlaps its search radius.

    A query that is not ``exact`` keeps at most ``max_boxes`` per level, preferring nearby,
    homogeneous boxes: a box with many categories has a small lower bound for every query but
    contains few close points.
    """
    # Unpack the arrays once per visit to keep the per-box predicate short and fast.
    unpacked = [f"coalesce(numbers[{d}], 0D) AS x{d}" for d in range(dimensions)]
    unpacked += [
        f"coalesce({_slot_bloom_bits(a)}, 0L) AS bits{a}" for a in range(attributes)
    ]
    bloom_checks = [f"set{a} & bits{a} = bits{a}" for a in range(attributes)]
    lower_bound = " + ".join(
        [f"IF({check}, 0D, 2D)" for check in bloom_checks]
        + [
            f"pow(greatest(low{d} - x{d}, x{d} - high{d}, 0D), 2)"
            for d in range(dimensions)
        ]
    )
    cardinalities = [f"bit_count(shiftleft(set{a}, 16))" for a in range(attributes)]
    penalties = [
        f"IF({check}, 1 - 1 / {n}, 0)" for check, n in zip(bloom_checks, cardinalities)
    ]
    estimated_distance = " + ".join(["nearest", *penalties])

    # Every query starts at the root, which like any other node has at most fan_out children.
    root = f"home div {shape.fan_out ** len(levels)} AS inside"
    passthrough = ["id", "exact", *_POINT_COLUMNS, "home"]
    visits = queries.selectExpr(
        *passthrough, "array_max(found.squared) AS radius", root
    )
    visits = visits.filter("radius > 0")
    for level in reversed(levels):
        joined = join_lookups(
            _repartition_fixed(visits, "position", "exact"), ["inside"], level
        )
        candidates = joined.selectExpr(*passthrough, "radius", *unpacked, "boxes")
        candidates = candidates.selectExpr("*", "inline(boxes)")
        candidates = _with_isolated_column(candidates, "nearest", lower_bound).filter(
            "nearest < radius"
        )
        if level is levels[0]:
            candidates = candidates.filter(f"box div {shape.leaves_per_home} != home")
        if max_boxes:
            candidates = _with_isolated_column(candidates, "likely", estimated_distance)
            rank_window = "PARTITION BY position, exact ORDER BY likely, box"
            candidates = candidates.selectExpr(
                "*", f"row_number() OVER ({rank_window}) AS place"
            )
            candidates = candidates.filter(f"exact OR place <= {max_boxes}")
        visits = materialise(
            candidates.selectExpr(*passthrough, "radius", "box AS inside")
        )
    return visits.selectExpr("id", "exact", *_POINT_COLUMNS, "radius", "inside AS leaf")


def _with_isolated_column(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add a long expression as a column that is evaluated once, in its own codegen method.

    Spark inlines a plain column into the filters on it and fuses it with adjacent operators. The
    generated method soon exceeds 8,000 bytes, so the JVM interprets it and never JIT-compiles it.
    """
    return df.selectExpr("*", f"explode(array({value})) AS {name}")


def _search_visited_leaves(
    visits: DataFrame, members: DataFrame, count: int, shape: TreeShape
) -> DataFrame:
    """Search each query's candidate leaves, salting hot leaves across several tasks.

    Points outside a query's radius cannot beat its home group results, so they are omitted.
    """
    salt_counts = materialise(
        visits.groupBy("leaf").agg(
            ceil(F.count("*") / shape.visitors_per_task).alias("shifts")
        )
    )
    salted_queries = join_lookups(visits, ["leaf"], salt_counts).selectExpr(
        "leaf",
        "pmod(xxhash64(position), shifts) AS shift",
        "id",
        "exact",
        *_POINT_COLUMNS,
        "radius",
    )
    replicated_points = join_lookups(members, ["leaf"], salt_counts).selectExpr(
        "leaf", "explode(sequence(0L, shifts - 1)) AS shift", "id", *_POINT_COLUMNS
    )

    def search(queries: pa.Table, leaf: pa.Table) -> pa.Table:
        if not queries.num_rows:
            return pa.table({})
        neighbours = nearest_in_leaf(queries, leaf, count, queries["radius"].to_numpy())
        results = queries.select(_QUERY_COLUMNS).append_column("found", neighbours)
        return results.filter(neighbours.value_lengths().to_numpy() > 0)

    keys = ["leaf", "shift"]
    query_groups, leaf_groups = (
        _repartition_fixed(df, *keys).groupBy(*keys)
        for df in (salted_queries, replicated_points)
    )
    schema = (
        members.withColumn("exact", lit(True))
        .select(*_QUERY_COLUMNS, "found")
        .schema.toNullable()
    )
    return query_groups.cogroup(leaf_groups).applyInArrow(search, schema)
