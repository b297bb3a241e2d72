"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

With shingles ordered by rarity, two sets can only be similar if their prefixes share a shingle.
Sets with the same prefix and size form a group and are filtered together.

A large cluster of near-duplicates would still produce a candidate for every pair of its groups. So
each group is first assigned a leader: of all groups that share a prefix shingle with it, the one
with the lowest fraction of unique shingles. A leader's followers form two cells, those verified as
linked (similar) to it and the rest. Cells that share a prefix shingle are then joined in tiles of
bounded size. For connected components, a linked cell needs no self-join, which avoids quadratic
cost on large clusters. Texts that share a template but have too much unique content are pruned per
cell, based on where the template starts in their sets (the positional filter of Xiao, Wang, Lin
and Yu, 2008).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm.components import connected_components
from riskloom.llm.execution import store
from riskloom.llm.shingle_sets import build_ordered_sets
from riskloom.llm.tile_join import find_similar_members, spanning_links
from riskloom.operators.lookups import (
    drop_matching,
    join_lookups,
    join_salted,
    keep_matching,
)
from riskloom.scratch import new_intermediate_path, short_lived_intermediates

CELL_KEYS = ["leader", "linked"]
TILE_KEYS = [*CELL_KEYS, "tile"]
LEADER_ELECTION_ROUNDS = 3
TILES_WORTH_AN_ELECTION = 8

# Bounds over the sets that contain a shingle: the min and max set size, the min number of shingles
# before it, and the max number remaining, including the shingle itself.
BOUND_AGGREGATES = {"least": F.min, "most": F.max, "passed": F.min, "rest": F.max}


@dataclass(frozen=True)
class JoinSettings:
    """Shingle length and Jaccard threshold (``percent``). Other fields only affect task size."""

    shingle_words: int = 5
    percent: int = 75
    shard_bytes: int = 4 * 2**20
    tile_rows: int = 512
    tile_shingles: int = 2**19

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity is from 1 to 100 percent"
            )


def text_digest() -> Column:
    """Return a content hash that identifies a row's text. Null text is treated as empty."""
    return unhex(F.left(sha2(coalesce("text", lit("")), 256), lit(32)))


def find_duplicate_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns doc_id, digest, n_shingles, component_id and is_first.

    Texts are read in full and split on ASCII whitespace, with A to Z lowercased. A text shorter
    than a shingle forms a single shingle. The similarity threshold is inclusive. ``component_id``
    is the lowest id in the component, and ``is_first`` marks the rows with that id, with ties
    broken by lowest digest.

    Null or blank texts never match. Duplicate rows get the same result. Null ids sort last, so
    ``component_id`` is null only if the component has no other id.
    """
    spark = docs.sparkSession
    doc_digests = store(docs.select("doc_id", text_digest().alias("digest")))
    components_path = new_intermediate_path(spark)
    with short_lived_intermediates(spark):
        texts, sets = _build_distinct_sets(docs, settings)
        members = _assign_cells(sets, settings)
        families = members.select("node", "family")
        links = _join_cells(
            members, settings, _emit_spanning_links, within_linked=False
        )
        leaders = (
            members.filter("linked AND node != leader")
            .selectExpr("leader AS node")
            .distinct()
        )
        roots = connected_components(
            links.union(families.join(leaders, "node", "left_semi"))
        )

        components = texts.drop("text", "bytes", "copies").join(
            sets.select("node", "size"), "node"
        )
        components = components.join(families, "node", "left")
        components = components.withColumn("node", coalesce("family", "node"))
        components = join_lookups(components, ["node"], roots)
        components = store(components.withColumn("root", coalesce("root", "node")))
        canonical_doc = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
            "first"
        )
        canonical_docs = store(
            components.filter(isnotnull("family")).groupBy("root").agg(canonical_doc)
        )
        components = join_lookups(components, ["root"], canonical_docs).select(
            "digest",
            col("size").alias("n_shingles"),
            coalesce("first.first_id", "first_id").alias("component_id"),
            (coalesce("first.digest", "digest") == col("digest")).alias("is_first"),
        )
        components = store(components, components_path)

    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return join_lookups(doc_digests, ["digest"], components).select(
        "doc_id",
        "digest",
        "n_shingles",
        component_id.alias("component_id"),
        (col("is_first") & component_id.eqNullSafe(col("doc_id"))).alias("is_first"),
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each similar pair of distinct texts once: doc_id, digest, other_id and other_digest.

    Each text is represented by its lowest id, and its exact duplicates share its ``text_digest``.
    Edge cases are handled as in ``find_duplicate_components``. The number of pairs is quadratic in
    the size of a near-duplicate cluster.
    """
    spark = docs.sparkSession
    pairs_path = new_intermediate_path(spark)
    with short_lived_intermediates(spark):
        texts, sets = _build_distinct_sets(docs, settings)
        links = store(
            _join_cells(
                _assign_cells(sets, settings),
                settings,
                _emit_all_links,
                within_linked=True,
            )
        )
        for side in links.columns:
            text_key = struct("first_id", "digest").alias(f"{side}_text")
            text_lookup = store(texts.select(col("node").alias(side), text_key))
            links = join_lookups(links, [side], text_lookup)
        ordered = links.selectExpr(
            "least(a_text, b_text) AS a", "greatest(a_text, b_text) AS b"
        )
        pairs = ordered.select("a.*", "b.*").toDF(
            "doc_id", "digest", "other_id", "other_digest"
        )
        return store(pairs, pairs_path)


def count_links(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Count the other rows similar to each row, returning doc_id, digest and n_links.

    Identical texts and duplicate rows are counted, and null or blank texts get 0. Links are
    aggregated within each tile pair rather than written out, but every pair of texts in a
    near-duplicate cluster must still be compared.
    """
    spark = docs.sparkSession
    doc_digests = store(docs.select("doc_id", text_digest().alias("digest")))
    counts_path = new_intermediate_path(spark)
    with short_lived_intermediates(spark):
        texts, sets = _build_distinct_sets(docs, settings)
        members = store(
            _assign_cells(sets, settings).join(texts.select("node", "copies"), "node")
        )
        partial_counts = _join_cells(
            members, settings, _tally, within_linked=True, carried=["copies"]
        )
        neighbor_counts = partial_counts.groupBy(col("a").alias("node")).agg(
            F.sum("b").alias("others")
        )
        counts = (
            texts.join(sets, "node")
            .join(neighbor_counts, "node", "left")
            .selectExpr(
                "digest", "IF(size > 0, copies - 1, 0) + zeroifnull(others) AS n_links"
            )
        )
        counts = store(counts, counts_path)
    return join_lookups(doc_digests, ["digest"], counts).select(
        "doc_id", "digest", "n_links"
    )


def _build_distinct_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    texts = store(
        docs.groupBy(text_digest().alias("digest"))
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("text").alias("text"),
        )
        .withColumns(
            {"node": monotonically_increasing_id(), "bytes": octet_length("text")}
        )
    )
    return texts, store(
        build_ordered_sets(texts, settings.shingle_words, settings.shard_bytes)
    )


def _prefix() -> Column:
    return F.slice("shared", 1, col("prefix_length"))


def _tile_count(settings: JoinSettings) -> Column:
    by_rows = count("*") / settings.tile_rows
    by_shingles = F.sum("size") / settings.tile_shingles
    return least(ceil(greatest(by_rows, by_shingles)), count("*")).alias("tiles")


def _assign_cells(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the sets with a shared shingle in their prefix, each with its group, cell and family.

    A ``family`` is either a leader and the sets linked to it, or a single unlinked set.
    """
    min_overlap = expr(f"greatest((size * {settings.percent} + 99) div 100, 1)")
    members = sets.withColumn(
        "prefix_length", (size("shared") - min_overlap + 1).cast("int")
    )
    members = members.filter("prefix_length > 0").withColumn(
        "group", xxhash64("size", _prefix())
    )

    assignments = [_assign_leaders(members, settings, 1 - size("shared") / col("size"))]
    for election_round in range(1, LEADER_ELECTION_ROUNDS):
        # An oversized unlinked cell means its leader is outside the cluster. Re-elect by hash.
        cells = (
            assignments[-1]
            .filter("NOT linked")
            .groupBy(*CELL_KEYS)
            .agg(_tile_count(settings))
        )
        oversized_cells = cells.filter(col("tiles") > TILES_WORTH_AN_ELECTION)
        if oversized_cells.isEmpty():
            break
        oversized_cells = store(oversized_cells)
        previous = assignments.pop()
        to_reassign = keep_matching(previous, CELL_KEYS, oversized_cells).drop(
            *CELL_KEYS
        )
        priority = xxhash64("node", lit(election_round))
        assignments += [
            drop_matching(previous, CELL_KEYS, oversized_cells),
            _assign_leaders(to_reassign, settings, priority),
        ]
    return reduce(DataFrame.unionByName, assignments).withColumn(
        "family", when(col("linked"), col("leader")).otherwise(col("node"))
    )


def _assign_leaders(
    members: DataFrame, settings: JoinSettings, priority: Column
) -> DataFrame:
    best_candidate = F.min(
        struct(priority.alias("standing"), (-col("size")).alias("length"), "node")
    )
    prefix = F.min(_prefix()).alias("prefix")
    groups = store(members.groupBy("group").agg(best_candidate.alias("claim"), prefix))
    postings = groups.select("group", "claim", explode("prefix").alias("shingle"))
    best_by_shingle = store(
        postings.groupBy("shingle").agg(F.min("claim").alias("claim"))
    )
    leaders = store(
        join_lookups(postings.drop("claim"), ["shingle"], best_by_shingle)
        .groupBy("group")
        .agg(F.min("claim")["node"].alias("leader"))
    )
    followers = store(join_lookups(members, ["group"], leaders))
    leader_sets = members.selectExpr(
        "node AS leader", "size AS leader_size", "shared AS leader_shared"
    )
    overlap = size(array_intersect("shared", "leader_shared")).cast("long")
    is_similar = 100 * overlap >= settings.percent * (
        col("size") + col("leader_size") - overlap
    )
    # A whole cluster shares one leader, so salt the join to spread the skewed key across tasks.
    return store(
        join_salted(followers, ["leader"], leader_sets)
        .withColumn("linked", (col("node") == col("leader")) | is_similar)
        .drop("leader_size", "leader_shared")
    )


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Apply length and positional filters to two bounds, assuming no earlier shingle is shared."""
    smaller_size = least(a["most"], b["most"])
    larger_size = greatest(a["least"], b["least"])
    max_overlap = least(a["rest"], b["rest"])
    union_size = max_overlap + a["passed"] + b["passed"]
    return (100 * smaller_size >= percent * larger_size) & (
        100 * max_overlap >= percent * union_size
    )


def _tile_pairs(
    tiled: DataFrame, settings: JoinSettings, within_linked: bool
) -> DataFrame:
    """Return candidate tile pairs ``a`` and ``b``, with the prefix ``shingles`` they may match on.

    Tiles are filtered against whole cells first, to avoid generating tile pairs within a large
    cluster only to discard them.
    """
    bounds = [
        aggregate(name).alias(name) for name, aggregate in BOUND_AGGREGATES.items()
    ]
    unique_count = (col("size") - size("shared")).alias("own")
    postings = store(
        tiled.select(*TILE_KEYS, "size", unique_count, "prefix")
        .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        .selectExpr("*", "size AS least", "size AS most", "own + place AS passed")
        .withColumn("rest", col("size") - col("passed"))
        .groupBy("shingle", *TILE_KEYS)
        .agg(*bounds, count("*").alias("sets"))
    )
    cell_bounds = store(
        postings.groupBy("shingle", *CELL_KEYS).agg(struct(*bounds).alias("whole"))
    )
    a = postings.select("shingle", struct("*").alias("a"))
    b = postings.select("shingle", *CELL_KEYS, struct("*").alias("b"))

    def build_key(side: str, columns: list[str]) -> Column:
        return struct(*(f"{side}.{name}" for name in columns))

    cell_a = build_key("a", CELL_KEYS)
    cell_b = struct(*CELL_KEYS)
    needs_self_join = ~col("linked") | lit(within_linked)
    tile_a = build_key("a", TILE_KEYS)
    tile_b = build_key("b", TILE_KEYS)
    return (
        a.join(cell_bounds, "shingle")
        .filter((cell_a < cell_b) | ((cell_a == cell_b) & needs_self_join))
        .filter(_may_link(col("a"), col("whole"), settings.percent))
        .join(b, ["shingle", *CELL_KEYS])
        .filter((tile_a < tile_b) | ((tile_a == tile_b) & (col("a.sets") > 1)))
        .filter(_may_link(col("a"), col("b"), settings.percent))
        .groupBy(tile_a.alias("a"), tile_b.alias("b"))
        .agg(collect_list("shingle").alias("shingles"))
    )


def _join_cells(
    members: DataFrame,
    settings: JoinSettings,
    emit: Callable,
    within_linked: bool,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply ``emit`` to the links in each tile pair, returning its output as ``a`` and ``b``.

    Only members containing one of a pair's shingles are shuffled to it, with ``carried`` columns.
    """
    cells = store(members.groupBy(*CELL_KEYS).agg(_tile_count(settings)))
    tile = pmod(xxhash64("node"), "tiles")
    tiled = join_lookups(members, CELL_KEYS, cells).withColumns(
        {"tile": tile, "prefix": _prefix()}
    )
    pairs = _tile_pairs(tiled, settings, within_linked)
    pairs_by_tile = store(pairs.select("*", inline(array_distinct(array("a", "b")))))
    side_flags = (
        (struct(*TILE_KEYS) == col(side)).alias(f"in_{side}") for side in "ab"
    )
    percent = settings.percent

    def join_tile_pair(rows: pa.Table) -> pa.Table:
        left = rows.filter(rows["in_a"])
        right = rows.filter(rows["in_b"])
        links = emit(left, right, *find_similar_members(left, right, percent))
        return pa.table(list(links), ["a", "b"])

    return (
        tiled.join(pairs_by_tile.hint("merge"), TILE_KEYS)
        .filter(arrays_overlap("prefix", "shingles"))
        .select(
            "a",
            "b",
            *side_flags,
            "node",
            "family",
            "group",
            "size",
            "shared",
            "prefix",
            *carried,
        )
        .groupBy("a", "b")
        .applyInArrow(join_tile_pair, "a long, b long")
    )


def _emit_spanning_links(left: pa.Table, right: pa.Table, rows, columns):
    return spanning_links(
        left["family"].to_numpy()[rows], right["family"].to_numpy()[columns]
    )


def _emit_unique_links(left: pa.Table, right: pa.Table, rows, columns):
    """Deduplicate the symmetric links produced by a tile self-join."""
    is_ascending = left["node"].to_numpy()[rows] < right["node"].to_numpy()[columns]
    keep_mask = is_ascending | ~left["in_b"].to_numpy()[rows]
    return rows[keep_mask], columns[keep_mask]


def _emit_all_links(left: pa.Table, right: pa.Table, rows, columns):
    rows, columns = _emit_unique_links(left, right, rows, columns)
    return left["node"].to_numpy()[rows], right["node"].to_numpy()[columns]


def _tally(left: pa.Table, right: pa.Table, rows, columns):
    rows, columns = _emit_unique_links(left, right, rows, columns)
    left_counts = np.bincount(rows, right["copies"].to_numpy()[columns], len(left))
    right_counts = np.bincount(columns, left["copies"].to_numpy()[rows], len(right))
    nodes = np.append(left["node"], right["node"])
    link_counts = np.append(left_counts, right_counts)
    return nodes[link_counts > 0], link_counts[link_counts > 0].astype(np.int64)
