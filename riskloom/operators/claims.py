"""Greedy, all-or-nothing conflict resolution for overlapping claims.

Claimants are processed in ascending order. A claimant is granted all of its items if none was
granted to an earlier claimant; otherwise it is rejected and holds no items. This models files with
conflicting primary keys: a rejected file does not block its corrected copy.
"""

import itertools
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskloom.operators.lookups import drop_matching, keep_matching
from riskloom.scratch import materialise
from riskloom.session import create_small_dataframe

CLAIMS_PER_BLOCK = 200_000


def find_rejected_claimants(
    claims_df: DataFrame, block_claims: int = CLAIMS_PER_BLOCK
) -> DataFrame:
    """Return the rejected ``claimant`` values, given distinct (``claimant``, ``item``) rows.

    Each pass resolves the earliest pending claimants, up to ``block_claims`` claims, and then
    rejects all later claimants of the items just granted. The number of passes therefore scales
    with the number of blocks, regardless of the length of conflict chains.
    """
    pending_df = materialise(_deduplicate_claimant_sets(claims_df))
    schema = pending_df.select("claimant", lit(True).alias("granted")).schema
    rejected_dfs = []
    while True:
        block = pending_df.orderBy("claimant").limit(block_claims + 1).toArrow()
        is_last = block.num_rows <= block_claims
        resolved_df = create_small_dataframe(
            claims_df.sparkSession, _serve(block, is_last), schema
        )
        if is_last:
            rejected_dfs.append(resolved_df.filter("NOT granted").select("claimant"))
            return reduce(DataFrame.unionByName, rejected_dfs)

        granted_df = resolved_df.filter("granted").select("claimant")
        allocated_df = materialise(
            keep_matching(pending_df, ["claimant"], granted_df).select("item")
        )
        remaining_df = drop_matching(pending_df, ["claimant"], granted_df)
        rejected_df = materialise(
            keep_matching(remaining_df, ["item"], allocated_df)
            .select("claimant")
            .distinct()
        )
        pending_df = materialise(drop_matching(remaining_df, ["claimant"], rejected_df))
        rejected_dfs.append(rejected_df)


def _deduplicate_claimant_sets(claims_df: DataFrame) -> DataFrame:
    """Keep one item per set of conflicting claimants, since more do not change the result.

    Each set is identified by its size, min, max and a 64-bit hash, which avoids collecting it.
    """
    signature_exprs = {
        "rivals": "count(*)",
        "earliest": "min(claimant)",
        "latest": "max(claimant)",
        "fingerprint": "bit_xor(xxhash64(claimant))",
    }
    conflicts_df = (
        claims_df.groupBy("item")
        .agg(*(F.expr(expr).alias(name) for name, expr in signature_exprs.items()))
        .filter("rivals > 1")
        .groupBy(*signature_exprs)
        .agg(F.min("item").alias("item"))
    )
    return claims_df.join(conflicts_df.select("item"), "item", "left_semi")


def _serve(block: pa.Table, is_last: bool) -> list[tuple]:
    """Resolve a sorted block of claims into ``(claimant, granted)`` tuples.

    A non-final block may truncate its last claimant's items, so that claimant is deferred unless
    it is the only one in the block.
    """
    allocated_items, decisions = set(), []
    rows = zip(block["claimant"].to_pylist(), block["item"].to_pylist())
    for claimant, claimant_rows in itertools.groupby(rows, key=lambda row: row[0]):
        items = {item for _, item in claimant_rows}
        decisions.append((claimant, granted := allocated_items.isdisjoint(items)))
        if granted:
            allocated_items |= items
    return decisions if is_last or len(decisions) == 1 else decisions[:-1]
