"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from riskloom.llm.execution import store
from riskloom.operators.lookups import join_lookups


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the lowest node in its component.

    Self-loops are ignored. The iteration count grows with the logarithm of the component size.
    Each iteration is materialized to shared storage, and high-degree nodes are aggregated and
    salted like any other hot key.
    """
    for is_large_star in cycle((True, False)):
        non_loop_edges = edges.toDF("a", "b").filter("a != b")
        edges = store(
            non_loop_edges.selectExpr(
                "least(a, b) AS node", "greatest(a, b) AS other"
            ).distinct()
        )
        reversed_edges = edges.selectExpr("other AS node", "node AS other")
        node_stats = store(
            edges.unionByName(reversed_edges)
            .groupBy("node")
            .agg(
                least(F.min("other"), "node").alias("root"), count("*").alias("degree")
            )
        )
        roots = node_stats.select("node", "root")
        if node_stats.filter("root < node AND degree > 1").isEmpty():
            return roots
        rewired_edges = join_lookups(
            edges if is_large_star else reversed_edges, ["node"], roots
        )
        rewired_edges = rewired_edges.select("other", "root")
        edges = rewired_edges if is_large_star else rewired_edges.union(roots)
