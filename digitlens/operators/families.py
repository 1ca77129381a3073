"""Connected components of a graph of successor links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, lit

from digitlens.operators.joins import Lookup, fits_broadcast
from digitlens.sources.folders import materialize


def resolve_chain_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of the successor chain for each ``node`` in ``edges``.

    ``edges`` maps each ``node`` to a single ``successor``. The root is the chain's terminal node
    or, if the chain enters a cycle, the smallest node in that cycle. Two nodes are connected if
    and only if they have the same root.

    Uses pointer jumping: each iteration doubles the distance to ``ahead`` and tracks the smallest
    node on the path in ``least``, so a chain of length L takes about log2(L) iterations. A cycle is
    detected when two consecutive path segments have the same smallest node.
    """
    null_root = lit(None).cast(edges.schema["node"].dataType)
    initial_paths = edges.selectExpr("node", "successor AS ahead", "node AS least")
    paths = materialize(initial_paths.withColumn("root", null_root))
    can_broadcast = fits_broadcast(paths)
    while not paths.filter("root IS NULL").isEmpty():
        next_segments = paths.selectExpr(
            "node AS ahead", "struct(ahead, least, root) AS onward"
        )
        joined_df = Lookup(next_segments, ["ahead"], can_broadcast).join(paths, "left")
        root_sql = """coalesce(root, onward.root,
            CASE WHEN onward IS NULL THEN ahead WHEN onward.least = least THEN least END)"""
        paths = materialize(
            joined_df.select(
                "node",
                col("onward.ahead").alias("ahead"),
                least("least", "onward.least").alias("least"),
                expr(root_sql).alias("root"),
            )
        )
    return paths.select("node", "root")
