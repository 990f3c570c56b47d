"""Connected components by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailgauge.operators.lineage import materialize


def label_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Replace each edge's two bigint endpoints with a ``component`` ID shared by connected edges.

    Each iteration assigns new pseudo-random IDs to the nodes, then relabels each node with the
    minimum ID among itself and its neighbours. This contracts a constant fraction of the nodes, so
    even a long chain converges in O(log n) iterations. The hash is one-to-one on bigints, so
    disconnected nodes never share an ID.
    """
    for iteration in count():
        edges = materialize(edges)
        if edges.filter(F.col(src_col) != F.col(dst_col)).isEmpty():
            break
        min_hash = F.least(
            F.xxhash64(F.lit(iteration), src_col), F.xxhash64(F.lit(iteration), dst_col)
        )
        representatives = (
            edges.select(
                F.explode(F.array(src_col, dst_col)).alias("_node"),
                min_hash.alias("_leader"),
            )
            .groupBy("_node")
            .agg(F.min("_leader").alias("_leader"))
        )
        for node_col in (src_col, dst_col):
            edges = (
                edges.join(
                    representatives.withColumnRenamed("_node", node_col), node_col
                )
                .drop(node_col)
                .withColumnRenamed("_leader", node_col)
            )
    return edges.withColumnRenamed(src_col, "component").drop(dst_col)
