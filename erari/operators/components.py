"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count
never grows, and the number of iterations is logarithmic in the chain length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.operators.reshape import prepare_for_skew_join
from erari.workspace import materialize, materialize_with_metrics


def find_connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return ``(member, smallest)`` for every linked node except the smallest in each component."""
    edges = materialize(
        links.filter(F.col(src_column) != F.col(dst_column))
        .select(
            F.greatest(src_column, dst_column).alias("high"),
            F.least(src_column, dst_column).alias("low"),
        )
        .distinct()
    )
    while True:
        edges, metrics = materialize_with_metrics(
            _small_star(_large_star(edges)), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return edges.select(
                F.col("high").alias("member"), F.col("low").alias("smallest")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return edges.join(prepare_for_skew_join(min_neighbours), "low", "left").select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    is_min_edge = F.col("low") == F.col("smallest")
    return (
        edges.join(prepare_for_skew_join(min_neighbours), "high")
        .select(
            F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("smallest").alias("low"),
            (F.col("moved") | ~is_min_edge).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
