"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from panelcast.llm.joins import with_group_aggregates
from panelcast.sources.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges as two id columns, return each `node` and its `component`, the smallest reachable id.

    The smallest node of each component is omitted. Every iteration is checkpointed, and even a path of n nodes
    converges in about log n iterations.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")))
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct())
    return edges.toDF("node", "component")


def map_ids_to_components(
    df: DataFrame, components: DataFrame, id_col: str
) -> DataFrame:
    """Replace the ids in `id_col` with their component ids, leaving unmatched ids unchanged."""
    mapping = components.toDF(id_col, "_component")
    return (
        df.join(mapping, id_col, "left")
        .withColumn(id_col, coalesce("_component", id_col))
        .drop("_component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges = with_group_aggregates(edges, "high", "low", {"least": F.min("low")})
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges.select(new_high.alias("high"), col("least").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbour", {"least": F.min("neighbour")}
    )
    larger_neighbours = adjacency.filter(col("neighbour") > col("node"))
    return larger_neighbours.select(
        col("neighbour").alias("high"), least("least", "node").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
