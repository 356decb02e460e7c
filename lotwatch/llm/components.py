"""Connected components of a graph, and tiling to limit the pairwise work per task in large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.sources.workspace import checkpointed


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. In each iteration, every node takes its smallest neighbour as its parent and
    shortcuts to its grandparent, and its other edges move to the parents (based on Liu and Tarjan, 2019). The edge
    count never grows and path lengths halve. High-degree nodes only go through a partial aggregation and joins whose
    skewed partitions Spark can split.
    """
    edges_df = checkpointed(
        _orient_edges(df, *map(F.col, df.columns), moved=F.lit(True))
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = checkpointed(
            edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "above_low"), "low", "left"
        )
        is_parent = F.col("low") == F.col("parent")
        src = F.when(is_parent, F.col("high")).otherwise(F.col("parent"))
        moved = ~is_parent | F.col("above_low").isNotNull()
        edges_df = checkpointed(
            _orient_edges(joined_df, src, F.coalesce("above_low", "low"), moved)
        )
    return edges_df.selectExpr("high AS node", "low AS root")


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    edges_df = df.select(
        F.greatest(src, dst).alias("high"),
        F.least(src, dst).alias("low"),
        moved.alias("moved"),
    )
    return (
        edges_df.filter("high != low")
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def explode_tiles(chunk: Column, n_chunks: Column) -> Column:
    """Explode a row into one (low, high) tile key per pairing of its ``chunk`` with a chunk index below ``n_chunks``.

    A task processing one tile holds at most two chunks, regardless of the group size.
    """

    def make_tile_key(other_chunk: Column) -> Column:
        return F.struct(
            F.least(chunk, other_chunk).alias("low"),
            F.greatest(chunk, other_chunk).alias("high"),
        )

    return F.explode(F.transform(F.sequence(F.lit(0), n_chunks - 1), make_tile_key))
