"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex of the component of each vertex: (vertex, root).

    ``edges`` has two long columns, a and b, and no nulls.  Edges are turned
    to point at ever smaller neighbours (large-star, then small-star steps) until
    each component is one star.  Every step is a join on vertices, which Spark
    splits where one vertex has very many edges; the number of steps grows with
    the logarithm of the number of vertices.  Vertices without an edge to
    another vertex are not returned.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        reached = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if reached == state or not reached[0]:
            return (edges.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
                    .union(edges.select("v", "v").distinct()))
        state = reached
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select("v", "m")
        edges = small.union(least).toDF("u", "v").distinct().checkpoint()
