"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import ScratchTables


def connected_components(edges: DataFrame, tables: ScratchTables, name: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``), the
    component being its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Distances shrink geometrically, and a node's smallest neighbour is an
    aggregate, so a node with very many neighbours needs no large task."""
    def stars(links: DataFrame) -> DataFrame:
        least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return links.join(least, "a")

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before, step = tables.write(f"{name}-0", links), None, 0
    while True:
        step += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stars(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = stars(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b").unionByName(
            small.select("a", F.col("least").alias("b"))).distinct()
        links = tables.write(f"{name}-{step}", small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
