"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.session import run_folder


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read again.

    A checkpoint would hand what Spark has inferred about its rows on to the next plan, and that grows
    with every turn of a loop.
    """
    path = run_folder(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as rows (node, root).

    `links` has two long columns. Every round hangs the neighbours of a node under the smallest of
    them, first the larger ones, then the smaller ones; the number of rounds grows with the
    logarithm of the graph. No step gathers the links of a node in one place.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct())
    before = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        turned = small.select(F.col("root").alias("node"), F.col("least").alias("root")).union(least.select("node", "least"))
        edges = stored(turned.where("node != root").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
