"""Connected components of an undirected graph, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadscan.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or to the node itself)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return (down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))))


def components(edges: DataFrame) -> DataFrame:
    """(u, v) for every node with a smaller one in its component: ``v`` is the component's smallest node.

    ``edges`` has two columns of one ordered type, in any direction and with repeats. Nodes
    alone or with links to themselves only, and links with a null end, give no row. The number of
    passes grows with the logarithm of the component size; only a count and a checksum of the
    links reach the Spark driver.
    """
    edges = staged(edges.toDF("u", "v").where("u <> v").distinct(), "links")  # each pass reads them several times
    seen = None
    while True:
        edges = staged(_small_star(_large_star(edges)).where("u <> v").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen:
            return edges
        seen = now
