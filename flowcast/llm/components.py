"""Connected components of a link table, computed by Spark in rounds over the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.session import staged


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Assigns every linked node to the smallest node that can be reached from it.

    ``links`` has two columns of one orderable type, each row an undirected link.
    Returns ``node, root`` for every node that has a link to another node, roots
    included; an empty link table gives an empty result.  Links with a null end
    and links of a node to itself are ignored.

    Each round moves links towards the smallest neighbour of their ends (first
    for larger neighbours, then for smaller ones) until every component is a
    star around its smallest node.  The number of rounds grows with the logarithm
    of the component size, and a round never holds the links of a node in one
    place: minima are aggregated, and skewed joins are split by Spark.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = staged(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        larger = (
            both.join(_lowest_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        low = _lowest_neighbour(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = staged(smaller.union(low).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(nodes.select("root", "root").distinct())
