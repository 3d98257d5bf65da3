"""Connected components of a link table, as distributed label contraction.

Each round replaces links by links to smaller neighbours: first every node
ties its larger neighbours to the smallest node it sees, then its smaller
ones. The links end as stars around each component's smallest node, after a
number of rounds that grows with the logarithm of a component's length.
Minima are aggregated before the shuffle, so a node with very many links costs
no task more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.staging import saved


def _tie(links: DataFrame, larger: bool) -> DataFrame:
    """Ties each node's larger (or smaller) neighbours to its least neighbour."""
    if larger:
        around = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))
    tied = around.join(least, "a")
    if larger:
        tied = tied.filter(F.col("b") > F.col("a")).select(F.col("_m").alias("a"), "b")
    else:
        own = least.select("_m", F.col("a").alias("b"))
        tied = tied.select("_m", "b").unionByName(own).select(F.col("_m").alias("a"), "b")
    return tied.filter(F.col("a") != F.col("b")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """`node`, `label` for every node of the links (columns `a`, `b`, both
    bigint): the label is the smallest node that can be reached. Links of a
    node to itself and repeated links change nothing; links with a null end
    are ignored; no links give no rows."""
    links = (
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .filter(F.col("a") < F.col("b"))
        .distinct()
    )
    state = None
    while True:
        links = saved(links, "component-links")
        new = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if new == state or not new[0]:
            break
        state = new
        links = _tie(_tie(links, larger=True), larger=False)
    stars = links.select(F.col("b").alias("node"), F.col("a").alias("label"))
    return stars.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct())
