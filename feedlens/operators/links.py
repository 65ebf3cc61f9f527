"""Connected components of a link table, by alternating star contractions.

Each pass hangs the larger neighbours of every node, then the smaller ones,
under the smallest node known nearby, until every component is one star.  The
number of passes grows with the logarithm of the longest chain.  Minima are
aggregated before the shuffle, so a node with millions of links is no burden
for one task, and each pass is checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import checkpoint_root


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first())


def _hang(links: DataFrame) -> DataFrame:
    """(node, root): every neighbour of a node under the node's smallest neighbour."""
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return links.join(smallest, "node")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the smallest of its component, the root.

    Self-links and links with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    apart = links.where("a <> b")
    stars = apart.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = _state(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = (
            _hang(both)
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "smallest").alias("root"))
        )
        smaller = _hang(larger)
        stars = (
            smaller.where("root <> smallest")
            .select(F.col("root").alias("node"), F.col("smallest").alias("root"))
            .unionByName(smaller.select("node", F.col("smallest").alias("root")))
            .distinct()
            .checkpoint()
        )
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars
