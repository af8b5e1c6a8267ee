"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import shared_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest node among them and the node itself.

    ``larger``: the neighbours above the node move, seen from every node. Otherwise the
    node and the neighbours below it move. The smallest neighbour comes from an
    aggregation with partial sums and is joined back, so a node with very many
    neighbours is split like any skewed join key.
    """
    seen = links
    if larger:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = seen.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    both = seen.join(low, "a")
    if larger:
        moved = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = low.select("a", F.col("low").alias("b"))
        moved = both.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has the columns ``a`` and ``b``, two linked long ids; their order, repeats
    and self-links do not matter, and rows with a null are left out. Returns
    ``(node, component)`` for every node that is not the smallest of its component.
    Nodes alternately hang their larger and smaller neighbours on the smallest one
    known, until all links are stars. Each step is cut from its lineage by a checkpoint
    in the shared folder, and only a count and a checksum come to the driver.
    """
    shared_dir(links.sparkSession)
    links = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct().checkpoint()
    )
    mark = None
    while True:
        seen = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        ).first()
        if seen == mark or seen[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = seen
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
