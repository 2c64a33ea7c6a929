"""Hosts of one operator, linked by the certificates that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.hosts import ct_names, is_valid_hostname
from ctiflow.session import checkpoint_root


def _hung(links: DataFrame) -> DataFrame:
    """Links in which all that a node was linked to hangs on the smallest of it."""
    least = links.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return links.join(least, "node")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with, as ``(node, root)``.

    ``links`` has ``node`` and ``other``.  Two steps alternate: greater neighbours of a
    node move to its smallest one, then smaller ones do.  Every step at least halves
    long chains, and a node with very many neighbours sends one row for each.  Steps are
    checkpointed, so lost executors cost one step.
    """
    checkpoint_root(links.sparkSession)

    def oriented(pairs: DataFrame) -> DataFrame:
        greater, smaller = F.greatest("node", "other"), F.least("node", "other")
        return pairs.where("node != other").select(greater.alias("node"), smaller.alias("other")).distinct()

    known = oriented(links).checkpoint()
    while True:
        both = known.union(known.select("other", "node"))
        large = _hung(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        down = oriented(large)
        small = _hung(down).select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        after = oriented(small).checkpoint()
        if after.count() == known.count() and after.exceptAll(known).isEmpty():
            return after.withColumnRenamed("other", "root")
        known = after


def certificate_clusters(certificates: DataFrame) -> DataFrame:
    """Every valid host of the certificates with its cluster: the smallest host that
    shared certificates connect it with, and how many hosts that are.

    Hosts that share no certificate are clusters of their own.
    """
    hosts = F.array_distinct(F.filter(ct_names(F.array("name_value")), is_valid_hostname))
    # Each host of a certificate is linked to the smallest, itself included.
    named = certificates.select(hosts.alias("hosts")).select(
        F.explode("hosts").alias("node"), F.array_min("hosts").alias("other")
    )
    checkpoint_root(certificates.sparkSession)
    links = named.distinct().checkpoint()
    placed = links.select("node").distinct().join(connected(links), "node", "left").select(
        F.col("node").alias("hostname"), F.coalesce("root", "node").alias("cluster")
    )
    sizes = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_hosts"))
    return placed.join(sizes, "cluster").select("hostname", "cluster", "cluster_hosts")
