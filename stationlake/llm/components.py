"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import materialize


def _towards_least(edges: DataFrame) -> DataFrame:
    """For every node ``u``: link its neighbours ``v`` and itself to the smallest of them all."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node linked to another; a component is named by its smallest node.

    A round links the neighbours of every node to the smallest of them, first
    over all neighbours and then over smaller ones only, until each component
    is a star around its smallest node. Links never multiply, and only a
    count and a checksum reach the driver. Rounds are separated by written
    tables, so a lost executor repeats at most one. Links of a node to itself
    are ignored; without links the result is empty.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges, before = materialize(pairs.where("u > v").distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges, before = materialize(_towards_least(_towards_least(both)), "links"), state
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
