"""Connected components of large graphs, and groups of homes tied together by shared equipment ids.

Components come from alternating star contractions: every vertex sends its
larger neighbours to the least vertex it knows, then its smaller ones.  Paths
shorten with each round, so the rounds grow with the logarithm of the longest
chain.  A step is a grouped minimum (combined before the shuffle) and an
equi-join, so a vertex with very many links needs no list of them, and each
round's edges are written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.session import staged


def _toward_least(edges: DataFrame) -> DataFrame:
    """(u, v, least): each edge with the least of u and all of its neighbours in ``edges``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("least"))
    return edges.join(least, "u")


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every vertex of ``links(a, b)``; component is the least vertex reachable.

    Links have no direction.  Rows with a null end are ignored; a link of a
    vertex with itself only makes the vertex known.
    """
    known = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    known = staged(known.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    edges, before = known.where("u <> v"), None
    while (now := _checksum(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _toward_least(large)
        small = (small.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(small.select("u", F.col("least").alias("v"))).where("u <> v").distinct())
        edges = staged(small, "stars")
    alone = known.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    return (alone.join(edges.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("v", "id").alias("component")))


def connected_homes(claims: DataFrame) -> DataFrame:
    """(home_id, group_id) for every home in ``claims(home_id, id)``; group_id is the least home."""
    spokes = claims.where(F.col("home_id").isNotNull() & F.col("id").isNotNull())
    hubs = spokes.groupBy("id").agg(F.min("home_id").alias("hub"))
    links = spokes.join(hubs, "id").select(F.col("home_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(links).select(F.col("id").alias("home_id"), F.col("component").alias("group_id"))


def shared_id_groups(claims: DataFrame) -> DataFrame:
    """Homes in components of two or more homes, with the component's size and shared ids."""
    groups = connected_homes(claims)
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    shared = (claims.where(F.col("home_id").isNotNull() & F.col("id").isNotNull()).distinct()
              .groupBy("id").agg(F.min("home_id").alias("home_id"), F.count("*").alias("n_homes"))
              .where("n_homes >= 2")
              .join(groups, "home_id")
              .groupBy("group_id").agg(F.count("*").alias("shared_ids")))
    return (groups.join(sizes, "group_id").where("group_size >= 2")
            .join(shared, "group_id", "left")
            .select("home_id", "group_id", "group_size",
                    F.coalesce(F.col("shared_ids"), F.lit(0)).cast("bigint").alias("shared_ids")))
