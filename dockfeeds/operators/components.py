"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``v`` and ``component``, the smallest vertex it is linked with, for every vertex in ``links``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction and repeats don't matter, and
    a vertex linked with itself alone is a component.

    Each round every vertex moves onto the neighbour that comes first in a fixed random order, unless
    it comes first itself, and the links are redrawn between the places moved to. That shrinks any
    graph by a constant share per round, chains and stars included, and ends when no link is left.
    A vertex with very many links is one row per map task in the choice and a splittable join key.
    """
    order = lambda v: F.struct(F.xxhash64(v).alias("h"), F.col(v).alias("v"))
    left = links.select("a", "b").where("a != b")
    moves: list[DataFrame] = []
    while True:
        left = checkpointed(left.distinct())
        if left.isEmpty():
            break
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order("b")).alias("first"))
        move = checkpointed(first.select(F.col("a").alias("v"), F.least("first", order("a"))["v"].alias("to")))
        moves.append(move)
        left = (
            left.join(move.toDF("a", "to_a"), "a")
            .join(move.toDF("b", "to_b"), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        )
    vertices = links.select(F.col("a").alias("v")).unionByName(links.select(F.col("b").alias("v")))
    vertices = vertices.where("v is not null").distinct()
    if not moves:
        return vertices.withColumn("component", F.col("v"))
    follow = lambda placed, move: placed.join(move.toDF("to", "next"), "to", "left").select(
        "v", F.coalesce("next", "to").alias("to")
    )
    placed = checkpointed(reduce(follow, moves[1:], moves[0]))
    smallest = placed.groupBy("to").agg(F.min("v").alias("component"))
    found = placed.join(smallest, "to").select("v", "component")
    return vertices.join(found, "v", "left").select("v", F.coalesce("component", "v").alias("component"))
