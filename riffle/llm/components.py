"""Connected components of a link table, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.common import stored


ROWS_PER_TASK = 500_000


def _toward_smallest(links: DataFrame, larger_only: bool, tasks: int) -> DataFrame:
    """Ties the neighbours of each node to the smallest of them and the node itself:
    the larger neighbours, or the node and its smaller ones."""
    if larger_only:
        near = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        smallest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = near.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        tied = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest).coalesce(tasks)
    return tied.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b) that is not the smallest of
    its component; `component` is that smallest node.

    Each pass hangs nodes on smaller neighbours until every component is a star.
    A component of any size is spread over many tasks. A table so small that one task
    can hold it is not shuffled at all.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        tasks = -(-state[0] // ROWS_PER_TASK)
        links = stored(_toward_smallest(_toward_smallest(links.coalesce(tasks), True, tasks), False, tasks))
