"""Links near-duplicate embedding vectors with a forest of random-projection trees.

Each tree splits the space again and again along random directions. Vectors close
to a split go down both sides, so that neighbours seldom part, and several trees
make up for those that do. A node is not split if half of its pairs are links:
more splits would part them, and comparing them all takes little more work than
there are links to count. Vectors are compared with all others of their leaf; a
pair that shares leaves is counted in one of them only.

The trees' split values come from a bounded sample of the vectors; every vector is
then put into the leaves. Equal vectors are compared as one. A leaf larger than
BLOCK is compared in pairs of blocks, so a task's memory is bounded and no pair is
left out. Each vector is sent once for every block of its leaf, so most leaves should
be a single block.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.shipping import ship_with_tasks
from riffle.llm.common import stored
from riffle.llm.components import connected_components

TREES = 5
LEAF = 250
BLOCK = 2000
ROWS = 250  # of a block that are compared at once
DENSE = 0.5  # share of links among a node's pairs from which it is not split
JUDGED = (20, 200)  # fewest and most sampled vectors that this share is taken from
SPILL = 0.25  # of a node's standard deviation along its direction, to each side


def _dense(vectors: np.ndarray, least: float) -> bool:
    """Whether at least DENSE of the pairs of these vectors, which are in random order, are links."""
    fewest, most = JUDGED
    some = vectors[:most]
    n = len(some)
    return n >= fewest and ((some @ some.T >= least).sum() - n) >= DENSE * n * (n - 1)


def grow_forest(sample: np.ndarray, depth: int, least: float = 0.9, seed: int = 7) -> dict:
    """Directions and split values of TREES binary trees, by node number, and which nodes are leaves early."""
    rng = np.random.default_rng(seed)
    nodes = 2 ** depth
    directions = rng.standard_normal((TREES, nodes, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    splits, spill, whole = np.zeros((TREES, nodes)), np.zeros((TREES, nodes)), np.zeros((TREES, nodes), bool)
    mixed = rng.permutation(len(sample))
    for tree in range(TREES):
        inside = {1: mixed}
        for node in range(1, nodes):
            if node not in inside:
                continue
            rows = inside.pop(node)
            if _dense(sample[rows], least):
                whole[tree, node] = True
                continue
            along = sample[rows] @ directions[tree, node]
            if len(rows):
                splits[tree, node], spill[tree, node] = np.median(along), SPILL * along.std()
            inside[2 * node], inside[2 * node + 1] = rows[along < splits[tree, node]], rows[along >= splits[tree, node]]
    return {"depth": depth, "directions": directions, "splits": splits, "spill": spill, "whole": whole}


def leaves_of(vectors: np.ndarray, forest: dict) -> tuple[np.ndarray, np.ndarray]:
    """Row and leaf number of every leaf that a vector is in, by row and leaf."""
    rows, leaves = [], []
    for tree in range(TREES):
        row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        for _ in range(forest["depth"]):
            ends = forest["whole"][tree][node]
            rows.append(row[ends])
            leaves.append(node[ends] + (tree << (forest["depth"] + 1)))
            row, node = row[~ends], node[~ends]
            along = np.einsum("ij,ij->i", vectors[row], forest["directions"][tree][node]) - forest["splits"][tree][node]
            near = forest["spill"][tree][node]
            left, right = along < near, along >= -near
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        rows.append(row)
        leaves.append(node + (tree << (forest["depth"] + 1)))
    row, leaf = np.concatenate(rows), np.concatenate(leaves)
    order = np.lexsort((leaf, row))
    return row[order], leaf[order]


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """root after joining the groups of each a[i] and b[i]. A group's root is its smallest member."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _share_earlier_leaf(leaves: list[np.ndarray], a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """For each of a by each of b, whether they are together in a leaf of a smaller number than `leaf`."""
    def earlier(rows):
        owner = np.repeat(np.arange(len(rows)), [len(leaves[i]) for i in rows])
        held = np.concatenate([leaves[i] for i in rows])
        return owner[held < leaf], held[held < leaf]
    (owner_a, held_a), (owner_b, held_b) = earlier(a), earlier(b)
    both = np.intersect1d(held_a, held_b)
    marks = []
    for rows, owner, held in ((a, owner_a, held_a), (b, owner_b, held_b)):
        shared = np.isin(held, both)
        mark = np.zeros((len(rows), len(both)), np.float32)
        mark[owner[shared], np.searchsorted(both, held[shared])] = 1
        marks.append(mark)
    return marks[0] @ marks[1].T > 0


def _compare(least: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links found in a block pair: per vector its number, and the smallest vector that they lead to."""
        rows = rows.sort_values("vec")
        leaf, own = rows["leaf"].iloc[0], rows["block"].to_numpy()
        ids, copies = rows["vec"].to_numpy(), rows["copies"].to_numpy()
        vectors, leaves = np.stack(rows["unit"]), rows["leaves"].tolist()
        within = own.min() == own.max()
        first, second = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if within and rows["low"].iloc[0] != rows["high"].iloc[0]:
            first = first[:0]  # one block of the pair is empty
        for begin in range(0, len(first), ROWS):
            a, b = first[begin:begin + ROWS], second[begin:] if within else second
            near = vectors[a] @ vectors[b].T >= least
            if within:
                near &= a[:, None] < b
            linked_a, linked_b = near.any(1), near.any(0)
            if not linked_a.any():
                continue
            a, b, near = a[linked_a], b[linked_b], near[linked_a][:, linked_b]
            near &= ~_share_earlier_leaf(leaves, a, b, leaf)
            links[a] += near @ copies[b]
            links[b] += copies[a] @ near
            i, j = np.nonzero(near)
            root = _joined(root, a[i], b[j])
        found = links > 0
        return pd.DataFrame({"vec": ids[found], "links": links[found], "to": ids[root[found]]})
    return compare


def _units(batches):
    """Vectors scaled to length 1 in double precision; unusable ones become null."""
    for batch in batches:
        out = []
        for values in batch.column(1).to_pylist():
            vector = np.array([np.nan if v is None else v for v in values or []], np.float64)
            length = np.sqrt((vector * vector).sum()) if len(vector) else 0.0
            out.append(vector / length if np.isfinite(length) and length > 0 else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.float64()))], ["vec", "unit"])


def _planted(shared):
    def plant(batches):
        for batch in batches:
            vectors = np.stack(batch.column(2).to_pandas())
            row, leaf = leaves_of(vectors, shared.value)
            begin = np.searchsorted(row, np.arange(len(vectors) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(begin, pa.array(leaf))], ["vec", "copies", "unit", "leaves"])
    return plant


def block_pairs(placed: DataFrame) -> DataFrame:
    """The vectors of each leaf, dealt to blocks: a row for every pair of blocks (low, high) that its vector's is in."""
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (placed.join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("vec", "leaf"), F.col("blocks")))
            .withColumn("other", other)
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def _search(usable: DataFrame, length: int, least: float, sample_rows: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that join the groups, and n_links by vec, of vectors (vec, unit) of one length."""
    one = stored(usable.withColumn("same", F.xxhash64("unit")).groupBy("same", "unit")
                 .agg(F.min("vec").alias("vec"), F.count(F.lit(1)).alias("copies")))
    count = one.count()
    place = F.pmod(F.xxhash64(F.lit(3), "vec"), F.lit(1_000_000))
    sample = one.where(place < int(1_000_000 * min(1.0, sample_rows / count))).select("unit").toPandas()
    depth = int(max(0, np.ceil(np.log2(count / LEAF)))) if len(sample) else 0
    grown = np.stack(sample["unit"]) if len(sample) else np.zeros((0, length))
    forest = usable.sparkSession.sparkContext.broadcast(grow_forest(grown, min(depth, 14), least))
    planted = stored(one.select("vec", "copies", "unit").mapInArrow(
        _planted(forest), "vec long, copies long, unit array<double>, leaves array<long>"))
    pairs = block_pairs(planted.withColumn("leaf", F.explode("leaves")))
    found = stored(pairs.groupBy("leaf", "low", "high").applyInPandas(_compare(least), "vec long, links long, to long"))
    same = usable.withColumn("same", F.xxhash64("unit")).join(
        one.select("same", "unit", F.col("vec").alias("first"), "copies"), ["same", "unit"]).select("vec", "first", "copies")
    links = (found.select(F.col("vec").alias("a"), F.col("to").alias("b"))
             .union(same.select(F.col("vec").alias("a"), F.col("first").alias("b"))))
    counted = found.groupBy(F.col("vec").alias("first")).agg(F.sum("links").alias("links"))
    degree = same.join(counted, "first", "left").groupBy("vec").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return links, degree


def near_vectors(vectors: DataFrame, least: float = 0.9, sample_rows: int = 20_000, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors`.

    Vectors are linked if their cosine is `least` or more. `component_id` is the
    smallest id reachable by links; `kept` marks the vector with that id. Vectors
    that are null, zero or hold null or non-finite parts have no links. Those of
    different lengths are never linked; each length is searched by itself. Ids are
    whole numbers; rows without one have no links.
    """
    plain = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).cast("array<double>").alias("v"))
    units = stored(plain.mapInArrow(_units, "vec long, unit array<double>"))
    usable = units.where("vec IS NOT NULL AND unit IS NOT NULL")
    lengths = sorted(r["n"] for r in usable.select(F.size("unit").alias("n")).distinct().collect())
    if not lengths:
        return units.select(F.col("vec").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                            F.col("vec").alias("component_id"), F.lit(True).alias("kept"))
    found = [_search(usable.where(F.size("unit") == n), n, least, sample_rows) for n in lengths]
    links, degree = (reduce(DataFrame.unionByName, tables) for tables in zip(*found, strict=True))
    components = connected_components(links)
    degree = degree.groupBy("vec").agg(F.max("n_links").alias("n_links"))
    return (units.select("vec").join(degree, "vec", "left")
            .join(components.withColumnRenamed("node", "vec"), "vec", "left")
            .select(F.col("vec").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec").alias("component_id"),
                    (F.coalesce("component", "vec").eqNullSafe(F.col("vec"))).alias("kept")))


ship_with_tasks(sys.modules[__name__])
