"""A manifest of a dataset as a tree of digests, with proofs for every row.

Rows are leaves, ordered by id inside the tree of their group. Every FAN_OUT nodes that
follow each other become one, until a group has a single root; the groups' roots are put
together in the same way. The manifest stores the tree as records from a digest to the
digests of its children, so equal parts are stored once, wherever they stand.

To prove rows, requests descend from the root by the digits of their rank, look up a record
at each digit and collect the children that they do not take. Rows whose ranks begin with the
same digits travel together, so a level moves one row per node, not one per leaf. Reversed,
the collected children are the proof, from the leaf to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.common import stored

FAN_OUT = 8


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a row: each value as `-` if null, else its length in bytes, a colon and itself."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]))


@dataclass
class Manifest:
    """`runs`: neighbouring leaves with the payload of each, by group and run number. `records`:
    digest and children of every node above them. `root`: one row with the dataset's digest."""

    runs: DataFrame
    records: DataFrame
    root: DataFrame
    group_levels: int
    top_levels: int


def _levels(nodes: int) -> int:
    """How often nodes are put together until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def _joined(children: Column, size: Column) -> Column:
    """Digest of a node; the only node of a level is the root and stays as it is."""
    return F.when(size > 1, digest(F.array_join(children, ""))).otherwise(F.get(children, 0))


def _grow(nodes: DataFrame, levels: int) -> tuple[DataFrame, list[DataFrame]]:
    """Root of each tree and the records of all levels, from nodes (tree, place, digest, size)."""
    records = []
    for _ in range(levels):
        up = (nodes.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place"))
              .agg(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "digest"))).alias("children"),
                   F.max("size").alias("size"))
              .withColumn("children", F.col("children.digest")))
        up = stored(up.select("tree", "place", _joined(F.col("children"), F.col("size")).alias("digest"), "children", "size"))
        records.append(up.where("size > 1").select("digest", "children"))
        nodes = up.select("tree", "place", "digest", F.ceil(F.col("size") / FAN_OUT).alias("size"))
    return nodes, records


def _ranked(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with the number of their group and their place in it, and the groups' sizes.

    Leaves are dealt to slices of the whole order first and numbered inside them, so that
    a group with most of the rows is spread over many tasks."""
    order = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf")]
    sliced = stored(leaves.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()))
    counts = sliced.groupBy("group", "slice").agg(F.count(F.lit(1)).alias("n"))
    sizes = (counts.groupBy("group").agg(F.sum("n").alias("size"))
             .withColumn("tree", F.row_number().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1))
    before = F.sum("n").over(Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = (counts.withColumn("start", F.coalesce(before, F.lit(0))).alias("c")
              .join(sizes.alias("s"), F.expr("c.group <=> s.group")).select("c.group", "c.slice", "start", "tree", "size"))
    inside = Window.partitionBy("group", "slice").orderBy(*order[1:])
    ranked = (sliced.withColumn("number", F.row_number().over(inside)).alias("l")
              .join(starts.alias("b"), F.expr("l.group <=> b.group AND l.slice = b.slice"))
              .select("tree", "size", (F.col("number") + F.col("start") - 1).alias("place"), "id", "leaf", "claimed"))
    return ranked, sizes


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of `leaves` (id, group, leaf, claimed).

    `leaf` is the digest of the row, which must cover its id; `claimed` is the digest of a
    copy to be checked against the manifest, or null. Groups are ordered by value, null
    first, and leaves by id, null first; rows with the same id follow by digest.
    """
    ranked, sizes = _ranked(leaves)
    most, groups = sizes.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
    runs = (ranked.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "claimed"))).alias("leaves"), F.max("size").alias("size")))
    runs = stored(runs.withColumn("digest", _joined(F.col("leaves.leaf"), F.col("size"))))
    nodes = runs.select("tree", "place", "digest", F.ceil(F.col("size") / FAN_OUT).alias("size"))
    subroots, records = _grow(nodes, max(0, _levels(most) - 1))
    tops = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "digest", F.lit(groups).alias("size"))
    root, top_records = _grow(tops, _levels(groups))
    # An empty list of records still has its columns.
    all_records = runs.limit(0).select("digest", F.col("leaves.leaf").alias("children"))
    for more in records + top_records:
        all_records = all_records.unionByName(more)
    return Manifest(runs, all_records.dropDuplicates(["digest"]), root.select("digest"), max(0, _levels(most) - 1), _levels(groups))


def _beside(children: Column, at: Column) -> Column:
    """The children before and after the one taken."""
    return F.struct(F.slice(children, 1, at).alias("left"), F.slice(children, at + 2, FAN_OUT).alias("right"))


def _descend(requests: DataFrame, records: DataFrame, levels: int) -> DataFrame:
    """Requests (digest, place, path, ...) moved down by up to `levels` digits. Those that
    have arrived at a node without a record wait there."""
    others = [c for c in requests.columns if c not in ("digest", "place", "path")]
    for _ in range(levels):
        found = requests.join(records, "digest", "left")
        taken = F.posexplode(F.coalesce("children", F.array("digest"))).alias("_digit", "_child")
        requests = found.select("*", taken).select(
            F.col("_child").alias("digest"),
            F.when(F.col("children").isNull(), F.col("place")).otherwise(F.col("place") * FAN_OUT + F.col("_digit")).alias("place"),
            F.when(F.col("children").isNull(), F.col("path"))
            .otherwise(F.concat("path", F.array(_beside(F.col("children"), F.col("_digit"))))).alias("path"), *others)
    return requests


def prove_leaves(manifest: Manifest) -> DataFrame:
    """(id, leaf, claimed, subroot, root, proof) for every leaf of the manifest.

    `proof` lists, from the leaf's level to the root's, the siblings `left` and `right` of
    the node on the way; both are empty where a node has none."""
    start = manifest.root.select("digest", F.lit(0).cast("long").alias("place"),
                                 F.array().cast("array<struct<left: array<string>, right: array<string>>>").alias("path"),
                                 F.col("digest").alias("root"))
    at_groups = _descend(start, manifest.records, manifest.top_levels)
    at_runs = _descend(at_groups.select("digest", F.lit(0).cast("long").alias("place"), "path", "root",
                                        F.col("place").alias("tree"), F.col("digest").alias("subroot")),
                       manifest.records, manifest.group_levels)
    runs = manifest.runs.select("tree", "place", "leaves", "size")
    found = at_runs.join(runs, ["tree", "place"]).select(
        "root", "subroot", F.reverse("path").alias("up"), "leaves", "size", F.posexplode("leaves").alias("_digit", "_leaf"))
    own = F.when(F.col("size") > 1, F.array(_beside(F.col("leaves.leaf"), F.col("_digit"))))
    return found.select("_leaf.id", "_leaf.leaf", "_leaf.claimed", "subroot", "root",
                        F.when(own.isNull(), F.col("up")).otherwise(F.concat(own, "up")).alias("proof"))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, in order."""
    return digest(F.array_join(F.flatten(F.transform(proof, lambda s: F.concat(s["left"], s["right"]))), ""))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, s: digest(F.concat(F.array_join(s["left"], ""), node, F.array_join(s["right"], ""))))


def verify_copies(rows: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                  copies: dict[str, str] | None = None, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Proof of every row against a manifest of all, and whether its copy still has the same content.

    A row is its `columns`, which must include the id. `copies` names the column that holds
    the copy of a column, where there is one. Returns (id_col, leaf, subroot, root, proof_sha256,
    folded_root, verified): `folded_root` follows from the copy and the siblings in the proof.
    """
    copies = copies or {}
    own, copy = [F.col(c) for c in columns], [F.col(copies.get(c, c)) for c in columns]
    same = F.lit(True)
    for column, other in copies.items():
        same = same & F.col(column).eqNullSafe(F.col(other))
    leaves = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), record_digest(*own).alias("leaf"),
                         F.when(~same, record_digest(*copy)).alias("claimed"))
    proved = prove_leaves(build_manifest(leaves)).select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        fold_proof(F.coalesce("claimed", "leaf"), F.col("proof")).alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
