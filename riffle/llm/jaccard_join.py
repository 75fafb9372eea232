"""Groups near-duplicate texts by the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one set from the start. Sets that agree on some
band of minimum hashes meet in a bucket. There a search by T-occurrence finds those
that reach the needed overlap: each set asks the inverted lists of its shingles,
merging the short ones and probing the long ones (DivideSkip), and every link is
decided on the whole sets. Shingles that the same sets hold share one list with
their number as its weight, so near copies have few lists. Sets that hold too few
shingles in common with other groups of their block are left out before.

Sets of similarity 0.8 share a band with a probability above 1 - 1e-8.

Only links between sets that are not connected yet matter for the groups. Early
rounds search the buckets of a few bands in blocks of bounded size, which joins
almost every group. The last takes all bands: where a bucket still holds several
groups, the members outside its largest one ask all members, block by block. So
neither memory nor work grows with the square of a group of copies.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.shipping import ship_with_tasks
from riffle.llm.common import stored
from riffle.llm.components import connected_components
from riffle.llm.word_arrays import LOWER_CODES, WHITE, Words, find_words, mixed, runs, slices

BANDS, ROWS = 36, 4
EARLY_BANDS = ((0, 2), (2, 10))
BLOCK = 100
# The complete round copies members once per block, so fewer and larger ones cost less.
COMPLETE_BLOCK = 400
HASH_FACTORS = np.random.default_rng(11).integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
# Blocks are searched together up to so many shingles.
TOGETHER = 500_000


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each text's distinct shingles, in order. A text with fewer
    words than `length` has its whole sequence as one shingle."""
    at, hashes = runs(words, length)
    text = words.text[at]
    bounds = words.bounds()
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < length))
    whole = []
    for t in short:
        total = np.uint64(np.diff(bounds)[t])
        for h in words.hash[bounds[t]:bounds[t + 1]]:
            total = mixed(np.array([total ^ h], np.uint64))[0]
        whole.append(total)
    places = np.searchsorted(text, short)
    text, hashes = np.insert(text, places, short), np.insert(hashes, places, np.array(whole, np.uint64))
    for begin, end in pairwise(np.searchsorted(text, np.arange(words.texts + 1)).tolist()):
        hashes[begin:end].sort()
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _signatures(length: int):
    def sign(batches):
        for part, data, offsets in slices(batches, "text"):
            text, hashes = shingle_sets(find_words(data, offsets, WHITE, LOWER_CODES), length)
            texts = len(offsets) - 1
            size = np.bincount(text, minlength=texts)
            filled = np.flatnonzero(size)
            begin = np.searchsorted(text, filled)
            bands = np.zeros((texts, BANDS), np.uint64)
            sums = np.zeros((texts, 2), np.uint64)
            if len(filled):
                sums[filled, 0] = np.add.reduceat(mixed(hashes), begin)
                sums[filled, 1] = np.bitwise_xor.reduceat(mixed(hashes + np.uint64(1)), begin)
                codes = (hashes >> np.uint64(32)).astype(np.uint32)
                hashed = np.empty_like(codes)
                for k, factor in enumerate(HASH_FACTORS):
                    lowest = np.minimum.reduceat(np.multiply(codes, factor, out=hashed), begin).astype(np.uint64)
                    bands[filled, k // ROWS] = mixed(bands[filled, k // ROWS] ^ lowest) + np.uint64(k)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(size, pa.int64()), pa.array(sums[:, 0].view(np.int64)),
                 pa.array(sums[:, 1].view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(texts + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "sum", "xor", "bands"])
    return sign


def _shingles(length: int):
    def collect(batches):
        for part, data, offsets in slices(batches, "text"):
            text, hashes = shingle_sets(find_words(data, offsets, WHITE, LOWER_CODES), length)
            begin = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(begin, pa.array(hashes.view(np.int64)))], ["doc", "shingles"])
    return collect


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, `length` of them, one range after the other."""
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)


def least_overlap(sizes: np.ndarray, block: np.ndarray, percent: int) -> np.ndarray:
    """The overlap each set needs at least for a link with any set of its block."""
    keys = np.sort(block << 32 | sizes)
    smallest = keys[np.searchsorted(keys, block << 32 | -(-percent * sizes // 100))] & (2**32 - 1)
    return -(-percent * (sizes + smallest) // (100 + percent))


def linkable(shingles: np.ndarray, member: np.ndarray, rows: pa.Table, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles, in order, and their members that links between groups may rest on.

    A shingle counts if members of several groups hold it. Members with fewer of those
    than `needed` have no such link and go, which leaves more shingles to one group.
    So near misses, whose other shingles are mostly their own, are never compared.
    """
    component, listed, asks = (rows[c].to_numpy() for c in ("component", "listed", "asks"))
    order = np.argsort(shingles)
    shingles, member = shingles[order], member[order]
    before = np.inf
    # Going on for a few more members would cost more than comparing them.
    while 0 < len(member) < 0.95 * before:
        before = len(member)
        begin = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        groups = component[member]
        counts = ((np.minimum.reduceat(groups, begin) != np.maximum.reduceat(groups, begin))
                  & np.logical_or.reduceat(listed[member], begin) & np.logical_or.reduceat(asks[member], begin))
        kept = np.repeat(counts, np.diff(begin, append=before))
        kept &= (np.bincount(member[kept], minlength=len(needed)) >= needed)[member]
        shingles, member = shingles[kept], member[kept]
    return shingles, member


class InvertedLists:
    """The members that hold each shingle, and each member's lists.

    Shingles that the same members hold share one list, which weighs as much as they
    are many, so near copies have few lists.
    """

    def __init__(self, shingles: np.ndarray, member: np.ndarray, members: int):
        begin = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        held_by = np.add.reduceat(mixed(member.astype(np.uint64) + np.uint64(1)), begin)
        _, one, self.weight = np.unique(held_by, return_index=True, return_counts=True)
        self.length = np.diff(begin, append=len(member))[one]
        self.holders = member[ranges(begin[one], self.length)]
        self.begin = np.cumsum(self.length) - self.length
        order = np.argsort(self.holders, kind="stable")
        self.lists = np.repeat(np.arange(len(one)), self.length)[order]
        self.bounds = np.searchsorted(self.holders[order], np.arange(members + 1))
        self.probed = np.zeros(len(one), np.int64)

    def of(self, member: int) -> np.ndarray:
        return self.lists[self.bounds[member]:self.bounds[member + 1]]

    def reaching(self, asking: int, first: int, needed: np.ndarray, wanted: Callable[[int], bool]) -> Iterator[int]:
        """The wanted members of a block that stand on lists of the asking one with the `needed`
        weight. `needed` has an entry for each member of the block, from its `first` on."""
        own = self.of(asking)
        own = own[np.argsort(self.length[own])]
        weight, least = self.weight[own], int(needed.min())
        if weight.sum() < least:
            return
        # The longest lists are only probed for members that the others bring up.
        most = min(least - 1, int(least / (0.01 * log2(self.length[own[-1]] + 1) + 1)))
        longest = np.cumsum(weight[::-1])
        probed = int(np.searchsorted(longest, most, "right"))
        unseen = longest[probed - 1] if probed else 0
        short, long = own[:len(own) - probed], own[len(own) - probed:]
        overlap = np.bincount(self.holders[ranges(self.begin[short], self.length[short])] - first,
                              np.repeat(self.weight[short], self.length[short]), len(needed))
        self.probed[long] = self.weight[long]
        for at in np.flatnonzero(overlap + unseen >= needed).tolist():
            if wanted(first + at) and overlap[at] + self.probed[self.of(first + at)].sum() >= needed[at]:
                yield first + at
        self.probed[long] = 0


def _links(rows: pa.Table, block: np.ndarray, percent: int) -> pa.RecordBatch:
    """Links that connect groups: for each asking set, members of its block at or above the similarity."""
    sizes = pc.list_value_length(rows["shingles"]).to_numpy().astype(np.int64)
    member = np.repeat(np.arange(len(sizes)), sizes)
    # Marked with their block, shingles of different blocks never meet.
    shingles = pc.list_flatten(rows["shingles"]).to_numpy().view(np.uint64) ^ mixed(block.astype(np.uint64))[member]
    least = least_overlap(sizes, block, percent)
    shingles, member = linkable(shingles, member, rows, least)
    links = []
    if len(member):
        groups, listed = rows["component"].to_pylist(), rows["listed"].to_numpy()
        lists = InvertedLists(shingles, member, len(sizes))
        parent = {g: g for g in groups}

        def top(g):
            while parent[g] != g:
                parent[g] = g = parent[parent[g]]
            return g

        asking = np.flatnonzero(rows["asks"].to_numpy() & (np.diff(lists.bounds) > 0))
        begins, ends = np.searchsorted(block, block[asking]), np.searchsorted(block, block[asking], "right")
        for i, begin, end in zip(asking.tolist(), begins.tolist(), ends.tolist(), strict=True):
            needed = np.maximum(-(-percent * (sizes[i] + sizes[begin:end]) // (100 + percent)), least[i])
            # Members that a link found meanwhile connects with this one are passed over.
            for j in lists.reaching(i, begin, needed, lambda j, i=i: listed[j] and top(groups[j]) != top(groups[i])):
                a, b = top(groups[i]), top(groups[j])
                parent[max(a, b)] = min(a, b)
                links.append((groups[i], groups[j]))
    return pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _search(percent: int):
    def search(batches):
        """Searches blocks that come one after the other, several small ones together."""
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            bucket, part = rows["bucket"].to_numpy(), rows["part"].to_numpy()
            new = np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1
            yield from pieces(rows, np.concatenate([[0], new]))
            held = rows.slice(new[-1] if len(new) else 0)
        if held is not None and len(held):
            yield _links(held, np.zeros(len(held), np.int64), percent)

    def pieces(rows, starts):
        """The blocks between the starts; the last may go on in the next batch."""
        before = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["shingles"]).to_numpy())])[starts]
        at = 0
        while at < len(starts) - 1:
            to = max(at + 1, int(np.searchsorted(before, before[at] + TOGETHER, "right")) - 1)
            block = np.repeat(np.arange(at, to), np.diff(starts[at:to + 1]))
            yield _links(rows.slice(starts[at], starts[to] - starts[at]), block, percent)
            at = to
    return search


def _blocks(members: DataFrame, complete: bool) -> DataFrame:
    """Search blocks (bucket, part) of bounded size from members (bucket, doc, component).

    Buckets of one component have nothing to find, and of buckets with the same
    members one is enough. `complete` makes the members outside the largest
    component ask all members; else members ask those in their own block.
    """
    most = COMPLETE_BLOCK if complete else BLOCK
    by_component = members.groupBy("bucket", "component").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc")).alias("who"))
    buckets = (by_component.groupBy("bucket").agg(
        F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("component", F.struct("n", "component")).alias("home"),
        F.count(F.lit(1)).alias("components"), F.bit_xor("who").alias("who"))
        .where("components > 1").dropDuplicates(["size", "who"]))
    rows = (members.join(buckets, "bucket")
            .withColumn("blocks", F.ceil(F.col("size") / most))
            .withColumn("block", F.pmod(F.xxhash64("doc", "bucket"), F.col("blocks"))))
    if not complete:
        return rows.select("bucket", F.col("block").alias("part"), "doc", "component",
                           F.lit(True).alias("listed"), F.lit(True).alias("asks"))
    outside = F.col("component") != F.col("home")
    rows = rows.withColumn("askers", F.ceil((F.col("size") - F.col("most")) / most))
    single = (F.col("blocks") == 1) & (F.col("askers") == 1)
    listed = (rows.withColumn("asker", F.explode(F.sequence(F.lit(0), F.col("askers") - 1)))
              .select("bucket", (F.col("block") * F.col("askers") + F.col("asker")).alias("part"), "doc", "component",
                      F.lit(True).alias("listed"), (single & outside).alias("asks")))
    asking = (rows.where(outside & ~single)
              .withColumn("asker", F.pmod(F.xxhash64("bucket", "doc"), F.col("askers")))
              .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("bucket", (F.col("at") * F.col("askers") + F.col("asker")).alias("part"), "doc", "component",
                      F.lit(False).alias("listed"), F.lit(True).alias("asks")))
    return listed.union(asking)


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs.

    Words are runs without white space, A-Z lower-cased. Two texts are linked if
    their sets of `length`-word shingles have a Jaccard similarity of `percent` or
    more. `component_id` is the smallest id reachable by links, its own included.
    Null, empty and blank texts have no shingles and no links. Rows that repeat an
    id share their links; rows without an id have none and a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(length),
                                     "doc_id long, n_shingles long, sum long, xor long, bands array<long>"))
    usable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = usable.groupBy("n_shingles", "sum", "xor").agg(F.min("doc_id").alias("first"))
    same = usable.join(firsts, ["n_shingles", "sum", "xor"]).where("doc_id <> first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    banded = (usable.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
              .select(F.col("doc_id").alias("doc"), F.posexplode("bands").alias("band", "bucket")))
    shared = banded.groupBy("bucket").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi")).where("lo < hi")
    members = stored(banded.join(shared.select("bucket"), "bucket").distinct())
    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_shingles(length), "doc long, shingles array<long>"))

    def links(part: DataFrame, complete: bool) -> DataFrame:
        found = _blocks(part, complete).join(sets, "doc")
        return (found.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
                .select("bucket", "part", "component", "listed", "asks", "shingles").mapInArrow(_search(percent), "a long, b long"))

    def grouped(joined: DataFrame | None) -> DataFrame:
        if joined is None:
            return members.withColumn("component", F.col("doc"))
        return members.join(joined.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
            "component", F.coalesce("component", "doc"))

    joined = None
    for begin, end in EARLY_BANDS:
        found = links(grouped(joined).where(F.col("band").between(begin, end - 1)), False)
        if joined is not None:
            found = found.union(joined.select(F.col("node").alias("a"), F.col("component").alias("b")))
        joined = connected_components(found)
    every = joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links(grouped(joined), True)).union(same)
    components = connected_components(every)
    return (signed.select("doc_id", "n_shingles")
            .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


ship_with_tasks(sys.modules[__name__])
