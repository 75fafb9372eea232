"""Removes passages that an earlier document already holds, word for word.

A window is LENGTH following words. The lowest hash among a window's short runs of
words is its anchor, so equal windows have equal anchors wherever they stand, and
following windows mostly share one. Only anchors found in several documents matter;
the stretches of text around them are the passages to compare.

Passages are dealt out and sorted by anchor. Each anchor has a suffix automaton of
its different passages, smallest document first, and they are streamed through it:
the state for the last LENGTH words knows the first document that held them. Copies
of a passage are one row before they are dealt out. The verdicts go back to each
document, where overlapping windows are one removed span.
"""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.shipping import ship_with_tasks
from riffle.llm.common import stored, with_columns, words
from riffle.llm.word_arrays import find_words, runs, slices

LENGTH = 13
RUN = 4


class SuffixAutomaton:
    """All word sequences of the added passages, each with the first document that had it."""

    def __init__(self):
        self.size, self.link, self.next, self.first = [0], [-1], [{}], [0]

    def _state(self, size: int, link: int, following: dict, first: int) -> int:
        self.size.append(size)
        self.link.append(link)
        self.next.append(following)
        self.first.append(first)
        return len(self.size) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for `before` and then `word`, apart from longer sequences."""
        found = self.next[before][word]
        if self.size[found] == self.size[before] + 1:
            return found
        apart = self._state(self.size[before] + 1, self.link[found], dict(self.next[found]), self.first[found])
        self.link[found] = apart
        while before >= 0 and self.next[before].get(word) == found:
            self.next[before][word] = apart
            before = self.link[before]
        return apart

    def add(self, passage: list[int], document: int) -> None:
        """Passages must be added in the order of their documents."""
        last = 0
        for word in passage:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new = self._state(self.size[last] + 1, 0, {}, document)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._split(last, word)
            last = new

    def owners(self, passage: list[int], length: int) -> list[int]:
        """First document of each run of `length` words; -1 where there is none."""
        state = matched = 0
        out = []
        for at, word in enumerate(passage):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.size[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.size[self.link[state]] >= length:
                state = self.link[state]
                matched = self.size[state]
            if at >= length - 1:
                out.append(self.first[state] if matched >= length else -1)
        return out


def _stretches(found):
    """Anchor, first word and end of each stretch of windows that share an anchor."""
    at, hashes = runs(found, RUN)
    wide = LENGTH - RUN + 1
    if len(at) < wide:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    window = np.flatnonzero(at[wide - 1:] - at[:len(at) - wide + 1] == wide - 1)
    window = window[found.text[at[window]] == found.text[at[window] + LENGTH - 1]]
    lowest = window + sliding_window_view(hashes, wide)[window].argmin(1)
    new = np.flatnonzero(np.diff(lowest, prepend=-1))
    last = np.append(new[1:], len(window)) - 1
    return hashes[lowest[new]], at[window[new]], at[window[last]] + LENGTH


def _anchors(batches):
    for part, data, offsets in slices(batches, "text"):
        found = find_words(data, offsets)
        anchor, first, _ = _stretches(found)
        text, anchor = found.text[first], anchor.view(np.int64)
        order = np.lexsort((anchor, text))
        text, anchor = text[order], anchor[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text[new])), pa.array(anchor[new])],
                                         ["doc", "anchor"])


def _passages(batches):
    """The stretches at anchors that other documents have too, as 32-bit word codes."""
    with_anchors = (batch.filter(batch.column(3).is_valid()) for batch in batches)
    for part, data, offsets in slices(with_anchors, "text"):
        found = find_words(data, offsets)
        anchor, first, end = _stretches(found)
        text, bounds = found.text[first], found.bounds()
        wanted = part.column(3)
        sizes = np.diff(np.asarray(wanted.offsets))
        shared = np.asarray(wanted.flatten())
        known = np.unique(shared)
        kept = np.flatnonzero(np.isin(anchor.view(np.int64), known))
        of_text = np.repeat(np.arange(len(part)), sizes) * len(known) + np.searchsorted(known, shared)
        kept = kept[np.isin(text[kept] * len(known) + np.searchsorted(known, anchor[kept].view(np.int64)), of_text)]
        text, first, end = text[kept], first[kept], end[kept]
        size = end - first
        begin = np.concatenate([[0], np.cumsum(size)])
        places = np.arange(begin[-1]) + np.repeat(first - begin[:-1], size)
        codes = (found.hash[places] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        rows = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [part.column(0).take(rows), part.column(1).take(rows), pa.array(anchor[kept].view(np.int64)),
             pa.array((first - bounds[text]).astype(np.int32)),
             pa.ListArray.from_arrays(begin.astype(np.int32), pa.array(codes))], ["doc", "row", "anchor", "start", "codes"])


def _judge(batches):
    """First document of every window of the passages, which come sorted by anchor."""
    held = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows])
        ended = rows["anchor"] != rows["anchor"].iloc[-1]
        held = rows[~ended]
        if ended.any():
            yield _owners(rows[ended])
    if held is not None:
        yield _owners(held)


def _owners(rows: pd.DataFrame) -> pd.DataFrame:
    codes, firsts = rows["codes"].tolist(), rows["first"].tolist()
    bounds = [0, *(np.flatnonzero(np.diff(rows["anchor"])) + 1).tolist(), len(rows)]
    out = []
    for begin, end in pairwise(bounds):
        if end - begin == 1:  # all copies alike: the first document has every window
            out.append([firsts[begin]] * (len(codes[begin]) - LENGTH + 1))
            continue
        automaton = SuffixAutomaton()
        passages = [c.tolist() for c in codes[begin:end]]
        for passage, first in zip(passages, firsts[begin:end], strict=True):
            automaton.add(passage, first)
        out += [automaton.owners(passage, LENGTH) for passage in passages]
    judged = pd.DataFrame({"anchor": rows["anchor"], "passage": rows["passage"], "owners": out})
    # A passage of one document that no earlier one has any window of takes nothing from anyone.
    idle = [first == last and min(found) == first for first, last, found in zip(firsts, rows["last"], out, strict=True)]
    return judged[~np.array(idle)]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with repeated passages taken out of `text_col`, plus `n_words` (before) and `n_removed`.

    Words are runs without white space. A word goes if a window of LENGTH words
    over it also stands in a document with a smaller id; repeats inside one document
    stay. What is left is joined by single spaces. Null texts have no words and
    become empty. Rows without an id lose nothing and take nothing from others; rows
    with the same id count as one document. Ids are whole numbers. Input columns
    named like an added one are replaced.
    """
    doc, row_key = F.col(id_col).cast("long"), F.xxhash64(F.col(text_col))
    anchors = (docs.where(F.col(id_col).isNotNull()).select(doc.alias("doc"), F.col(text_col).alias("text"))
               .mapInArrow(_anchors, "doc long, anchor long"))
    shared = anchors.groupBy("anchor").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi")).where("lo < hi")
    wanted = stored(anchors.join(shared.select("anchor"), "anchor")
                    .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("anchor").alias("_anchors")))
    # Both joins of the texts have the same form, so that one shuffle of the texts serves them.
    passages = (docs.join(wanted, doc == F.col("_doc"), "left")
                .select("_doc", row_key.alias("row"), F.col(text_col).alias("text"), "_anchors")
                .mapInArrow(_passages, "doc long, row long, anchor long, start int, codes array<int>"))
    passage = F.xxhash64("codes").alias("passage")
    different = passages.groupBy("anchor", "codes").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    owners = (different.repartition("anchor").sortWithinPartitions("anchor", "first")
              .select("anchor", passage, "codes", "first", "last")
              .mapInPandas(_judge, "anchor long, passage long, owners array<long>"))
    places = F.filter(F.transform("owners", lambda owner, i: F.when(owner < F.col("doc"), F.col("start") + i)),
                      lambda p: p.isNotNull())
    removed = (passages.select("doc", "row", "anchor", passage, "start").join(owners, ["anchor", "passage"])
               .select("doc", "row", places.alias("places")).where(F.size("places") > 0)
               .groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("row", "places")).alias("_removed")))
    joined = docs.join(removed, doc == F.col("_doc"), "left").withColumn("_words", words(F.col(text_col))).withColumn("_row", row_key)
    own = F.filter("_removed", lambda r: r["row"] == F.col("_row"))
    covered = F.flatten(F.transform(F.flatten(F.transform(own, lambda r: r["places"])), lambda p: F.sequence(p, p + (LENGTH - 1))))
    left = F.array_except(F.sequence(F.lit(0), F.size("_words") - 1), covered)
    counted = joined.withColumn("_left", F.when(F.size(own) > 0, left))
    kept = F.when(F.col("_left").isNull(), F.col("_words")).otherwise(F.transform("_left", lambda i: F.get("_words", i)))
    return with_columns(counted, {
        text_col: F.array_join(kept, " "), "n_words": F.size("_words").cast("long"),
        "n_removed": F.when(F.col("_left").isNull(), 0).otherwise(F.size("_words") - F.size("_left")).cast("long"),
    }, docs.columns)


ship_with_tasks(sys.modules[__name__])
