"""Counts the tokens of texts under a byte-pair vocabulary, without making them.

Each word starts as one symbol per byte. A heap holds its adjacent pairs by merge
rank, and a linked list its symbols; the lowest pair is merged until none is left.
The count is the number of symbols less the number of merges. Counts of short
words are remembered within a task, up to a bound.

The vocabulary file is read by the session's own process and sent to the tasks;
its size does not depend on the data.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.shipping import ship_with_tasks

REMEMBERED_WORDS = 500_000
PLACE = (1 << 40) - 1


def read_vocabulary(path: str) -> dict:
    """The parts of a tokenizer file that decide counts: byte-pair merges with an
    end-of-word suffix, the word pattern, and the special strings."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
    pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    merges = spec["model"]["merges"]
    ranks = {ids[left] << 20 | ids[right]: rank for rank, (left, right) in enumerate(merges)}
    # The vocabulary writes bytes as printable characters: printable ones as
    # themselves, the others in order from code point 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(other)}
    return {"ranks": ranks, "merged": [ids[left + right] for left, right in merges], "pattern": pattern, "special": [t["content"] for t in spec["added_tokens"]],
            "inner": [ids[shown[b]] for b in range(256)], "last": [ids[shown[b] + suffix] for b in range(256)]}


def symbols_left(word: bytes, vocabulary: dict) -> int:
    """Number of symbols of a word after all merges."""
    rank_of, merged = vocabulary["ranks"].get, vocabulary["merged"]
    symbol = [vocabulary["inner"][b] for b in word]
    symbol[-1] = vocabulary["last"][word[-1]]
    size = left = len(symbol)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    # Rank of the pair that now begins at each symbol; -1: it does not merge.
    rank = [rank_of(a << 20 | b, -1) for a, b in zip(symbol, symbol[1:])] + [-1]
    heap = [r << 40 | i for i, r in enumerate(rank) if r >= 0]
    heapify(heap)
    while heap:
        lowest = heappop(heap)
        i, r = lowest & PLACE, lowest >> 40
        if rank[i] != r:
            continue  # one of the two has been merged since
        j = after[i]
        k, h, new = after[j], before[i], merged[r]
        symbol[i], after[i], rank[i], rank[j] = new, k, -1, -1
        left -= 1
        if k < size:
            before[k] = i
            rank[i] = r = rank_of(new << 20 | symbol[k], -1)
            if r >= 0:
                heappush(heap, r << 40 | i)
        if h >= 0:
            rank[h] = r = rank_of(symbol[h] << 20 | new, -1)
            if r >= 0:
                heappush(heap, r << 40 | h)
    return left


class _Counts(dict):
    """Token counts by word, worked out when first asked for."""

    def __init__(self, vocabulary: dict):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        count = symbols_left(word.encode("utf-8"), self.vocabulary)
        if len(word) <= 40:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


def counter(vocabulary: dict) -> Callable[[str], int]:
    """A function from a text to its number of tokens."""
    find = regex.compile(vocabulary["pattern"]).findall
    special = regex.compile("|".join(map(regex.escape, vocabulary["special"])) or "(?!)")
    count_of = _Counts(vocabulary).__getitem__

    def count(text: str) -> int:
        total = 0
        parts = special.split(text) if special.search(text) else [text]
        for part in parts:
            # Letters are lower-cased one by one, so a final sigma is an ordinary one.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(count_of, find(plain)))
        return total + len(parts) - 1
    return count


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of docs; null and
    empty texts have no tokens. Special strings inside texts count as one token.
    The vocabulary defaults to word_bpe_49k.json in the folder TOKENIZER_DIR."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value)
        for batch in batches:
            counts = [count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(count_batches, schema).withColumn("over_limit", F.col("n_tokens") > limit)


ship_with_tasks(sys.modules[__name__])
