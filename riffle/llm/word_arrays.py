"""Words of many texts at once as numpy arrays, for functions run by `mapInArrow`.

A batch of texts is cut into slices of about a megabyte, which bounds a task's
memory whatever the texts' lengths; a longer text is a slice of its own. Inside a
slice all words are found and hashed together, without a loop over words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riffle.functions.shipping import ship_with_tasks

WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
# Everything of one byte that is not a letter separates words; so do digits.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
SLICE_BYTES = 1 << 20

_seeded = np.random.default_rng(20240229)
BYTE_CODES = _seeded.integers(1, 2**63, 256, dtype=np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of texts, in order: bytes [start, end) of `data`, the
    number of the text each is in, and a hash of its characters."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    texts: int

    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(self.texts + 1))


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the texts' bytes and offsets; null counts as empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_string())
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            at = to


def find_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE,
               codes: np.ndarray = BYTE_CODES) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    here = inside[1:-1]
    start = np.flatnonzero(here & (~inside[:-2] | first[:-1]))
    end = np.flatnonzero(here & (~inside[2:] | first[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * powers(BASE_INVERSE, len(data) + 1)[start])
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(data, start, end, text, hashes, len(offsets) - 1)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `length` words inside one text."""
    count = len(words.hash) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(length):
        total = total * np.uint64(BASE) + words.hash[j:j + count]
    at = np.flatnonzero(words.text[:count] == words.text[length - 1:])
    return at, mixed(total[at])


ship_with_tasks(sys.modules[__name__])
