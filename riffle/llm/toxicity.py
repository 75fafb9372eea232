"""Scores texts for toxicity with a bidirectional gated recurrent network.

Each word is read as a vector of its own, if it is in the learned vocabulary, and
the mean vector of its four-byte pieces, which also speaks for unseen spellings.
The network scores overlapping windows that together cover the whole text; a
text's score is that of its most toxic window.

Both vector tables start from how much more often a word or piece occurs in toxic
texts than in others, and are trained on with the network. As a text's label does
not say where it is toxic, training uses each text's strongest window, chosen anew
as the network learns. The network is trained on a bounded sample.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.shipping import ship_with_tasks
from riffle.llm.common import bounded_sample
from riffle.llm.gated_network import Adam, forward, gradients, new_weights, sigmoid
from riffle.llm.language import PIECES, word_pieces
from riffle.llm.word_arrays import LOWER_CODES, NO_LETTER, Words, find_words, slices

WINDOW, STRIDE = 48, 36
WORD_DIMS, PIECE_DIMS, HIDDEN = 4, 4, 8
BATCH = 128


def _excess(toxic: np.ndarray, clean: np.ndarray, toxic_texts: int, clean_texts: int) -> np.ndarray:
    """Log ratio of the shares of toxic and clean texts that hold something; near 0 if few do."""
    seen = toxic + clean
    ratio = np.log((toxic + 0.5) / (toxic_texts + 1)) - np.log((clean + 0.5) / (clean_texts + 1))
    return np.where(seen >= 3, ratio * seen / (seen + 4), 0).astype(np.float32)


@dataclass
class Kinds:
    """Different words: the hash of each, and its pieces from `begin` on."""

    hash: np.ndarray
    piece: np.ndarray
    begin: np.ndarray


def _kinds(words: Words) -> tuple[Kinds, np.ndarray]:
    """The different words of a slice, and which of them each word is."""
    hashes, one, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
    owner, piece = word_pieces(Words(words.data, words.start[one], words.end[one], words.text[one], hashes, words.texts))
    return Kinds(hashes, piece, np.searchsorted(owner, np.arange(len(hashes) + 1))), inverse


def _spread(begin: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a list of pieces that belong to the words `which`, whose pieces
    start at `begin`, and how many each word has."""
    size = np.diff(begin)[which]
    return np.arange(size.sum()) + np.repeat(begin[which] - (np.cumsum(size) - size), size), size


def _vectors(hashes: np.ndarray, piece: np.ndarray, size: np.ndarray, model: dict) -> np.ndarray:
    """Vectors of words from their hashes and their pieces, `size` for each."""
    pieces = np.add.reduceat(model["pieces"][piece], np.cumsum(size) - size, axis=0) / size[:, None]
    return np.concatenate([model["words"][_known(hashes, model["vocabulary"])], pieces], 1).astype(np.float32)


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Row of each word in the table of word vectors; row 0 is for all others."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word numbers and mask of the windows; every word is in at least one."""
    bounds = words.bounds()
    size = np.diff(bounds)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(words.texts), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (bounds[text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    mask = at < bounds[text + 1][:, None]
    return text, np.where(mask, at, 0), mask


def _score_windows(words: Words, kind: np.ndarray, kinds: Kinds, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Text and logit of each window; `kind` tells which of `kinds` each word is."""
    weights = model["network"]
    vectors = _vectors(kinds.hash, kinds.piece, np.diff(kinds.begin), model)
    projected = [vectors @ weights[f"{way}_in"] + weights[f"{way}_bias"] for way in ("forward", "backward")]
    text, at, mask = _windows(words)
    logits = [forward(weights, projected[0][kind[at[i:i + 1024]]], projected[1][kind[at[i:i + 1024]]], mask[i:i + 1024])
              for i in range(0, len(at), 1024)]
    return text, np.concatenate(logits)


def window_scores(words: Words, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Text and logit of each window of a slice."""
    if not len(words.hash):
        return np.zeros(0, np.int64), np.zeros(0)
    kinds, kind = _kinds(words)
    return _score_windows(words, kind, kinds, model)


def _sums(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sums of the values by row."""
    return np.stack([np.bincount(row, v, rows) for v in values.T], 1).astype(np.float32)


def _shares(text: np.ndarray, kind: np.ndarray, kinds: Kinds, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much more often each word and each piece is in toxic texts than in others. A text
    counts once for each; texts are counted one after the other, to hold little at a time."""
    by_word, by_piece = np.zeros((2, len(kinds.hash))), np.zeros((2, PIECES))
    edges = np.searchsorted(text, np.arange(len(labels) + 1))
    for label, start, end in zip(labels, edges, edges[1:], strict=False):
        held = np.unique(kind[start:end])
        by_word[label, held] += 1
        by_piece[label, np.unique(kinds.piece[_spread(kinds.begin, held)[0]])] += 1
    toxic = int(labels.sum())
    return tuple(_excess(seen[1], seen[0], toxic, len(labels) - toxic) for seen in (by_word, by_piece))


def fit(text: np.ndarray, kind: np.ndarray, kinds: Kinds, labels: np.ndarray, passes: int = 12, seed: int = 3) -> dict:
    """A model from texts labelled 1 (toxic) or 0. Their words come in order, as the number
    of the text that each is in and the number of its kind."""
    rng = np.random.default_rng(seed)
    none = np.zeros(0, np.int64)
    words = Words(none, none, none, text, kind, len(labels))
    piece, begin = kinds.piece, kinds.begin
    by_word, by_piece = _shares(text, kind, kinds, labels)
    known = np.flatnonzero(by_word != 0)
    known = known if len(known) else np.arange(min(1, len(kinds.hash)))
    model = {"vocabulary": kinds.hash[known],
             "words": (0.1 * rng.standard_normal((len(known) + 1, WORD_DIMS))).astype(np.float32),
             "pieces": (0.1 * rng.standard_normal((PIECES, PIECE_DIMS))).astype(np.float32),
             "network": new_weights(WORD_DIMS + PIECE_DIMS, HIDDEN, HIDDEN, rng)}
    model["words"][0] = 0
    model["words"][1:, 0], model["pieces"][:, 0] = by_word[known], by_piece
    text, at, mask = _windows(words)
    row_of = _known(kinds.hash, model["vocabulary"])
    trained = model["network"] | {"words": model["words"], "pieces": model["pieces"]}
    adam = Adam(trained, rate=0.01)
    strength = np.where(mask, np.maximum(by_word, 0)[kind[at]], 0).sum(1)
    for turn in range(passes):
        if turn in (3, 6, 9):
            strength = _score_windows(words, kind, kinds, model)[1]
        # The strongest window of each text, and one other at random.
        order = np.lexsort((strength + 1e-6 * rng.random(len(strength)), text))
        strongest = order[np.flatnonzero(np.diff(text[order], append=-1))]
        clean = np.flatnonzero(labels[text] == 0)
        chosen = np.concatenate([strongest, rng.choice(clean, min(len(clean), len(strongest) // 2), replace=False)])
        rng.shuffle(chosen)
        for i in range(0, len(chosen), BATCH):
            rows = chosen[i:i + BATCH]
            used, inverse = np.unique(kind[at[rows]], return_inverse=True)
            inverse = inverse.reshape(len(rows), WINDOW)
            place, size = _spread(begin, used)
            inputs = _vectors(kinds.hash[used], piece[place], size, model)[inverse] * mask[rows][:, :, None]
            grads, g_inputs, _ = gradients(model["network"], inputs, mask[rows], labels[text[rows]].astype(np.float32))
            g_inputs = g_inputs * mask[rows][:, :, None]
            flat = _sums(inverse.ravel(), g_inputs.reshape(-1, WORD_DIMS + PIECE_DIMS), len(used))
            g_words = _sums(row_of[used], flat[:, :WORD_DIMS], len(model["words"]))
            g_words[0] = 0
            g_pieces = _sums(piece[place], np.repeat(flat[:, WORD_DIMS:] / size[:, None], size, axis=0), PIECES)
            adam.update(grads | {"words": g_words, "pieces": g_pieces})
    return model


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each text's words in order, and the pieces of its different words."""
    for part, data, offsets in slices(batches, "text"):
        words = find_words(data, offsets, NO_LETTER, LOWER_CODES)
        kinds, _ = _kinds(words) if len(words.hash) else (Kinds(words.hash, np.zeros(0, np.int64), np.zeros(1, np.int64)), None)
        # The different words of a slice go with its first text.
        owner = np.where(np.arange(words.texts + 1) > 0, len(kinds.hash), 0).astype(np.int32)
        pieces = pa.ListArray.from_arrays(pa.array(kinds.begin.astype(np.int32)), pa.array(kinds.piece.astype(np.int32)))
        yield pa.RecordBatch.from_arrays(
            [part.column(1), pa.ListArray.from_arrays(pa.array(words.bounds().astype(np.int32)), pa.array(words.hash.view(np.int64))),
             pa.ListArray.from_arrays(pa.array(owner), pa.array(kinds.hash.view(np.int64))),
             pa.ListArray.from_arrays(pa.array(owner), pieces)], ["label", "words", "kinds", "pieces"])


def train_toxicity(labelled: DataFrame, texts_per_label: int = 1200, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> dict | None:
    """A model from about `texts_per_label` texts of each label (0 and 1); rows
    without text or label are left out. None unless there are words under both labels.

    Texts are split and hashed in the tasks; only numbers of words come to the driver."""
    known = labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
    sample = bounded_sample(known, label_col, texts_per_label, id_col).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = sample.mapInArrow(_encode, "label int, words array<bigint>, kinds array<bigint>, pieces array<array<int>>").toArrow()
    labels = rows["label"].to_numpy().astype(np.int64)
    words = rows["words"].combine_chunks()
    text = np.repeat(np.arange(len(labels)), words.value_lengths().to_numpy(zero_copy_only=False))
    if len(np.unique(labels[text])) < 2:
        return None
    hashes, one = np.unique(rows["kinds"].combine_chunks().flatten().to_numpy().view(np.uint64), return_index=True)
    pieces = rows["pieces"].combine_chunks().flatten().take(pa.array(one))
    begin = np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy(zero_copy_only=False))])
    kinds = Kinds(hashes, pieces.flatten().to_numpy().astype(np.int64), begin)
    kind = np.searchsorted(hashes, words.flatten().to_numpy().view(np.uint64)).astype(np.int32)
    return fit(text, kind, kinds, labels)


def score_toxicity(docs: DataFrame, model: dict | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every row of docs; score is from 0 to 1, and
    0 for texts without a word. `predicted` is 1 from a score of 0.5. Without a model,
    as nothing was labelled, no text is toxic."""
    if model is None:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches, "text"):
            text, logit = window_scores(find_words(data, offsets, NO_LETTER, LOWER_CODES), shared.value)
            best = np.full(len(offsets) - 1, -np.inf)
            np.maximum.at(best, text, logit)
            scores = np.where(np.isfinite(best), sigmoid(best), 0.0)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double"
    return rows.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


ship_with_tasks(sys.modules[__name__])
