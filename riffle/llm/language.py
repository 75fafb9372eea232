"""Labels the language of texts, word by word, and so finds mixed-language spans.

A word's script, told from its first bytes in UTF-8, narrows the languages it can
be in. Its four-byte pieces give it a score in each of them. A Viterbi pass per
text then picks the best labels under a penalty for each switch of language, and
the text is in the language that most of its letters are in.

The scores are learned from a bounded sample of labelled texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.shipping import ship_with_tasks
from riffle.llm.common import bounded_sample
from riffle.llm.word_arrays import LOWER_CODES, NO_LETTER, Words, find_words, mixed, slices

PIECES = 1 << 16
SWITCH_PENALTY = 6.0
STRETCH = 256  # words decoded together
SPANS = "array<struct<lang: string, first_word: int, n_words: int>>"
# First byte in UTF-8 at which each script range begins: Latin, Greek, Cyrillic,
# Armenian, Hebrew, Arabic, Syriac to Thaana, South Asian, Georgian to Khmer,
# symbols, kana, Han, Hangul, other.
SCRIPT_STARTS = np.array([0x00, 0xCD, 0xD0, 0xD5, 0xD6, 0xD8, 0xDC, 0xE0, 0xE1, 0xE2, 0xE3, 0xE4, 0xEA, 0xEE])


def word_scripts(words: Words) -> np.ndarray:
    """Script number of each word, by its highest byte."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    edges = np.stack([words.start, words.end], 1).ravel()
    highest = np.maximum.reduceat(np.append(words.data, 0), edges)[::2]
    return np.searchsorted(SCRIPT_STARTS, np.where(highest < 0xC0, 0, highest), "right") - 1


def word_pieces(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word number and piece number of each four bytes in a word and its edges."""
    codes = np.zeros(len(words.data) + 6, np.uint64)
    codes[3:-3] = np.where(NO_LETTER[words.data], np.uint64(0), LOWER_CODES[words.data])
    # A piece ends at each byte of the word and at the separator after it.
    size = words.end - words.start + 1
    owner = np.repeat(np.arange(len(size)), size)
    last = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(words.start, size)
    total = np.zeros(len(owner), np.uint64)
    begin = np.repeat(words.start, size)
    for back in range(3, -1, -1):
        at = last - back
        inside = (at >= begin) & (at < np.repeat(words.end, size))
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, codes[at + 3], np.uint64(7))
    return owner, (mixed(total) % np.uint64(PIECES)).astype(np.int64)


def learn_scores(texts: list[str], langs: list[str]) -> dict:
    """Piece scores and the scripts of each language from labelled texts."""
    names = sorted(set(langs))
    counts = np.full((len(names), PIECES), 0.5)
    scripts = np.zeros((len(names), len(SCRIPT_STARTS)))
    for text, lang in zip(texts, langs, strict=True):
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        words = find_words(data, np.array([0, len(data)]), NO_LETTER, LOWER_CODES)
        k = names.index(lang)
        counts[k] += np.bincount(word_pieces(words)[1], minlength=PIECES)
        scripts[k] += np.bincount(word_scripts(words), minlength=len(SCRIPT_STARTS))
    scores = np.log(counts / counts.sum(1, keepdims=True))
    used = scripts / np.maximum(scripts.sum(1, keepdims=True), 1) >= 0.001
    return {"names": names, "scores": np.ascontiguousarray((scores - scores.mean(0)).T.astype(np.float32)),
            "scripts": used | ~used.any(0)}


def _walk(best: np.ndarray, scores: np.ndarray, start: np.ndarray, length: np.ndarray, trace: list | None) -> np.ndarray:
    """Best scores after the last word of each stretch, longest first. `best` holds those
    after its first word, by label last; `trace` gets the label that each best one came from."""
    labels = np.arange(scores.shape[1])
    for step in range(1, int(length[0])):
        open_rows = int(np.searchsorted(-length, -step, "left"))
        now = best[:open_rows]
        top = now.argmax(-1)
        switched = (now.max(-1) - SWITCH_PENALTY)[..., None]
        stay = now >= switched
        if trace is not None:
            trace.append(np.where(stay, labels, top[..., None]).astype(np.int16))
        following = scores[start[:open_rows] + step]
        best[:open_rows] = np.where(stay, now, switched) + following.reshape(open_rows, *[1] * (now.ndim - 2), -1)
    return best


def best_labels(scores: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Viterbi labels for the words of many texts.

    Texts are cut into stretches that are decoded side by side, for each label that the
    word before may have. Put together from the first stretch to the last, that gives the
    labels at which the whole text's best path enters each stretch; the path inside follows.
    """
    count, langs = scores.shape
    scores = scores.astype(np.float64)
    place = np.arange(count) - np.searchsorted(text, text)
    start = np.flatnonzero(place % STRETCH == 0)
    length = np.diff(np.append(start, count))
    number = place[start] // STRETCH
    entry = np.where(np.eye(langs, dtype=bool), 0, -SWITCH_PENALTY)
    by_length = np.argsort(-length, kind="stable")
    first = scores[start][:, None] + np.where(number[:, None, None] > 0, entry, 0)
    through = np.empty_like(first)
    through[by_length] = _walk(first[by_length], scores, start[by_length], length[by_length], None)

    # total[r, k]: best score of the text up to the end of stretch r with label k there.
    total, came_from = through[:, 0].copy(), np.zeros((len(start), langs), np.int64)
    order = np.argsort(number, kind="stable")
    edges = np.searchsorted(number[order], np.arange(number.max() + 2))
    for turn in range(1, len(edges) - 1):
        rows = order[edges[turn]:edges[turn + 1]]
        ways = total[rows - 1][:, :, None] + through[rows]
        came_from[rows], total[rows] = ways.argmax(1), ways.max(1)
    leaves = total.argmax(1)
    enters = np.zeros(len(start), np.int64)
    for turn in range(len(edges) - 2, 0, -1):
        rows = order[edges[turn]:edges[turn + 1]]
        enters[rows] = came_from[rows, leaves[rows]]
        leaves[rows - 1] = enters[rows]

    trace: list[np.ndarray] = []
    start, length, label = start[by_length], length[by_length], leaves[by_length]
    inside = scores[start] + np.where(number[by_length][:, None] > 0, entry[enters[by_length]], 0)
    _walk(inside, scores, start, length, trace)
    labels = np.zeros(count, np.int64)
    for step in range(len(trace), 0, -1):
        open_rows = len(trace[step - 1])
        labels[start[:open_rows] + step] = label[:open_rows]
        label[:open_rows] = trace[step - 1][np.arange(open_rows), label[:open_rows]]
    labels[start] = label
    return labels


def train_language_model(labelled: DataFrame, texts_per_language: int = 1000, id_col: str = "doc_id",
                         text_col: str = "text", lang_col: str = "lang") -> dict | None:
    """Word scores from about `texts_per_language` texts of each language; rows
    without text or language are left out. None if no row is left."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = bounded_sample(known, lang_col, texts_per_language, id_col).select(text_col, lang_col).toPandas()
    return None if rows.empty else learn_scores(rows.iloc[:, 0].tolist(), rows.iloc[:, 1].tolist())


def label_languages(docs: DataFrame, model: dict | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, spans) for every row of docs.

    `spans` lists (lang, first_word, n_words) in order. `score` is the share of
    the text's letters in the predicted language. Null texts and texts without a
    letter are `und`, with score 0 and no spans; so are all without a model, as no
    language was learned.
    """
    no_spans = F.array().cast(SPANS)
    if model is None:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), no_spans.alias("spans"))
    names = model["names"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part, data, offsets in slices(batches, "text"):
            words = find_words(data, offsets, NO_LETTER, LOWER_CODES)
            texts, langs = words.texts, len(names)
            share, pred = np.zeros(texts), np.zeros(texts, np.int64)
            labels = np.zeros(0, np.int64)
            if len(words.hash):
                _, one, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
                kinds = Words(data, words.start[one], words.end[one], words.text[one], words.hash[one], texts)
                owner, piece = word_pieces(kinds)
                begin = np.searchsorted(owner, np.arange(len(one)))
                scores = np.add.reduceat(model["scores"][piece], begin, axis=0)
                scores = np.where(model["scripts"][:, word_scripts_sorted(kinds)].T, scores, np.float32(-1e4))
                labels = best_labels(scores[inverse], words.text)
                # Characters begin at every byte but the continuing ones.
                before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                letters = np.bincount(words.text * langs + labels, before[words.end] - before[words.start], texts * langs)
                letters = letters.reshape(texts, langs)
                pred = letters.argmax(1)
                share = letters.max(1) / np.maximum(letters.sum(1), 1)
            turn = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(labels, prepend=-1))
            ends = np.append(turn, len(labels))[1:]
            first_word = turn - words.bounds()[words.text[turn]]
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(words.text[turn], np.arange(texts + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(np.array(names, object)[labels[turn]], pa.string()),
                                            pa.array(first_word, pa.int32()), pa.array(ends - turn, pa.int32())],
                                           ["lang", "first_word", "n_words"]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(np.array(names, object)[pred], pa.string()),
                 pa.array(share), spans], ["doc_id", "letters", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)).alias("letters"),
                       F.col(text_col).alias("text"))
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, letters boolean, lang_pred string, "
              f"score double, spans {SPANS}")
    return rows.mapInArrow(label, schema).select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
        F.when(F.col("letters"), F.col("spans")).otherwise(no_spans).alias("spans"))


def word_scripts_sorted(words: Words) -> np.ndarray:
    """`word_scripts` for words in any order."""
    order = np.argsort(words.start)
    out = np.empty(len(order), np.int64)
    out[order] = word_scripts(Words(words.data, words.start[order], words.end[order], words.text, words.hash, words.texts))
    return out


ship_with_tasks(sys.modules[__name__])
