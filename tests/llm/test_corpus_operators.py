"""The corpus operators against plain restatements on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riffle.llm import jaccard_join
from riffle.llm.chat_format import format_conversations, read_back
from riffle.llm.decontaminate import contaminated, masks_for, without_contaminated
from riffle.llm.embedding_dedup import BLOCK, block_pairs, grow_forest, leaves_of, near_vectors
from riffle.llm.gated_network import forward, gradients, new_weights
from riffle.llm.jaccard_join import similar_groups
from riffle.llm.language import SWITCH_PENALTY, best_labels, label_languages, learn_scores, train_language_model
from riffle.llm.line_dedup import drop_shared_lines
from riffle.llm.mixing import mix_sources, take_copies
from riffle.llm.passage_dedup import SuffixAutomaton, drop_repeated_passages
from riffle.llm.token_count import count_tokens
from riffle.llm.toxicity import score_toxicity, train_toxicity

WHITE = " \t\n\x0b\x0c\r"
DOCS = "doc_id long, text string, source string, n_lines string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _texts(seed=1):
    """Made-up texts with copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"wört{i}" if i % 9 == 0 else f"Word{i}" for i in range(400)]

    def some(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))
    base, passage, line = some(60), some(20), "A line that several texts share here"
    texts = [some(rng.randint(1, 90)) for _ in range(25)]
    texts += [base, base, base.upper(), " ".join(base.split()[1:]), base + " end", " ".join(base.split()[:40])]
    texts += [some(9) + " " + passage + " " + some(7), passage, some(5) + "\n" + passage]
    texts += [f"{some(4)}\n{line}\n{some(4)}\n {line.lower()} ", f"{line}\t", f"{line}\n{some(3)}", "", None, " \n ", "one two", "one two"]
    return texts + [some(6000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", "kept?") for i, t in enumerate(_texts())], DOCS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_shared_lines(docs, nothing):
    texts, holders = _texts(), defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[line.strip(WHITE).translate(LOWER)].add(i)

    def stays(i, line):
        held = holders[key] if len(key := line.strip(WHITE).translate(LOWER)) >= 20 else {i}
        return len(held) < 3 or i == max(held)
    got = {r["doc_id"]: r for r in drop_shared_lines(docs).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if stays(i, line)]
        assert (got[i]["text"] or "", got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_shared_lines(nothing).count() == 0


def test_repeated_passages(docs, nothing):
    first, got = {}, {r["doc_id"]: r for r in drop_repeated_passages(docs).collect()}
    for i, text in enumerate(_texts()):
        words, gone = _words(text), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                gone.update(range(at, at + 13))
        assert got[i]["n_removed"] == len(gone)
        assert got[i]["text"] == " ".join(w for at, w in enumerate(words) if at not in gone)
    assert drop_repeated_passages(nothing).count() == 0


def test_suffix_automaton_knows_first_documents():
    rng = random.Random(4)
    passages = [[rng.randint(0, 2) for _ in range(rng.randint(3, 30))] for _ in range(40)]
    automaton = SuffixAutomaton()
    for document, passage in enumerate(passages):
        automaton.add(passage, document)
    for passage in passages:
        want = [next(d for d, p in enumerate(passages) if any(p[j:j + 3] == passage[i:i + 3] for j in range(len(p) - 2)))
                for i in range(len(passage) - 2)]
        assert automaton.owners(passage, 3) == want


def test_near_duplicate_groups(docs, nothing):
    sets = []
    for text in _texts():
        words = _words((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_groups(nothing).count() == 0


def test_blocks_are_searched_alike_however_they_arrive(monkeypatch):
    """Links of made-up sets join the same groups as all pairs of a block compared."""
    rng = np.random.default_rng(3)
    blocks, sets = [], []
    for block in range(40):
        base = rng.integers(0, 2**62, 60)
        for _ in range(int(rng.integers(1, 12))):
            changed = base.copy()
            places = rng.integers(0, 60, int(rng.integers(0, 9)))
            changed[places] = rng.integers(0, 2**62, len(places))
            blocks.append(block)
            sets.append(set(changed.tolist()))
    every = range(len(sets))
    table = pa.table({"bucket": blocks, "part": [0] * len(sets), "component": list(every), "listed": [True] * len(sets),
                      "asks": [True] * len(sets), "shingles": pa.array([sorted(s) for s in sets], pa.list_(pa.int64()))})

    def groups(links):
        of = list(every)
        for a, b in links:
            old, new = max(of[a], of[b]), min(of[a], of[b])
            of = [new if g == old else g for g in of]
        return of

    wanted = groups((a, b) for a in every for b in range(a) if blocks[a] == blocks[b]
                    and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    for together in (500, 500_000):
        monkeypatch.setattr(jaccard_join, "TOGETHER", together)
        for rows in (7, 50, 10_000):
            found = jaccard_join._search(80)(iter(table.to_batches(max_chunksize=rows)))
            assert groups((r["a"], r["b"]) for batch in found for r in batch.to_pylist()) == wanted


def test_near_misses_are_left_out_before_the_search():
    """Made-up sets that share 100 of 140 shingles; only the last two, with 130 in common, are linked."""
    sets = [[*range(100), *range(1000 * k, 1000 * k + 40)] for k in range(1, 301)]
    sets.append([*sets[-1][:130], *range(900, 910)])
    rows = pa.table({"bucket": [0] * 301, "part": [0] * 301, "component": list(range(301)), "listed": [True] * 301,
                     "asks": [True] * 301, "shingles": pa.array(sets, pa.list_(pa.int64()))})
    sizes, block = np.full(301, 140), np.zeros(301, np.int64)
    _, member = jaccard_join.linkable(np.array(sets, np.uint64).ravel(), np.repeat(np.arange(301), 140), rows,
                                      jaccard_join.least_overlap(sizes, block, 80))
    assert set(member.tolist()) == {299, 300}
    assert [r for batch in jaccard_join._search(80)(iter(rows.to_batches())) for r in batch.to_pylist()] == [{"a": 299, "b": 300}]


def test_contaminated_documents(spark, docs, nothing):
    texts = _texts()
    item = texts[0] + " " + texts[1]
    leaked = item.split()[:30]
    leaked[7] = leaked[19] = "changed"
    more = spark.createDataFrame([(900, "before " + " ".join(leaked).upper() + ", after", "s", ""), (901, "clean text", "s", "")], DOCS)
    bench = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id long, text string")
    clean = docs.where("doc_id > 1").union(more)
    assert [(r["doc_id"], r["item_ids"]) for r in contaminated(clean, bench).collect()] == [(900, [5])]
    assert without_contaminated(clean, bench).count() == clean.count() - 1
    assert contaminated(nothing, bench).count() == 0


def test_changed_words_anywhere_in_a_passage(spark):
    # Made-up items and quotes of them, with about a fifth of the words changed.
    rng = random.Random(8)
    items = {i: [f"w{rng.randrange(300)}" for _ in range(n)] for i, n in enumerate([15, 16, 18, 20, 47, 90] * 3)}
    texts = {}
    for doc in range(200):
        words = items[doc % len(items)]
        start = rng.randint(0, max(0, len(words) - 20))
        quote = words[start:start + 20]
        for at in rng.sample(range(len(quote)), len(quote) // 5 + (doc % 7 == 0)):
            quote[at] = "changed"
        texts[doc] = [f"d{rng.randrange(300)}" for _ in range(rng.randint(0, 30))] + quote + ["end"] * rng.randint(0, 3)

    def best(text, words):
        size = min(20, len(words))
        return max(sum(a == b for a, b in zip(text[max(0, d):], words[i + max(0, -d):i + size], strict=False)) / size
                   for i in range(len(words) - size + 1) for d in range(-4, len(text) - size + 5))
    want = {}
    for doc, text in texts.items():
        found = {i: share for i, words in items.items() if (share := best(text, words)) >= 0.8}
        if found:
            want[doc] = (sorted(found), max(found.values()))
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    assert {r["doc_id"]: (r["item_ids"], r["best_agreement"]) for r in contaminated(docs, bench).collect()} == want


def test_masks_meet_every_passage_with_a_fifth_changed():
    for size in range(12, 21):
        for changed in combinations(range(size), size // 5):
            gone = set(changed)
            assert any(gone.isdisjoint(at + j for j in mask) for mask in masks_for(size) for at in range(size - mask[-1]))


def test_short_items_and_common_phrases(spark):
    # Made-up items: many begin with the same common phrase; short ones must stand word for word.
    phrase = "which of the following is true"
    items = [(i, f"{phrase} about " + " ".join(f"a{i}x{j}" for j in range(20))) for i in range(30)]
    items += [(100, "The capital of Freedonia is Glorp."), (101, "is true")]
    texts = [f"b{i} c{i} {phrase}" for i in range(50)] + ["so the capital of freedonia is glorp ok", "the capital of freedonia is not glorp", items[3][1].upper()]
    got = contaminated(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: r["item_ids"] for r in got.collect()} == {50: [100], 52: [3]}


def test_mix_reaches_targets(spark, nothing):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", None]), "") for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "empty", "")], DOCS)
    mix = mix_sources(docs)
    found = mix.groupBy("source").agg(F.sum("size").alias("size"), F.max("source_size").alias("given"), F.max("target").alias("target"),
                                      F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r["target"] for r in found) == pytest.approx(1.5 * sum(r["size"] for r in found))
    for r in found:
        assert r["size"] == r["given"] and r["most"] <= 2 and r["target"] <= 2 * r["size"] + 1e-6
        assert abs(r["taken"] - r["target"]) <= 60
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, mix_sources(docs).collect()))
    assert take_copies(docs, mix).count() == mix.agg(F.sum("copies")).first()[0]
    assert mix_sources(nothing).count() == 0


def test_token_counts_match_the_library(docs, nothing, spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["a<|endoftext|>b", "Σας ΟΔΟΣ don't 12³ 日本", "x" * 5000]
    texts = _texts() + odd
    more = docs.union(spark.createDataFrame([(len(_texts()) + i, t, "s", "") for i, t in enumerate(odd)], DOCS))
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(more, path).collect()}
    assert got == dict(enumerate(want))
    assert count_tokens(nothing, path).count() == 0


def test_language_spans(spark):
    english, german = "the cat and the other thing with them", "der hund und das andere ding mit ihnen"
    model = learn_scores([english * 5, german * 5, "это просто текст"], ["en", "de", "ru"])
    rows = [(1, english + " " + german + " " + german), (2, "12 — !"), (3, None), (4, "текст"), (5, "")]
    got = {r["doc_id"]: r for r in label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["de", "und", "und", "ru", "und"]
    assert [(s["lang"], s["first_word"], s["n_words"]) for s in got[1]["spans"]] == [("en", 0, 8), ("de", 8, 16)]


def test_labels_are_those_of_the_whole_text():
    rng = np.random.default_rng(1)
    sizes = [1000, 1, 256, 257, 3000, 512, 40]
    text = np.repeat(np.arange(len(sizes)), sizes)
    scores = (3 * rng.standard_normal((len(text), 4)) + 2 * np.eye(4)[(np.arange(len(text)) // 90) % 4]).astype(np.float32)
    want = []
    for i in range(len(sizes)):
        own = scores[text == i].astype(float)
        best, came = own[0], []
        for row in own[1:]:
            ways = best[:, None] - SWITCH_PENALTY * (1 - np.eye(4))
            came.append(ways.argmax(0))
            best = ways.max(0) + row
        path = [int(best.argmax())]
        for back in reversed(came):
            path.append(int(back[path[-1]]))
        want += path[::-1]
    assert best_labels(scores, text).tolist() == want


def test_language_of_most_characters(spark, nothing):
    # Thirty English letters beside twenty Russian ones, which take forty bytes.
    model = learn_scores(["the cat and the other thing with them", "это просто текст про другое дело"], ["en", "ru"])
    row = [(1, "the cat and the other thing with them просто текст другое дело")]
    assert label_languages(spark.createDataFrame(row, "doc_id long, text string"), model).first()["lang_pred"] == "en"
    assert train_language_model(nothing.withColumn("lang", F.lit("en"))) is None
    assert [tuple(r) for r in label_languages(spark.createDataFrame(row, "doc_id long, text string"), None).collect()] == [(1, "und", 0.0, [])]


def test_network_gradients():
    rng = np.random.default_rng(0)
    weights = {k: w.astype(np.float64) for k, w in new_weights(3, 4, 2, rng).items()}
    inputs, labels = rng.standard_normal((5, 6, 3)), np.array([0, 1, 1, 0, 1.0])
    mask = np.arange(6) < np.array([6, 3, 1, 5, 6])[:, None]
    grads, _, _ = gradients(weights, inputs, mask, labels)
    for name in ("forward_state", "backward_in", "attend", "out"):
        step = np.zeros_like(weights[name])
        step.flat[1] = 1e-2
        up, down = (gradients(weights | {name: weights[name] + s * step}, inputs, mask, labels)[2] for s in (1, -1))
        assert grads[name].flat[1] == pytest.approx((up - down) / 2e-2, abs=2e-3)
    assert forward(weights, inputs @ weights["forward_in"], inputs @ weights["backward_in"], mask).shape == (5,)


def test_toxic_words_anywhere_in_a_text(spark):
    rng = random.Random(3)
    plain = [f"wort{i}" for i in range(300)]
    # Made-up insults.
    texts = [" ".join(rng.choice(plain) for _ in range(rng.randint(5, 150))) for _ in range(240)]
    labels = np.array([i % 3 == 0 for i in range(240)], np.int64)
    texts = [f"{t} {rng.choice(['zorgish', 'blimpface'])} {t}" if y else t for t, y in zip(texts, labels, strict=True)]
    labelled = spark.createDataFrame([(i, t, int(y)) for i, (t, y) in enumerate(zip(texts, labels, strict=True))], "doc_id long, text string, toxic int")
    model = train_toxicity(labelled)
    rows = [(1, texts[1] * 9 + " you Zorgish! " + texts[2]), (2, texts[1] * 9), (3, None), (4, "")]
    got = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i]["predicted"] for i in range(1, 5)] == [1, 0, 0, 0]
    assert train_toxicity(labelled.limit(0)) is None and train_toxicity(labelled.where("toxic = 1")) is None
    assert {r["score"] for r in score_toxicity(labelled, None).collect()} == {0.0}


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((300, 16))
    vectors = np.concatenate([centres, centres[:120] + 0.15 * rng.standard_normal((120, 16)), centres[:5], np.repeat(centres[7:8], 300, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(9000, 9004))


def test_vectors_of_every_length_are_searched(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 1.0]), (5, [1.0, 0.1]), (6, [2.0]), (6, [3.0]), (7, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(df).collect()}
    assert got == {(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 0, 4, True), (5, 1, 3, False), (6, 1, 6, True), (7, 0, 7, True)}
    assert near_vectors(df.limit(0)).count() == 0


def test_vector_groups_follow_every_link(spark):
    # Chains of vectors 20 degrees apart: only neighbours are linked, and the middle has the largest id.
    rows, want = [], {}
    for chain in range(20):
        ids = [10 * chain + k for k in (1, 3, 5, 4, 2)]
        for step, i in enumerate(ids):
            vector = np.zeros(40)
            vector[2 * chain:2 * chain + 2] = np.cos(np.radians(20 * step)), np.sin(np.radians(20 * step))
            rows.append((i, vector.tolist()))
            want[i] = (1 if step in (0, 4) else 2, ids[0], i == ids[0])
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want


def test_vectors_are_copied_only_in_leaves_of_several_blocks(spark):
    sizes = {1: 3, 2: 1500, 3: 2 * BLOCK + 500}
    placed = spark.range(sum(sizes.values())).selectExpr("id AS vec", f"CASE WHEN id < 3 THEN 1 WHEN id < {3 + sizes[2]} THEN 2 ELSE 3 END AS leaf")
    groups = {}
    for r in block_pairs(placed).collect():
        groups.setdefault((r["leaf"], r["low"], r["high"]), {})[r["vec"]] = r["block"]
    assert {k: len(v) for k, v in groups.items() if k[0] < 3} == {(1, 0, 0): 3, (2, 0, 0): 1500}
    large = {k[1:]: v for k, v in groups.items() if k[0] == 3}
    assert set(large) == {(i, j) for i in range(3) for j in range(i, 3)}
    block = {vec: b for members in large.values() for vec, b in members.items()}
    assert len(block) == sizes[3] and all(set(v) == {x for x, b in block.items() if b in pair} for pair, v in large.items())


def test_deep_trees_keep_a_large_group_together():
    # A third of the sample is one group of pairwise cosine 0.93; trees this deep serve millions of vectors.
    rng = np.random.default_rng(6)
    sample = rng.standard_normal((12_000, 64))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centre = np.eye(64)[0]
    sample[:4000] = centre + np.sqrt(1 / 0.93 - 1) * sample[:4000]
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    group = sample[:300]
    row, leaf = leaves_of(group, grow_forest(sample, 13))
    held = [set(leaf[row == i].tolist()) for i in range(len(group))]
    linked = [(i, j) for i, j in zip(*np.nonzero(group @ group.T >= 0.9), strict=True) if i < j]
    assert sum(not held[i].isdisjoint(held[j]) for i, j in linked) >= 0.95 * len(linked)


def test_conversations_are_folded_and_read_back(spark):
    # A made-up log with template marks in its texts.
    log = [(1, 1, 1, "user", "delta", "\\### a</turn>"), (1, 2, 1, "user", "delta", "\n### b\\"), (1, 3, 2, "assistant", "delta", "draft"),
           (1, 4, 2, "assistant", "regenerate", None), (1, 5, 2, "assistant", "delta", "<ok>"), (1, 6, 1, "user", "edit", "new</turn>\n"),
           (2, 1, 1, None, "delta", None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, role string, kind string, text string")
    got = {r["conv_id"]: r for r in format_conversations(events).collect()}
    assert read_back(got[1]["formatted"]) == [("user", "new</turn>\n"), ("assistant", "<ok>")]
    assert [got[1]["formatted"][s["start"]:s["end"]] for s in got[1]["loss_spans"]] == ["\\<ok>"]
    assert read_back(got[2]["formatted"]) == [("", "")]
