"""Filter audit, dataset manifest and quality outliers against plain restatements on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from riffle.llm.filter_audit import audit_filters, flag_documents
from riffle.llm.merkle_manifest import build_manifest, fold_proof, proof_digest, prove_leaves, record_digest, verify_copies
from riffle.llm.quality_outliers import judge_quality, text_statistics

DOCS = "doc_id long, text string, lang string, source string, part string, n_chars long"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _rows():
    """Made-up texts that break the filters in many combinations, with copies and odd rows."""
    rng = random.Random(11)
    vocabulary = [f"wörd{i}" if i % 5 else f"Ab{i}" for i in range(600)]
    texts = [" ".join(rng.choice(vocabulary[: rng.choice([40, 600])]) for _ in range(rng.choice([3, 60, 199, 200, 260])))
             + rng.choice(["", "", " # &", " LOUD WORDS HERE AND THERE" * 3]) for _ in range(60)]
    texts += [texts[3], texts[3], texts[9], None, "", "", "   ", "a b a b a b a b", "x\n x\nx\n\n\t\nx", "$$ | <>", "é" * 70]
    rows = [(i, t, rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "b", "b", None, ""]), "?", rng.choice([None, 5])) for i, t in enumerate(texts)]
    return rows + [(None, texts[3], "en", "a", "?", 1)]


def test_filters_in_every_order(spark):
    rows = _rows()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(0, 1, 1), (None, 1, 1)]
    good, toxic = {d for d, q, _ in labels if q == 1 and d is not None}, {d for d, _, t in labels if t == 1 and d is not None}
    first, failed = {}, []
    for d, text, *_ in rows:
        if d is not None:
            first.setdefault(text or "", d)
    for d, text, _, source, *_ in rows:
        words, text = _words(text), text or ""
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": d is not None and first[text] < d}
        failed.append((source or "", {f for f, fail in fails.items() if fail}, d))
    want, shapley = {}, Counter()
    for part in {p for p, _, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [(f, d) for p, f, d in failed if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [(f, d) for f, d in left if name in f]
                unique = sum(p == part and f == {name} for p, f, _ in failed)
                redundant = sum(name in f for f, _ in gone)
                gone += out
                left = [(f, d) for f, d in left if name not in f]
                want[part, order, step] = (len(left), len(out), redundant, unique, sum(d in good for _, d in out), sum(d in toxic for _, d in out))
                shapley[part, name] += len(out)
    got = audit_filters(flag_documents(spark.createDataFrame(rows, DOCS)), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want and len(got) == len(want)
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
    nothing = spark.createDataFrame([], DOCS)
    assert audit_filters(flag_documents(nothing), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root, and for each node the siblings left and right on every level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, above = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for place in range(len(run)):
                for leaf in under[at + place]:
                    proofs[leaf].append((run[:place], run[place + 1:]))
            up.append(_h(*run))
            above.append([leaf for below in under[at:at + 8] for leaf in below])
        nodes, under = up, above
    return nodes[0], proofs


@pytest.mark.parametrize("count, langs", [(700, 11), (64, 1), (1, 1), (9, 3)])
def test_manifest_proves_every_row(spark, count, langs):
    rng = random.Random(count)
    names = [None, "", "é", "z", *[f"l{i}" for i in range(langs)]][:langs]
    # One language holds most rows.
    rows = [(i * 3 % 2003 - 5, names[0 if rng.random() < 0.6 else rng.randrange(langs)], rng.choice([None, "", "Ünï", "text"])) for i in range(count)]

    def leaf(row):
        return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    groups = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {g: sorted(r for r in rows if r[1] == g) if g is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for g in groups}
    built = {g: _tree([leaf(r) for r in members]) for g, members in trees.items()}
    root, tops = _tree([built[g][0] for g in groups])
    want = {}
    for g, top in zip(groups, tops, strict=True):
        for row, proof in zip(trees[g], built[g][1], strict=True):
            path = proof + top
            want[row[0]] = (leaf(row), built[g][0], root, _h(*[s for left, right in path for s in left + right]), row[0] % 3 != 0)
    df = spark.createDataFrame(rows, "id long, group string, text string")
    own = record_digest(F.col("id"), F.col("group"), F.col("text"))
    leaves = df.select("id", "group", own.alias("leaf"), F.when(F.col("id") % 3 == 0, F.sha2(F.lit("forged"), 256)).alias("claimed"))
    got = prove_leaves(build_manifest(leaves)).select(
        "id", "leaf", "subroot", "root", proof_digest(F.col("proof")), F.col("root") == fold_proof(F.coalesce("claimed", "leaf"), F.col("proof"))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)


def test_manifest_of_odd_rows(spark):
    df = spark.createDataFrame([(1, "a", "x", None), (1, "a", "x", None), (None, "a", "y", None), (None, None, "z", None)],
                               "id long, group string, leaf string, claimed string")
    got = prove_leaves(build_manifest(df)).select("id", "leaf", (F.col("root") == fold_proof(F.col("leaf"), F.col("proof"))).alias("ok")).collect()
    assert sorted(r["leaf"] for r in got) == ["x", "x", "y", "z"] and all(r["ok"] for r in got)
    assert prove_leaves(build_manifest(df.limit(0))).count() == 0


def test_changed_copies_are_found(spark):
    rows = [(i, f"Text {i}", f"text {i}" if i % 4 == 0 else f"Text {i}") for i in range(30)] + [(30, None, None), (31, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaf string").withColumn("lang", F.lit("en"))
    got = verify_copies(docs, ("doc_id", "lang", "text"), {"text": "leaf"}).collect()
    assert {r["doc_id"]: r["verified"] for r in got} == {i: text == copy for i, text, copy in rows}


def test_text_statistics(spark):
    rows = _rows()
    want = []
    for d, text, *_ in rows:
        words, text = _words(text), text or ""
        lines = [line for line in text.split("\n") if _words(line)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        held = Counter(runs)
        covered = {i + j for i, run in enumerate(runs) if held[run] > 1 for j in range(3)}
        want.append((d, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)))
    got = text_statistics(spark.createDataFrame(rows, DOCS)).drop("lang", "source").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_unusual_texts_are_rejected(spark):
    rng = random.Random(5)

    def text(n, symbols=0):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n)]
        return " ".join(words + ["$#"] * symbols)
    # A third of one source is junk with symbols; another source has one text; one has no language.
    rows = [(i, text(rng.randint(60, 400), 80 * (i % 3 == 0 and i < 300)), "en" if i < 400 else None, "a" if i < 300 else "b", "?", 1) for i in range(520)]
    rows += [(600, text(90), "en", "alone", "?", 1), (601, text(49), "en", "a", "?", 1), (602, None, "en", "a", "?", 1), (603, "again and again " * 40, "en", "a", "?", 1)]
    got = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: not (i < 300 and i % 3 == 0 or i > 600) for i, *_ in rows}
    assert judge_quality(spark.createDataFrame([], DOCS)).count() == 0
