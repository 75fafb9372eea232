"""Audits how filters of a corpus interact: what each removes in every order of applying them.

Documents are first counted by which filters they fail. There are few such cells,
whatever the corpus' size: two to the number of filters in each part. Each cell then
walks through all orders at once, with SQL's array functions, and leaves one tally for
each order and step. A part's tallies are those of its cells, added element by element.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.functions.rows import with_columns_once
from riffle.llm.common import once, words

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
TALLY = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">"


def text_failures(text: Column) -> list[Column]:
    """Which of four rules a text breaks; null counts as empty. A: under 200 words. B: fewer than
    half of the words differ. C: over 2 % capitals (A-Z). D: holds one of `#$%&*|`."""
    text = F.coalesce(text, F.lit(""))
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    sizes = once(words(text), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("different")))
    return [once(sizes, lambda n: F.struct((n["all"] < 200).alias("A"), (100 * n["different"] < 50 * n["all"]).alias("B"))).alias("_words"),
            (100 * capitals > 2 * F.char_length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D")]


def flag_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(doc_id, part, A, B, C, D, E) for every row of docs: the four rules of `text_failures`, and
    E for a text that also stands under a smaller id. Null texts are empty ones. Rows without
    an id are neither copies nor originals; rows that share text and smallest id are all originals.

    A hot text costs no more than others: ids are compared by joining each text's smallest
    id back on text and id together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = [F.xxhash64(text).alias("_h1"), F.xxhash64(F.lit(1), text).alias("_h2")]
    kept = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       F.col(text_col).alias("_text"))
    text = F.coalesce("_text", F.lit(""))
    first = (docs.select(F.col(id_col).alias("doc_id"), *keys).groupBy("_h1", "_h2").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("_first", F.lit(True)))
    rows = with_columns_once(kept, ["doc_id", "part"], [
        *text_failures(F.col("_text")), F.xxhash64(text).alias("_h1"), F.xxhash64(F.lit(1), text).alias("_h2")])
    return rows.join(first, ["doc_id", "_h1", "_h2"], "left").select(
        "doc_id", "part", "_words.A", "_words.B", "C", "D", (F.col("doc_id").isNotNull() & F.col("_first").isNull()).alias("E"))


def _walk(order: Column, cell: Column) -> Column:
    """One tally for each step of an order, for the documents of a cell. `order` lists the
    filters' bits; a document leaves at the first filter that it fails."""
    def step(state: Column, bit: Column) -> Column:
        fails = cell["failed"].bitwiseAND(bit) != 0
        here, none = state["left"] & fails, F.lit(0).cast("long")
        tally = F.struct(F.when(state["left"] & ~fails, cell["n"]).otherwise(none), F.when(here, cell["n"]).otherwise(none),
                         F.when(~state["left"] & fails, cell["n"]).otherwise(none),
                         F.when(cell["failed"] == bit, cell["n"]).otherwise(none),
                         F.when(here, cell["good"]).otherwise(none), F.when(here, cell["toxic"]).otherwise(none)).cast(TALLY)
        return F.struct((state["left"] & ~fails).alias("left"), F.concat(state["steps"], F.array(tally)).alias("steps"))
    start = F.struct(F.lit(True).alias("left"), F.array().cast(f"array<{TALLY}>").alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(*[(x[c] + y[c]).alias(c) for c in COUNTS]))


def audit_filters(flagged: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """(part, filter_order, step, the COUNTS, shapley) for every part, order and step.

    `flagged` has doc_id, part and a boolean column per filter, named by a letter; true
    means that the document fails. `labels` has doc_id, quality and toxic; a document with
    several label rows is good or toxic if one of them says so, one without is neither.

    kept: documents left after the step; removed: those that leave at it; redundant: those that
    fail its filter but left earlier; unique_fails: those that fail its filter only; good_lost,
    toxic_lost: removed ones labelled so; shapley: removed by the step's filter, over all orders.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("_good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("_toxic"))
    failed = reduce(Column.__add__, [F.when(F.col(f), 1 << bit).otherwise(0) for bit, f in enumerate(filters)])
    cells = (flagged.select("doc_id", "part", failed.alias("failed")).join(marks, "doc_id", "left")
             .groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_good"), F.lit(0)).alias("good"),
                                            F.coalesce(F.sum("_toxic"), F.lit(0)).alias("toxic")))
    orders = list(permutations(range(len(filters))))
    bits = F.lit([[1 << bit for bit in order] for order in orders])
    names = F.lit(["".join(filters[bit] for bit in order) for order in orders])
    cell = F.struct("failed", "n", "good", "toxic")
    tallies = cells.select("part", once(cell, lambda c: F.flatten(F.transform(bits, lambda order: _walk(order, c)))).alias("_tallies"))
    zeros = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS]), len(orders) * len(filters))
    summed = tallies.groupBy("part").agg(F.aggregate(F.collect_list("_tallies"), zeros, _add).alias("_tallies"))
    at = F.col("_at")
    rows = (summed.select("part", F.posexplode("_tallies").alias("_at", "_tally"))
            .select("part", F.get(names, F.floor(at / len(filters)).cast("int")).alias("filter_order"),
                    (at % len(filters) + 1).alias("step"), "_tally.*"))
    of_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(of_filter))
