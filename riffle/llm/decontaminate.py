"""Finds documents that hold passages of benchmark items, substituted words included.

A spaced seed is a hash of the words at some fixed places, so changes between those places
do not matter. Each length of passage has a few such masks, chosen so that wherever a fifth of
the words are changed, one mask meets unchanged words only. Seeds of benchmark items and of
documents are joined by hash. Around each hit the two texts are laid side by side, and the
passage that agrees best counts. Masks have six words, so common phrases alone hit nothing.

Documents' seeds are never shuffled: the benchmark's seeds go to the tasks, in
blocks of at most BLOCK_SEEDS rows, whatever the benchmark's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 5
CONTEXT = 20
# From this many words on, the places that the masks of a passage look at. They serve
# passages up to the next length; shorter ones must stand word for word.
MASKS = {
    12: [(0, 1, 3, 5, 6, 7), (0, 1, 2, 6, 8, 9), (0, 2, 3, 4, 8, 10)],
    15: [(0, 1, 3, 4, 5, 6), (0, 1, 2, 6, 9, 10), (0, 1, 5, 7, 9, 10)],
    20: [(0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 8, 9), (0, 3, 4, 5, 10, 14)],
}
# Words laid side by side. They begin at a multiple of CONTEXT, so that the hits of one
# passage mostly share them, and hold every passage around the hit.
BESIDE = 3 * CONTEXT
BLOCK_SEEDS = 2_000_000


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits: case and punctuation do not matter."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")


def masks_for(size: int) -> list[tuple[int, ...]]:
    """Places that the seeds of a passage of `size` words look at."""
    return MASKS[max(n for n in MASKS if n <= size)] if size >= min(MASKS) else [tuple(range(size))]


def _seeds(texts: DataFrame, words_col: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """texts with a row for each place and mask: `_at`, `_mask` and `_seed`, a hash of the words
    that the mask meets. Near the end of a text it meets fewer, and the seed is of no use."""
    # Words are hashed once per text, and seeds made after the first explosion, where Spark
    # compiles them. The outer forms spare a filter that would compute the arrays again.
    places = (texts.withColumn("_hashes", F.transform(words_col, lambda w: F.xxhash64(w)))
              .select("*", F.posexplode_outer("_hashes").alias("_at", "_hash")))
    seeds = [F.xxhash64(F.lit(number), *[F.get("_hashes", F.col("_at") + j) for j in mask]) for number, mask in enumerate(masks)]
    return places.select(*texts.columns, "_at", F.posexplode_outer(F.array(*seeds)).alias("_mask", "_seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_agreement: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document with a benchmark passage: doc_id, item_ids (sorted), n_items, best_agreement.

    A passage is CONTEXT following words of an item, or the whole item if it is
    shorter, of which at least `min_agreement` (0.8 or more) stand at the same places in
    the document. Items of 5 to 11 words must stand whole and unchanged; those of fewer are
    phrases that anyone writes and match nothing, as do null and empty texts. Rows that
    share an id count as one document.
    """
    size = F.size("item_words")
    items = (benchmark.select(F.col(item_col).alias("item_id"), plain_words(F.col(item_text_col)).alias("item_words"))
             .where(size >= SHORTEST).dropDuplicates()
             .withColumn("passage_size", F.least(size, F.lit(CONTEXT))))
    sizes = sorted(r["passage_size"] for r in items.select("passage_size").distinct().collect()) or [CONTEXT]
    masks = sorted({mask for n in sizes for mask in masks_for(n)})
    # The masks of each passage size, as a list of their numbers, and the words that each mask spans.
    own = F.lit([[masks.index(m) for m in masks_for(n)] for n in range(1, CONTEXT + 1) if n in sizes])
    spans = F.lit([mask[-1] + 1 for mask in masks])
    end = F.col("_at") + F.get(spans, F.col("_mask"))
    first = F.greatest(F.lit(0), end - F.col("passage_size"))
    seeds = (_seeds(items, "item_words", masks).where(end <= size)
             .where(F.array_contains(F.get(own, F.array_position(F.lit(sizes), F.col("passage_size")).cast("int") - 1), F.col("_mask")))
             .select("_seed", "item_id", F.col("_at").alias("item_at"), (first - first % CONTEXT).alias("_from")))
    blocks = max(1, -(-seeds.count() // BLOCK_SEEDS))
    tokens = docs.select(F.col(id_col).alias("doc_id"), plain_words(F.col(text_col)).alias("_words"))
    places = _seeds(tokens, "_words", masks).withColumnRenamed("_at", "doc_at")
    hits = reduce(DataFrame.unionByName, [
        _hits(places, seeds.where(F.pmod("_seed", F.lit(blocks)) == b)) for b in range(blocks)])
    same = F.transform(F.arrays_zip(F.col("_beside").alias("a"), F.col("_passages").alias("b")),
                       lambda p: F.when(p["a"] == p["b"], 1).otherwise(0))

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda n, flag: n + flag)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("_passages") - F.col("passage_size") + 1),
                                   lambda at: total(F.slice("_same", at, F.col("passage_size")))))
    needed = F.when(F.col("passage_size") < min(MASKS), 1.0).otherwise(min_agreement)
    enough = total(F.col("_same")) / F.col("passage_size") >= needed
    checked = (hits.join(items, hits["item_id"].eqNullSafe(items["item_id"]))
               .select("doc_id", hits["item_id"], "_beside", "passage_size",
                       F.slice("item_words", F.col("_from") + 1, BESIDE).alias("_passages"))
               .withColumn("_same", same)
               .withColumn("_agreement", F.when(enough, best / F.col("passage_size"))))
    return (checked.where(F.col("_agreement") >= needed)
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"),
                                   F.max("_agreement").alias("best_agreement"))
            .withColumn("n_items", F.size("item_ids")))


def _hits(places: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seed hits with the document's words beside the item's words around the hit."""
    # Where the item's words would begin before the document, leave their places empty.
    missing = F.greatest(F.lit(0), -F.col("_doc_from"))
    beside = F.concat(F.array_repeat(F.lit("").cast("string"), missing),
                      F.slice("_words", F.greatest(F.lit(0), F.col("_doc_from")) + 1,
                              F.greatest(F.lit(0), F.lit(BESIDE) - missing)))
    return (places.join(F.broadcast(seeds), "_seed")
            .withColumn("_doc_from", F.col("doc_at") - F.col("item_at") + F.col("_from"))
            .select("doc_id", "item_id", "_from", beside.alias("_beside")).dropDuplicates())


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """docs without the documents that hold a benchmark passage; all columns stay as they are."""
    found = contaminated(docs, benchmark, id_col=id_col, **options).select(F.col("doc_id").alias("_found"))
    return docs.join(found, docs[id_col].eqNullSafe(found["_found"]), "left_anti")
