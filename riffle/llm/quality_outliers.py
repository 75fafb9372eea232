"""Rejects documents whose writing is far from what is usual in their language and source.

Each text gives a few statistics, each brought to a scale on which usual texts spread
evenly. For every language and source the centre and spread of these vectors are estimated
from the part of the documents that lies closest together, the minimum covariance
determinant, so that junk does not shift them. Documents far from the centre, by
Mahalanobis distance, are rejected.

The estimate starts from several guesses. Each is improved by concentration steps: measure
all documents' distances, keep the nearest share, estimate again. A step is one aggregation by
distance band, whose sums are merged in the map tasks, so a source with most of the rows is as
cheap as many small ones. The guess with the smallest determinant is taken.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.functions.rows import with_columns_once
from riffle.llm.common import WHITE_SPACE, once, stored, words

# Median of the squared distances of four-dimensional normal data, and the square that one
# document in 100,000 of such data exceeds.
CHI2_MEDIAN, CHI2_LIMIT = 3.357, 28.47
# The measures, with the smallest spread that counts as unusual. Most texts have no symbols or
# repeats at all, and their measured spread would be 0.
MEASURES = {"word_length": 0.05, "symbols": 0.08, "repeated_lines": 0.08, "repeated_words": 0.08}
GUESSES = 3
BANDS = 24  # distance bands per doubling


def _repeated_words(found: Column, length: int = 3) -> Column:
    """Words inside runs of `length` words that the text holds at least twice."""
    starts = F.sequence(F.lit(0), F.size(found) - length)
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + j) for j in range(length)]))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        again = once(placed, lambda r: F.filter(r, lambda x, i: (F.get(r, i - 1)["h"] == x["h"]) | (F.get(r, i + 1)["h"] == x["h"])))
        begin = F.struct(F.lit(-length).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(F.transform(again, lambda x: x["at"])), begin, lambda s, at: F.struct(
            at.alias("last"), (s["n"] + F.least(F.lit(length), at - s["last"])).alias("n")), lambda s: s["n"])
    # Most texts repeat nothing, which is quicker to see than where they do.
    counted = once(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(found) > length, counted).otherwise(0)


def text_statistics(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """`keep` and, for each text: n_words, word_chars (characters in words), n_symbols (of
    `#*$%&|<>`), n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (in runs of three words found twice or more). All are 0 for null and empty texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    of_words = once(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    rows = with_columns_once(docs, list(keep), [
        of_words.alias("_w"), F.octet_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        once(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")])
    return rows.select(*keep, "_w.n_words", "_w.word_chars", "n_symbols", "n_dup_lines", "_w.n_repeat_words")


def measures() -> list[Column]:
    """The statistics as shares of the text, on scales that even out their spread."""
    length = F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1)))
    # A text counts as a hundred words longer, so that one repeated line does not condemn a short one.
    shares = [length, *[F.sqrt(F.col(c) / (F.col("n_words") + 100)) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")]]
    return [share.alias(name) for share, name in zip(shares, MEASURES, strict=True)]


@dataclass
class _Layout:
    """Names of the columns that hold a centre and the lower triangle of a covariance's root."""

    names: list[str]

    def pairs(self) -> list[tuple[int, int]]:
        return [(i, j) for i in range(len(self.names)) for j in range(i + 1)]

    def distance(self) -> Column:
        """Squared Mahalanobis distance of a row that carries its group's `centre` and `root`."""
        solved: list[Column] = []
        at = {pair: k for k, pair in enumerate(self.pairs())}
        for i, name in enumerate(self.names):
            rest = F.col(name) - F.get("centre", F.lit(i))
            for j in range(i):
                rest = rest - F.get("root", F.lit(at[i, j])) * solved[j]
            solved.append(rest / F.get("root", F.lit(at[i, i])))
        return sum((z * z for z in solved[1:]), solved[0] * solved[0])

    def estimates(self, sums: DataFrame, keys: list[str], floors: list[float]) -> DataFrame:
        """(keys, centre, root, size) from sums of the measures `s` and of their products `p`."""
        n = F.col("n")
        rows = sums.select(*keys, F.array(*[F.get("s", F.lit(i)) / n for i in range(len(self.names))]).alias("centre"), "p", "n")
        for k, (i, j) in enumerate(self.pairs()):
            # Cholesky's root, one column after the other so that each is computed once.
            value = F.get("p", F.lit(k)) / n - F.get("centre", F.lit(i)) * F.get("centre", F.lit(j))
            for m in range(j):
                value = value - F.col(f"_{i}_{m}") * F.col(f"_{j}_{m}")
            if i == j:
                value = F.sqrt(F.greatest(value, F.lit(0.0)) + floors[i] ** 2)
            else:
                value = value / F.col(f"_{j}_{j}")
            rows = rows.withColumn(f"_{i}_{j}", value)
        size = sum((F.log(f"_{i}_{i}") for i in range(1, len(self.names))), F.log("_0_0"))
        return rows.select(*keys, "centre", F.array(*[f"_{i}_{j}" for i, j in self.pairs()]).alias("root"), size.alias("size"))


def _nearest(rows: DataFrame, keys: list[str], distance: Column, share: float, layout: _Layout) -> DataFrame:
    """Sums over the `share` of each group's rows with the smallest distance, up to a narrow band."""
    values = [F.col(name) for name in layout.names]
    band = F.floor(F.log2(distance + 1e-6) * BANDS)
    sums = [F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(values)],
            *[F.sum(values[i] * values[j]).alias(f"p{i}_{j}") for i, j in layout.pairs()]]
    bands = rows.groupBy(*keys, band.alias("_band")).agg(*sums)
    before = F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    near = (bands.withColumn("_before", before).withColumn("_all", F.sum("n").over(Window.partitionBy(*keys)))
            .where(F.col("_before") < F.ceil(F.col("_all") * share)))
    return near.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.array(*[F.sum(f"s{i}") for i in range(len(values))]).alias("s"),
        F.array(*[F.sum(f"p{i}_{j}") for i, j in layout.pairs()]).alias("p"))


def _beside(rows: DataFrame, groups: DataFrame, keys: list[str], most: int = 50_000) -> DataFrame:
    """Rows with their group's columns. Few groups go to the rows; many are joined by key."""
    return rows.join(F.broadcast(groups) if groups.count() <= most else groups, keys)


def robust_estimates(rows: DataFrame, keys: list[str], floors: dict[str, float], share: float = 0.5,
                     max_steps: int = 10) -> DataFrame:
    """(keys, centre, root) of the minimum covariance determinant of each group of rows.

    `floors` names the measures and the smallest spread of each. The guesses order the rows by how
    far they are from the medians: in all measures together, in their sum, and in the farthest one.
    """
    layout, least = _Layout(list(floors)), list(floors.values())
    middle = stored(rows.groupBy(*keys).agg(*[F.percentile_approx(c, 0.5, 1000).alias(f"_m_{c}") for c in floors]))
    off = [F.abs(F.col(c) - F.col(f"_m_{c}")) for c in floors]
    spread = stored(_beside(rows, middle, keys).groupBy(*keys).agg(
        *[F.first(f"_m_{c}").alias(f"_m_{c}") for c in floors],
        *[(1.4826 * F.percentile_approx(o, 0.5, 1000) + floor).alias(f"_d_{c}") for o, (c, floor) in zip(off, floors.items(), strict=True)]))
    far = [o / F.col(f"_d_{c}") for o, c in zip(off, floors, strict=True)]
    norms = [sum((z * z for z in far[1:]), far[0] * far[0]), sum(far[1:], far[0]), F.greatest(*far)]
    guessed = (_beside(rows, spread, keys).select(*keys, *floors, F.posexplode(F.array(*norms)).alias("guess", "_norm")))
    keyed = [*keys, "guess"]
    now = stored(layout.estimates(_nearest(guessed, keyed, F.col("_norm"), share, layout), keyed, least))
    tried = rows.select(*keys, *floors, F.explode(F.sequence(F.lit(0), F.lit(GUESSES - 1))).alias("guess"))
    for _ in range(max_steps):
        near = _nearest(_beside(tried, now, keyed), keyed, layout.distance(), share, layout)
        following = layout.estimates(near, keyed, least)
        earlier = now.select(*keyed, F.col("size").alias("_earlier"))
        now = stored(following.join(earlier, keyed))
        if now.where(F.col("size") < F.col("_earlier") - 0.01).isEmpty():
            break
        now = now.drop("_earlier")
    best = F.min_by(F.struct("centre", "root"), F.struct("size", "guess")).alias("_best")
    return now.groupBy(*keys).agg(best).select(*keys, "_best.*")


def judge_quality(docs: DataFrame, min_group: int = 50) -> DataFrame:
    """The statistics of every row of docs (doc_id, text, lang, source), with base_failed and kept.

    A text fails the base rules with fewer than 50 words, or more than half of them in repeated
    runs. Of the others, those too far from their language and source are not kept. Sources with
    fewer than `min_group` such texts in a language are put together; where that is still too
    few to tell what is usual, all stay. Null languages and sources are values of their own.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(text_statistics(docs).withColumn("base_failed", base))
    sound = rows.where("NOT base_failed")
    sizes = sound.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("_n"))
    own = F.when(F.col("_n") >= min_group, F.xxhash64(F.lit(1), "lang", F.col("source").isNull(), "source"))
    sizes = sizes.withColumn("_group", F.coalesce(own, F.xxhash64(F.lit(2), "lang")))
    enough = F.sum("_n").over(Window.partitionBy("_group")) >= min_group
    groups = stored(sizes.withColumn("_enough", enough).select(
        F.struct("lang", "source").alias("_of"), F.when(F.col("_enough"), F.col("_group")).alias("_group")))
    placed = _beside(sound.withColumn("_of", F.struct("lang", "source")), groups, ["_of"]).drop("_of")
    measured = placed.where(F.col("_group").isNotNull()).select("_group", *measures())
    found = stored(robust_estimates(measured, ["_group"], MEASURES))
    distance = _Layout(list(MEASURES)).distance()
    middle = _beside(measured, found, ["_group"]).groupBy("_group").agg(F.percentile_approx(distance, 0.5, 1000).alias("_middle"))
    limits = stored(found.join(middle, "_group").withColumn(
        "_limit", CHI2_LIMIT * F.greatest(F.lit(1.0), F.col("_middle") / CHI2_MEDIAN)))
    judged = (placed.select("*", *measures()).join(F.broadcast(limits) if limits.count() <= 50_000 else limits, "_group", "left")
              .withColumn("kept", F.coalesce(distance <= F.col("_limit"), F.lit(True))))
    names = rows.columns
    return judged.select(*names, "kept").unionByName(rows.where("base_failed").withColumn("kept", F.lit(False)))
