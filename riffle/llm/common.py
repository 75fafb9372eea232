"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.session import configured_checkpoint_dir, trial_folder

# The six characters that separate words and are stripped from lines.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character kept. Text of one byte per
    character takes the faster `lower`, which gives the same there."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def words(text: Column) -> Column:
    """Array of the words between white space; empty for null or blank text."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare != "", F.split(bare, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it. Inside
    functions that run per array element, a plain expression is computed per element."""
    return F.get(F.transform(F.array(value), body), 0)


def sha256_hex(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def with_columns(df: DataFrame, columns: dict[str, Column], keep: list[str]) -> DataFrame:
    """`keep` from df and then `columns`; a new column replaces a kept one of its name."""
    new = {name.lower() for name in columns}
    return df.select(*[F.col(f"`{c}`") for c in keep if c.lower() not in new],
                     *[expr.alias(name) for name, expr in columns.items()])


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share. A local session that
    names none gets a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured_checkpoint_dir(spark) or trial_folder(spark))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """df computed once and kept in the shared checkpoint folder, so that later
    steps neither repeat the work nor lose it with an executor."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_sample(df: DataFrame, label_col: str, per_label: int, id_col: str) -> DataFrame:
    """About `per_label` rows of each label, picked by a hash of the id, so that
    reruns agree and the sample does not grow with df."""
    counts = {row[0]: row[1] for row in df.groupBy(label_col).count().collect()}
    place = F.pmod(F.xxhash64(F.lit(5), F.col(id_col)), F.lit(1_000_000))
    wanted = F.lit(False)
    for label, rows in counts.items():
        wanted = wanted | ((F.col(label_col) == F.lit(label)) & (place < F.lit(int(1_000_000 * min(1, per_label / rows)))))
    return df.where(wanted)
