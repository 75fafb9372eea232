"""Removes lines that many documents share, such as banners and licence notes.

Lines are exploded, normalised and hashed; a hash found in enough documents loses
its lines everywhere but in the document with the largest id. Texts are put
together again by line position.

Two 64-bit hashes stand for a line, so that different lines do not meet even in
very large corpora. Only hashes and positions are shuffled with the lines; a text
moves once, when its dropped positions are joined to it. A line that a third of
all documents hold is pre-aggregated before the shuffle and, in the join, split
by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.common import WHITE_SPACE, ascii_lower, with_columns


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with shared lines taken out of `text_col`, plus `n_lines` (before) and `n_dropped`.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased. Keys of at least `min_chars` characters in at least `min_docs`
    documents lose their lines except in the largest `id_col` that holds them;
    repeats inside that document stay. A null text counts as one empty line and
    stays null. Rows without an id keep all lines and do not count as documents;
    rows with the same id count as one. Input columns named like an added one are
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows that repeat an id are told apart by their text.
    row_key = F.xxhash64(F.col(text_col))
    key = ascii_lower(F.btrim(F.col("_line"), F.lit(WHITE_SPACE)))
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("_doc"), row_key.alias("_row"),
                     F.posexplode_outer(F.split(text, "\n")).alias("_pos", "_line"))
             .select("_doc", "_row", "_pos", key.alias("_key"))
             .where(F.char_length("_key") >= min_chars)
             .select("_doc", "_row", "_pos", F.xxhash64("_key").alias("_h1"),
                     F.xxhash64(F.lit(1), "_key").alias("_h2")))
    shared = (lines.groupBy("_h1", "_h2")
              .agg(F.count_distinct("_doc").alias("_n"), F.max("_doc").alias("_last"))
              .where(F.col("_n") >= min_docs).select("_h1", "_h2", "_last"))
    dropped = (lines.join(shared, ["_h1", "_h2"]).where(F.col("_doc") != F.col("_last"))
               .groupBy("_doc", "_row").agg(F.collect_set("_pos").alias("_gone")))
    joined = docs.withColumn("_key", row_key).join(
        dropped, (F.col(id_col) == F.col("_doc")) & (F.col("_key") == F.col("_row")), "left")
    parts = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_gone"))
    rebuilt = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    return with_columns(joined, {
        text_col: F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(rebuilt),
        "n_lines": F.size(parts).cast("long"),
        "n_dropped": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
    }, docs.columns)
