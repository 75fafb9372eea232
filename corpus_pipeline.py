"""Turns raw documents into a training mix, stage by stage.

Each stage takes the documents that the stage before it kept, as (spark, docs,
tables_dir), and returns those that it keeps, with the columns of `docs`. The last
returns the mix, with a document once for each time that it is to be read.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.common import shared_folder
from riffle.llm.decontaminate import without_contaminated
from riffle.llm.jaccard_join import similar_groups
from riffle.llm.line_dedup import drop_shared_lines
from riffle.llm.mixing import mix_sources, take_copies
from riffle.llm.toxicity import score_toxicity, train_toxicity
from riffle.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """docs but for those with one of the ids; rows without an id stay."""
    return docs.join(ids.toDF("_gone"), docs["doc_id"] == F.col("_gone"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a model trained on the labelled ones finds toxic."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return without(docs, score_toxicity(docs, model).where("predicted = 1").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines that many documents share out of the texts; `n_chars` follows."""
    kept = drop_shared_lines(docs.select(*docs.columns)).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = similar_groups(docs)
    return without(docs, groups.where("component_id < doc_id").select("doc_id"))


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source's documents as often as its share of the mix asks for."""
    return take_copies(docs, mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the stored documents. Each stage's result is written to
    a new folder in the shared checkpoint folder and read again by the next. The folder
    may be deleted once the mix has been read."""
    folder = posixpath.join(shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
