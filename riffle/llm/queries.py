"""The corpus operators applied to the stored tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.common import sha256_hex
from riffle.llm.decontaminate import contaminated
from riffle.llm.embedding_dedup import near_vectors
from riffle.llm.filter_audit import audit_filters, flag_documents
from riffle.llm.jaccard_join import similar_groups
from riffle.llm.language import label_languages, train_language_model
from riffle.llm.line_dedup import drop_shared_lines
from riffle.llm.mixing import mix_sources
from riffle.llm.passage_dedup import drop_repeated_passages
from riffle.llm.quality_outliers import judge_quality
from riffle.llm.token_count import count_tokens
from riffle.llm.toxicity import score_toxicity, train_toxicity
from riffle.tables import read_table


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and the digest of the text that is left, per document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 2,048 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document. One document in four is held out of the
    learning, by a checksum of its id, to measure accuracy on."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = train_language_model(docs.where(~F.col("held_out")))
    return label_languages(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document. One document in five is held out of the
    training, by a checksum of its id, to measure the scores on."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = docs.select("doc_id", "text").join(read_table(spark, tables_dir, "labels").select("doc_id", "toxic"), "doc_id")
    model = train_toxicity(labelled.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates: five-word shingles, similarity 0.8 or more."""
    return similar_groups(read_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words before and removed, and the digest of the words that are left, per document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", sha256_hex(F.col("text")).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return audit_filters(flag_documents(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels"))


def writing_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document's writing, and whether it is kept beside others of its language and source."""
    return judge_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
