"""The whole chain from raw documents to a training mix."""

from __future__ import annotations

import os

import corpus_pipeline
from riffle.tables import read_table


def _tables(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_drop_what_they_should(spark, scratch_dir):
    # Made-up texts: toxic ones, a copy, a benchmark item and a line that all share.
    def text(i, extra=""):
        return " ".join(f"w{(i * 37 + j * j) % 900}" for j in range(60)) + f" {extra}\nThe same banner line everywhere"
    docs = [(i, text(i, "zorgish" if i % 4 == 0 else ""), "en", "a", 1) for i in range(200)]
    docs += [(200, text(1), "en", "a", 1), (201, None, None, None, None), (202, " ".join(f"item{j}" for j in range(25)), "en", "b", 1)]
    _tables(spark, scratch_dir, docs, [(i, 1, int(i % 4 == 0)) for i in range(200)], [(1, " ".join(f"item{j}" for j in range(30)))])
    mix = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r["doc_id"] for r in mix}
    assert not kept & {*range(0, 200, 4), 200, 202}
    assert len(kept) > 100 and sum("banner" in r["text"] for r in mix if r["text"]) <= 2


def test_empty_tables(spark, scratch_dir):
    _tables(spark, scratch_dir, [], [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_stages_keep_the_columns(spark, data_root):
    odd = os.path.join(data_root, "odd")
    docs = read_table(spark, odd, "documents").limit(60)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns
