"""The whole chain of text stages, on generated folders of tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from telcolake.llm.common import stored
from telcolake.sources.tables import read_table, table_path


def _folder(spark, scratch, docs, labels):
    docs.write.parquet(table_path(scratch, "documents"))
    labels.write.parquet(table_path(scratch, "labels"))
    return scratch


def test_stages_keep_clean_documents_and_pack_the_rest_without_gaps(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    good = docs.join(read_table(spark, sf0001, "labels").filter("quality = 1 AND toxic = 0"), "doc_id").select("doc_id")
    columns, left = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stored(stage(spark, left, sf0001), "test-stage")
        assert left.columns == columns
    assert good.join(left, "doc_id").count() > 0.9 * good.count()
    filled: dict = {}
    for r in stored(corpus_pipeline.pack_sequences(spark, left, sf0001), "test-stage").collect():
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in map(sorted, filled.values()):
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048


@pytest.mark.parametrize("rows", ["all", "none"])
def test_odd_and_empty_tables_pass_through(spark, scratch, odd_docs, rows):
    docs = odd_docs if rows == "all" else odd_docs.filter("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    packed = corpus_pipeline.run(spark, _folder(spark, scratch, docs, labels))
    assert (packed.count() > 0) == (rows == "all")
