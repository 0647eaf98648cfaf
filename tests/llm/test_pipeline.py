"""Stages of the corpus pipeline on made-up documents whose ids are null or repeat."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from cabgrid.llm.batches import BATCH_BYTES, small_table
from tests.llm.test_operators import prose

DOCS = "doc_id long, text string"


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_near_duplicates_leave_one_row_of_each_group(spark):
    a, b, c, d = (prose(i, 60) for i in range(4))
    docs = spark.createDataFrame([(7, a), (3, a), (3, a), (None, a), (None, b), (None, b), (3, c), (5, d)], DOCS).repartition(3)
    assert left(corpus_pipeline.keep_one_of_each(spark, docs, "")) == sorted([(3, a), (None, b), (3, c), (5, d)], key=str)


def test_benchmark_leaks_go_by_row(spark, scratch):
    items = [(i, prose(500 + i, 40)) for i in range(30)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean, leak = prose(1, 80), items[4][1]
    docs = spark.createDataFrame([(None, clean), (None, leak), (1, clean), (1, leak)], DOCS)
    assert left(corpus_pipeline.keep_unseen(spark, docs, scratch)) == sorted([(None, clean), (1, clean)], key=str)


def test_rejected_quality_goes_by_row(spark, scratch):
    """Shouted text is bad here."""
    good, bad = [prose(i, 80) for i in range(300)], [prose(i, 80).upper() + "!!" for i in range(300)]
    spark.createDataFrame([(i, int(i % 2)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = [(i, (bad, good)[i % 2][i]) for i in range(300)]
    odd = [(None, good[0]), (None, bad[1]), (1000, good[2]), (1000, bad[3])]
    got = left(corpus_pipeline.keep_good(spark, spark.createDataFrame(docs + odd, DOCS), scratch))
    assert [r for r in got if r[0] in (None, 1000)] == sorted([odd[0], odd[2]], key=str)


def test_tasks_get_a_few_megabytes_of_texts_at_once(spark, scratch, monkeypatch):
    """Here every row of a larger batch counts as found, so it would be dropped."""

    def large(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0) if batch.nbytes > 6 << 20 else pa.array([], pa.int64())], ["doc_id"])

    monkeypatch.setattr(corpus_pipeline.decontaminate, "find_benchmark_items", lambda rows, items, id_col: rows.select(id_col, "text").mapInArrow(large, "doc_id long"))
    spark.createDataFrame([(1, "a")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, before = spark.range(12).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text").coalesce(1), spark.conf.get(BATCH_BYTES)
    assert corpus_pipeline.keep_unseen(spark, docs, scratch).count() == 12
    assert spark.conf.get(BATCH_BYTES) == before


def test_small_tables_need_no_python_worker(spark):
    rows = [(None, 1, 2.0), ("é", None, 0.5)]
    table = small_table(spark, rows, "of string, number long, share double")
    assert [tuple(r) for r in table.collect()] == rows
    assert table.dtypes == [("of", "string"), ("number", "bigint"), ("share", "double")]
    assert "Python" not in table._jdf.queryExecution().toRdd().toDebugString()
    assert [tuple(r) for r in small_table(spark, [(None, 1)], "of string, number int").collect()] == [(None, 1)]
    assert small_table(spark, [], "of string").columns == ["of"]
