"""Tests for the five pipeline stages, individually and end to end, on a synthetic corpus."""

from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = corpus.generate_text(30, 25)
FOOTER = "Subscribe to the newsletter"


def write_input(spark, input_dir, rows):
    corpus.table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    items = corpus.table(
        spark, [(1, QUESTION), (None, None)], "item_id bigint, text string"
    )
    items.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    long_text = corpus.generate_text(31, 3_000, per_line=12)
    rows = [
        (n, f"{corpus.generate_text(100 + n, 80)}\n{FOOTER}", "en", "news", None)
        for n in range(5)
    ]
    rows += [
        (5, long_text, None, None, 0),
        (6, f"{long_text} ulul", "en", "blog", 0),
        (7, f"{corpus.generate_text(32, 60)} {QUESTION}", "en", "blog", 0),
        (None, corpus.generate_text(33, 70), "en", "blog", 0),
        rows[0],
        *[
            (10 + n, text, "en", "blog", 0)
            for n, text in enumerate(corpus.EDGE_CASE_TEXTS)
        ],
    ]
    input_dir = write_input(spark, tmp_path, rows)
    docs = original = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        stage(spark, docs, input_dir).write.parquet(f"{input_dir}/{name}")
        docs = spark.read.parquet(f"{input_dir}/{name}")
        results.append(docs.orderBy("doc_id").collect())

    filtered, stripped, deduplicated, decontaminated, mixed = results
    assert [row.doc_id for row in filtered] == [None, 0, 0, 1, 2, 3, 4, 5, 6, 7]
    assert [row.text for row in stripped] == [
        row.text.removesuffix(f"\n{FOOTER}") for row in filtered
    ]
    assert all(row.n_chars == len(row.text) and row.key == "extra" for row in stripped)
    assert [row.doc_id for row in deduplicated] == [None, 0, 1, 2, 3, 4, 5, 7]
    assert decontaminated == deduplicated[:-1]
    assert {row.doc_id for row in mixed} == {row.doc_id for row in decontaminated}
    n_words = [
        sum(len(row.text.split()) for row in result)
        for result in (mixed, decontaminated)
    ]
    assert n_words[0] == pytest.approx(1.5 * n_words[1], abs=2)
    corpus.assert_rows_equal(corpus_pipeline.run(spark, input_dir), mixed)


def test_each_stage_handles_unfiltered_input(spark, tmp_path):
    rows = [
        (*row, None, None, None)
        for row in corpus.with_edge_case_rows([corpus.generate_text(34, 60)])
    ]
    input_dir = write_input(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    row_counts = [
        len(stage(spark, docs, input_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts[:4] == [3, 14, 9, 14] and row_counts[4] >= 10


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input(spark, tmp_path, [])).count() == 0


def test_restart_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []
    failing_indices = set()

    def stub_stage(index, spark, docs, sf_dir):
        executed_stages.append(stage_names[index])
        filtered_df = docs.filter(F.col("doc_id") != index)
        failing_df = filtered_df.withColumn(
            "text", F.raise_error("stopped").cast("string")
        )
        return failing_df if index in failing_indices else filtered_df

    def restart():
        executed_stages.clear()
        result = corpus_pipeline.run_restartable(
            spark, input_dir, str(tmp_path / "stages")
        )
        return executed_stages, [row.rows for row in result.reports["funnel"]]

    def append_duplicate_rows(table):
        location = f"{input_dir}/{table}.parquet"
        spark.read.parquet(location).write.parquet(location, mode="append")

    stages = [
        (name, partial(stub_stage, index)) for index, name in enumerate(stage_names)
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    input_dir = write_input(
        spark, tmp_path, [(n, "text", "en", "news", 4) for n in range(5)]
    )
    failing_indices.add(2)
    with pytest.raises(PySparkException, match="stopped"):
        restart()
    failing_indices.clear()
    assert restart() == (stage_names[2:], [5, 4, 3, 2, 1, 0])
    assert restart() == ([], [5, 4, 3, 2, 1, 0])
    append_duplicate_rows("benchmark")
    assert restart() == (stage_names[3:], [5, 4, 3, 2, 1, 0])
    append_duplicate_rows("documents")
    assert restart() == (stage_names, [10, 8, 6, 4, 2, 0])
