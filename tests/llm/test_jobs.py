"""Tests for the corpus jobs and their CLI."""

from collections import Counter
from functools import partial

import pytest

from rigtally.llm import jobs, queries
from rigtally.llm.__main__ import main
from rigtally.session import run_together
from tests.llm import corpus


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_every_query_writes_output_and_reports_summary(spark, small, output_dir):
    tasks = {
        query: partial(
            jobs.store_query, spark, query, small, f"{output_dir}/{query.__name__}"
        )
        for query in jobs.SUMMARIES
    }
    results = run_together(spark, tasks)
    for result in results.values():
        assert (
            sum(row.rows for row in result.reports["summary"])
            >= result.table.count()
            > 0
        )

    (mix_summary,) = results[queries.source_mix].reports["summary"]
    assert mix_summary.taken == pytest.approx(1.5 * mix_summary.words, rel=0.001)
    quality_result = results[queries.quality_verdicts]
    failed_rules = [
        rule
        for row in quality_result.table.collect()
        for rule in row.broken_rules.split(",")
    ]
    assert dict(quality_result.reports["summary"]) == Counter(failed_rules)


def test_saved_model_predicts_languages_for_another_corpus(
    spark, small, ordinary, tmp_path, output_dir
):
    docs = queries.read(spark, ordinary, "documents")
    model_dir = str(tmp_path / "model")
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    main(["train_languages", "--input", small, "--model", model_dir])
    path_args = ["--input", str(tmp_path), "--model", model_dir, "--output", output_dir]
    main(["identify_languages", *path_args])
    correct_predictions = (
        spark.read.parquet(output_dir).join(docs, "doc_id").filter("lang = lang_pred")
    )
    assert correct_predictions.count() > 0.9 * docs.count()


def test_training_without_labels_fails_and_saves_no_model(spark, tmp_path):
    docs = corpus.table(
        spark, [(1, "text", None)], "doc_id bigint, text string, lang string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="No document"):
        jobs.train_languages(spark, str(tmp_path), str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()


def test_rejects_existing_output_dir_before_reading_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "near_duplicates",
                "--input",
                str(tmp_path / "missing"),
                "--output",
                str(tmp_path),
            ]
        )
    assert "exists already" in capsys.readouterr().err
