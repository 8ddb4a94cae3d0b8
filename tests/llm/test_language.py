"""Tests for language identification, evaluated on held-out texts."""

import zlib

import numpy as np
import pytest

from rigtally.llm import language, queries
from rigtally.llm.language import TrainingSettings, train
from tests.llm import corpus

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Three synthetic languages; the first two share most of their syllables.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "ne"],
    "bb": ["ka", "to", "mi", "ru", "sho"],
    "cc": ["жи", "ла", "во", "ны", "ск"],
}


def make_labelled_samples(start_id, count, n_words):
    languages = list(SYLLABLES)
    return [
        (
            n,
            corpus.generate_text(n, n_words, None, SYLLABLES[languages[n % 3]], ["x"]),
            languages[n % 3],
        )
        for n in range(start_id, start_id + count)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [(None, None, "aa"), (1, "123", "dd"), (2, "unlabelled", None)]
    return corpus.table(
        spark,
        [
            *make_labelled_samples(0, 1500, 2),
            *make_labelled_samples(0, 3, 2) * 50,
            *edge_cases,
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train(labelled)


def test_held_out_accuracy_on_sample_corpus(spark, ordinary):
    labels = dict(
        queries.read(spark, ordinary, "documents").select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, ordinary).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_scores_are_calibrated(model):
    held_out = make_labelled_samples(5000, 900, 2)
    predictions, scores = zip(*[model.identify(text) for _, text, _ in held_out])
    accuracy = np.mean(
        [prediction == row[2] for prediction, row in zip(predictions, held_out)]
    )
    assert 0.75 < accuracy < 0.97
    assert np.mean(scores) == pytest.approx(accuracy, abs=0.05)
    assert model.temperature != 1


def test_edge_case_rows(spark, model):
    mixed_language_text = (
        make_labelled_samples(0, 1, 30)[0][1]
        + " "
        + make_labelled_samples(2, 1, 200_000)[0][1]
    )
    rows = corpus.with_edge_case_rows(["12 34 ... 😀", mixed_language_text])
    predictions = model.predict(corpus.table(spark, rows))
    corpus.assert_rows_equal(
        predictions, [(n, *model.identify(text or "")) for n, text in rows]
    )
    assert model.languages == ("aa", "bb", "cc")
    assert model.identify(mixed_language_text)[0] == "cc"
    assert model.identify("") == model.identify("12 34 ... 😀") == ("und", 0.0)


def test_loads_latest_saved_model_unchanged(spark, model, output_dir):
    with pytest.raises(FileNotFoundError):
        language.load_model(spark, output_dir)
    for saved_model in (train(corpus.table(spark, [], LABELLED_SCHEMA)), model):
        language.save_model(spark, saved_model, output_dir)
        np.testing.assert_equal(
            vars(language.load_model(spark, output_dir)), vars(saved_model)
        )


def test_chunking_does_not_change_ngram_counts(monkeypatch):
    text = corpus.generate_text(14, 300)
    expected = language._count_ngrams(text)
    monkeypatch.setattr(language, "_STRETCH", 7)
    np.testing.assert_array_equal(language._count_ngrams(text), expected)


def test_partitioning_does_not_change_the_model(labelled, model):
    np.testing.assert_allclose(
        train(labelled.repartition(7)).weights, model.weights, atol=1e-4
    )


def test_l1_penalty_zeroes_weights(labelled, model):
    sparse_model = train(labelled, TrainingSettings(l1=1.0))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < 0.8 * np.count_nonzero(model.weights)
    )


def test_sample_size_is_capped(labelled):
    valid_docs = labelled.filter("lang in ('aa', 'bb', 'cc')")
    sample = language._sample_by_language(
        valid_docs, [1, 1, 1], tuple(SYLLABLES), TrainingSettings(sample_rows=50)
    )
    assert sample.count() == 50


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "a", "aa")], ("aa", 1.0))]
)
def test_empty_or_single_row_training_set(spark, rows, expected):
    trained_model = train(corpus.table(spark, rows, LABELLED_SCHEMA))
    corpus.assert_rows_equal(
        trained_model.predict(corpus.table(spark, [(5, "text")])), [(5, *expected)]
    )
    assert trained_model.predict(corpus.table(spark, [])).count() == 0
