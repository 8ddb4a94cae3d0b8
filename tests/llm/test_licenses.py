"""Tests for license scanning, checked against a brute-force phrase search."""

import random
import re

import pytest

from rigtally.llm import queries
from rigtally.llm.license_templates import NOTICES, LicenseTemplate
from rigtally.llm.licenses import scan_licenses
from tests.llm import corpus

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_markers(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def get_match_scores(spark, texts):
    rows = (
        scan_licenses(corpus.table(spark, enumerate(texts)), NOTICES)
        .orderBy("doc_id")
        .collect()
    )
    return [
        {m.label: m.score for m in sorted(r.matches, key=lambda m: m.score)}
        for r in rows
    ]


def test_markers_match_brute_force(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "CC-BY ",
        "cc ",
        "by_",
        "General\nPublic ",
        "LICENSE.",
        "all rights ",
        "reserved ",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(200)]
    texts.append(corpus.generate_text(7, 50_000) + " All rights reserved. " * 500)
    rows = corpus.with_edge_case_rows(texts)
    corpus.table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labelled = queries.license_labels(spark, str(tmp_path))
    corpus.assert_no_python_udfs(labelled)
    assert "Exchange" not in corpus.get_executed_plan(labelled)
    corpus.assert_rows_equal(
        labelled.drop("labels", "score"),
        [(n, *brute_force_markers(t)) for n, t in rows],
    )
    assert all(
        (r.labels, r.score) == (r.base_labels, r.n_base > 0) for r in labelled.collect()
    )


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{corpus.generate_text(8, 30)} {notice.text} {corpus.generate_text(9, 30)}"
        for notice in NOTICES
    ]
    results = get_match_scores(spark, [*texts, " ".join(texts)])
    assert {scores[notice.label] for notice, scores in zip(NOTICES, results)} == {1.0}
    assert set(results[-1]) == {notice.label for notice in NOTICES}


def test_fuzzy_match_requires_key_phrases_and_word_order(spark):
    reworded, other_license, other_version, scrambled = get_match_scores(
        spark,
        [
            "Apache License, Version 2.0, January 2004",
            "Released under the Zlib License",
            "This work is licensed under the GNU General Public License, version 3.",
            "MIT License the under released",
        ],
    )
    assert 0.3 < reworded["apache-2.0"] < 1
    assert (other_license, other_version, scrambled) == ({}, {"gpl-3.0": 1.0}, {})


def test_empty_table_and_empty_template(spark):
    assert scan_licenses(corpus.table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(corpus.table(spark, []), [LicenseTemplate("void", "...")])
