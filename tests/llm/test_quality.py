"""Test quality rules against a pure-Python reference implementation and SQL."""

import random
import re
from collections import Counter

import pytest

from rigtally.llm import queries, queries_sql
from rigtally.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm import corpus


def brute_force_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "# ", " \n"], k=n)) for n in range(60)
    ]
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        corpus.generate_text(2, 60_000, per_line=3),
    ]
    rows = corpus.with_edge_case_rows(texts)
    counts_df = assess_quality(corpus.table(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    corpus.assert_rows_equal(
        counts_df, [(doc_id, *brute_force_counts(text)) for doc_id, text in rows]
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = corpus.generate_text(3, 120, per_line=10)
    words = clean_text.split()
    lines = clean_text.split("\n")
    # Deliberately degraded variants of a synthetic text, keyed by the rule they violate.
    cases = {
        "": clean_text,
        "too_short": " ".join(words[:49]),
        "word_length": " ".join(
            word if word in corpus.COMMON_WORDS else word * 3 for word in words
        ),
        "symbols": " ".join(
            word if word in corpus.COMMON_WORDS else f"{word}#" for word in words
        ),
        "few_letters": " ".join(
            word if word in corpus.COMMON_WORDS else f"{word}1234567" for word in words
        ),
        "shouting": " ".join(
            word if word in corpus.COMMON_WORDS else word.upper() for word in words
        ),
        "few_stop_words": " ".join(
            word for word in words if word not in corpus.COMMON_WORDS
        ),
        "repeated_words": " ".join(words * 2),
        "repeated_lines": "\n".join(["-", " ".join(words), "-", "-", "-"]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    verdicts = assess_quality(
        corpus.table(spark, cases.items(), "doc_id string, text string")
    ).collect()
    assert {row.doc_id: ",".join(row.broken_rules) for row in verdicts} == {
        name: name for name in cases
    }
    assert [row.doc_id for row in verdicts if row.kept] == [""]


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        ([], [0, 1, 2, 3]),
        ([QualityRule("size", "n_words", at_least=1, at_most=2)], [1, 2]),
        ([QualityRule("ratio", "n_symbols", per="n_words", at_most=0.5)], [0, 2, 3]),
    ],
)
def test_bounds_are_inclusive_and_filtering_keeps_all_columns(spark, rules, kept):
    docs_df = corpus.table(spark, enumerate([None, "#", "# a", "a b c"]))
    corpus.assert_rows_equal(
        filter_by_quality(docs_df, rules),
        [row for row in docs_df.collect() if row.doc_id in kept],
    )


def test_verdicts_match_sql_without_python_udfs_or_shuffles(spark, ordinary):
    verdicts_df = queries.quality_verdicts(spark, ordinary)
    corpus.assert_no_python_udfs(verdicts_df)
    assert "Exchange" not in corpus.get_executed_plan(verdicts_df)
    corpus.assert_matches_sql(verdicts_df, ordinary, queries_sql.QUALITY_VERDICTS)


def test_agrees_with_human_labels(spark, ordinary):
    labels_df = queries.read(spark, ordinary, "labels")
    labeled_df = (
        queries.quality_verdicts(spark, ordinary)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    matches = [row.kept == bool(row.quality) for row in labeled_df.collect()]
    assert sum(matches) > 0.98 * len(matches)


def test_empty_table(spark):
    empty_df = corpus.table(spark, [])
    assert assess_quality(empty_df).count() == filter_by_quality(empty_df).count() == 0
