"""Tests for verbatim and re-parameterised benchmark contamination. The questions are synthetic."""

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rigtally.llm import queries, templates
from rigtally.llm.decontamination import drop_contaminated, detect_contamination
from tests.llm import corpus

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} walks {} {} to meet {}, and then {} walks {} {} back with {}. How far does {} walk?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", 3, "km", "Bo", "Ana", 3, "km", "Bo", "Ana"
)
PASSAGE = corpus.generate_text(24, 60)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (7, PASSAGE),
    (None, "Why is wet sand darker?"),
    (4, "Yes"),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (6, None),
    (8, ""),
]


def brute_force_tokens(text):
    return re.findall(
        r"[^\W\d_]+|\d+(?:[.,]\d+)*|[$€£¥%°]", unicodedata.normalize("NFKC", text)
    )


@pytest.fixture(scope="module")
def hasher():
    return templates.WindowHasher(longest=8, min_literals=4)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("aZß1٣.,$€_ \n½ﬁ\u0301😀") | st.text()))
def test_batch_tokenization_matches_per_text_tokenization(hasher, texts):
    for text, template in zip(texts, hasher.read(texts), strict=True):
        tokens = brute_force_tokens(text)
        assert template.tokens.to_pylist() == tokens
        assert list(template.codes & 1) == [
            bool(templates.get_slot_type(token)) for token in tokens
        ]


def test_template_masks_names_numbers_and_units(hasher):
    original, variant = hasher.read(
        [
            "Then Ana paid $1,250.50 for twelve ＫＧ of TEA.",
            "then Bo paid €2 for 3 cups of tea",
        ]
    )
    assert list(original.codes) == list(variant.codes)
    tokens = original.tokens.to_pylist()
    masked_text = " ".join(
        templates.get_slot_type(token) or token.casefold() for token in tokens
    )
    assert masked_text == "then <name> paid <unit> <number> for <number> <unit> of tea"


def test_flags_and_drops_only_contaminated_documents(spark, as_if_large):
    words = PASSAGE.split()
    clean = (False, 0, None, 0.0, False)
    variant = QUESTION_TEMPLATE.format(
        "Li", "ten", "miles", "Omar", "Li", "ten", "miles", "Omar", "Li"
    )
    cases = {
        ORIGINAL_QUESTION: (True, 1, 1, 1.0, False),
        ORIGINAL_QUESTION.lower(): (True, 1, 1, 1.0, False),
        ORIGINAL_QUESTION.upper().replace(" ", "\n"): (True, 1, 1, 1.0, False),
        variant: (True, 1, 1, 1.0, True),
        QUESTION_TEMPLATE.format(
            "Li", 4, "miles", "Omar", "Eve", 9, "hours", "Max", "Zoe"
        ): clean,
        QUESTION_TEMPLATE.format("Li", 4, "km", "Li", "Li", 4, "km", "Li", "Li"): clean,
        " ".join([*words[:30], "inserted", *words[30:]]): (True, 2, 2, 1.0, False),
        " ".join(words[10:25]): (True, 2, 2, 0.25, False),
        " ".join(words[10:20]): clean,
        "why is wet sand darker": (True, 1, None, 1.0, False),
        "Yes " + " ".join(map(str, range(20, 60))): clean,
        " ".join(map(str, range(40))): (True, 1, 5, 1.0, False),
        f"{corpus.generate_text(25, 50_000)} {variant}": (True, 1, 1, 1.0, True),
    }
    expected = {
        f"Some opening words. {text} And closing ones.": v for text, v in cases.items()
    }
    rows = corpus.with_edge_case_rows(list(expected))
    docs = corpus.table(spark, rows)
    benchmark = corpus.table(spark, BENCHMARK, ITEMS_SCHEMA)
    corpus.assert_rows_equal(
        detect_contamination(docs, benchmark),
        [(n, *expected.get(t, clean)) for n, t in rows],
    )
    clean_rows = [
        row for row in docs.collect() if expected.get(row.text, clean) == clean
    ]
    corpus.assert_rows_equal(drop_contaminated(docs, benchmark), clean_rows)


def test_detects_every_sample_item_embedded_in_text(spark, data_dir):
    benchmark = queries.read(spark, str(data_dir / "sf0.1"), "benchmark")
    rows = [
        (n, f"{corpus.generate_text(n, 30)} {text} {corpus.generate_text(n, 9)}")
        for n, text in benchmark.collect()
    ]
    result = detect_contamination(corpus.table(spark, rows), benchmark)
    expected = [(n, n, 1.0) for n, _ in rows]
    corpus.assert_rows_equal(result.select("doc_id", "item_id", "coverage"), expected)


def test_shared_instruction_is_not_flagged_as_contamination(spark, as_if_large):
    instruction = "read the question below and choose the best answer"
    items = [(n, f"{instruction} {corpus.generate_text(n, 9)}") for n in range(40)]
    rows = [
        (n, f"{corpus.generate_text(100 + n, n)} {instruction} end") for n in range(60)
    ]
    docs = corpus.table(spark, [*rows, (99, items[7][1])])
    result = detect_contamination(docs, corpus.table(spark, items, ITEMS_SCHEMA))
    corpus.assert_rows_equal(
        result.filter("contaminated").select("doc_id", "item_id"), [(99, 7)]
    )


def test_sample_corpus_matches_brute_force_ngram_overlap(spark, ordinary):
    def extract_ngrams(text):
        words = [token.casefold() for token in brute_force_tokens(text)]
        return set(zip(*[words[offset:] for offset in range(13)]))

    items = queries.read(spark, ordinary, "benchmark").collect()
    benchmark_ngrams = set().union(*[extract_ngrams(item.text) for item in items])
    docs = queries.read(spark, ordinary, "documents").collect()
    expected = [
        (row.doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(row.text)))
        for row in docs
    ]
    assert any(contaminated for _, contaminated in expected)
    corpus.assert_rows_equal(
        queries.benchmark_leaks(spark, ordinary).select("doc_id", "contaminated"),
        expected,
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_empty_tables(spark, rows, items):
    result = detect_contamination(
        corpus.table(spark, rows), corpus.table(spark, items, ITEMS_SCHEMA)
    )
    corpus.assert_rows_equal(
        result.select("doc_id", "contaminated"), [(1, False)] * len(rows)
    )
