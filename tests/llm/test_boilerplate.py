"""Tests for per-host boilerplate line removal."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rigtally.llm import queries, queries_sql
from rigtally.llm.boilerplate import extract_host, strip_boilerplate
from tests.llm import corpus

PAGES_SCHEMA = "doc_id bigint, text string, host string"


def brute_force(rows, max_ratio, min_pages):
    def trim(line):
        return line.strip(" \t\v\f\r")

    pages_per_host = Counter(host for *_, host in rows)
    pages_per_line = Counter(
        (host, line)
        for _, text, host in rows
        for line in set(map(trim, (text or "").split("\n")))
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_host[key[0]] > max_ratio
    }
    for doc_id, text, host in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not trim(line) or (host, trim(line)) not in boilerplate
        ]
        yield doc_id, text and "\n".join(retained_lines), host, len(lines) - len(
            retained_lines
        )


def test_matches_brute_force_with_skewed_hosts(spark, as_if_large):
    rng = random.Random(4)
    sample_lines = [
        "Home",
        " Home\r",
        "",
        "  ",
        "Sign in",
        *[f"note {n}" for n in range(12)],
    ]
    texts = [
        "\n".join(rng.choices(sample_lines, k=rng.randrange(7))) for _ in range(150)
    ]
    texts.append("Home\n" + corpus.generate_text(5, 40_000, per_line=2))
    hosts = ["hot", "hot", "hot", "b", "c", None]
    rows = [
        (*row, hosts[(row[0] or 0) % 6]) for row in corpus.with_edge_case_rows(texts)
    ]
    stripped = strip_boilerplate(
        corpus.table(spark, rows, PAGES_SCHEMA), max_ratio=0.17, count_col="count"
    )
    expected = list(brute_force(rows, 0.17, 3))
    assert 0 < sum(row[3] > 0 for row in expected) < len(rows)
    corpus.assert_rows_equal(
        stripped.select("doc_id", "text", "host", "count"), expected
    )


def test_line_frequency_is_computed_per_host(spark):
    rows = [(n, f"Menu\nstory {n}", "a") for n in range(3)]
    rows += [(n, f"Menu\nstory {n}" if n < 6 else "other", "b") for n in range(3, 8)]
    rows += [
        (8, "more", "b"),
        (9, "Menu", "tiny"),
        (10, "Menu", "tiny"),
        (11, "Menu", "a"),
    ]
    pages = corpus.table(spark, rows, PAGES_SCHEMA)
    stripped = strip_boilerplate(pages, max_ratio=0.5)
    assert stripped.columns == pages.columns
    changed = {
        row.doc_id: row.text
        for row in stripped.collect()
        if row.text != rows[row.doc_id][1]
    }
    assert changed == {0: "story 0", 1: "story 1", 2: "story 2", 11: ""}


def test_extract_host(spark):
    # Synthetic URLs.
    cases = {
        "https://WWW.Example.org/a?b#c": "example.org",
        "http://user:secret@blog.example.org:8080": "blog.example.org",
        "//example.net/x y": "example.net",
        "not a url": None,
        None: None,
    }
    urls = corpus.table(spark, [(url,) for url in cases], "url string")
    corpus.assert_rows_equal(
        urls.select("url", extract_host(F.col("url"))), cases.items()
    )


def test_documents_match_sql(spark, ordinary):
    stripped = queries.documents_without_boilerplate(spark, ordinary)
    corpus.assert_no_python_udfs(stripped)
    corpus.assert_matches_sql(
        stripped, ordinary, queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE
    )


def test_pages_match_brute_force(spark, ordinary):
    rows = queries.split_page_blocks(queries.read(spark, ordinary, "pages")).collect()
    corpus.assert_rows_equal(
        queries.pages_without_boilerplate(spark, ordinary), brute_force(rows, 0.02, 3)
    )


def test_empty_table(spark):
    assert strip_boilerplate(corpus.table(spark, [], PAGES_SCHEMA)).count() == 0
