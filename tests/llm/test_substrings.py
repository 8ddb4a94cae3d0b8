"""Test substring deduplication against a brute-force count of every sliding window."""

import hashlib
import itertools
import random
from collections import Counter

import pytest

from rigtally.llm import queries, substrings
from rigtally.llm.substrings import remove_duplicate_substrings
from tests.llm import corpus


def brute_force(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for row, text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                keep_mask[i : i + length] = bytes(length)
        n_spans = sum(not is_kept for is_kept, _ in itertools.groupby(keep_mask))
        yield row[0], len(text), n_spans, bytes(itertools.compress(text, keep_mask))


def assert_matches_brute_force(spark, rows, length, **size_options):
    result = remove_duplicate_substrings(
        corpus.table(spark, rows), length, **size_options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in result
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))
    return {row.doc_id: row for row in result}


def test_duplicate_substring_boundary_cases(spark):
    def random_letters(seed, count):
        return "".join(random.Random(seed).choices("abcdefghij", k=count))

    at_threshold = random_letters(1, 400)
    below_threshold = random_letters(2, 399)
    split_text = random_letters(3, 500)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_text,
        split_text[:250],
        split_text[250:],
    ]
    texts += [
        "y" * 400,
        "z" * 401,
        f"{random_letters(4, 450)}é",
        f"{random_letters(4, 450)}è",
        "abc" * 900,
    ]
    texts.append(
        f"{corpus.generate_text(18, 20_000)} {at_threshold} {corpus.generate_text(19, 20_000)}"
    )
    rows = assert_matches_brute_force(
        spark,
        corpus.with_edge_case_rows(["first", *texts, random_letters(5, 600)]),
        400,
    )
    assert [rows[n].text for n in (2, 9, 10)] == ["34", "", "�"]
    assert (rows[2].spans, rows[4].spans, rows[8].spans) == ([(1, 401)], [], [])


@pytest.mark.parametrize(
    ("length", "crowded_group"), [(8, 1), (30, 3), (100, 2), (100, 1000)]
)
def test_skewed_groups_and_small_shards(
    spark, as_if_large, monkeypatch, length, crowded_group
):
    rng = random.Random(length)
    fragments = [
        corpus.generate_text(n, rng.randrange(1, length // 4)) for n in range(12)
    ] + ["ab" * length]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(8))) + str(n) for n in range(80)
    ]
    monkeypatch.setattr(substrings, "_STRETCH", 150)
    assert_matches_brute_force(
        spark,
        corpus.with_edge_case_rows(texts),
        length,
        crowded_group=crowded_group,
        shard_segments=9,
    )


def test_sample_corpus(spark, ordinary):
    rows = queries.read(spark, ordinary, "documents").collect()
    corpus.assert_rows_equal(
        queries.repeated_passages(spark, ordinary),
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained_bytes),
                n_spans,
                hashlib.sha256(retained_bytes).hexdigest(),
            )
            for doc_id, n_bytes, n_spans, retained_bytes in brute_force(rows, 400)
        ],
    )


def test_accepts_empty_table_and_rejects_short_window(spark):
    assert remove_duplicate_substrings(corpus.table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="bytes or more"):
        remove_duplicate_substrings(corpus.table(spark, []), 7)
