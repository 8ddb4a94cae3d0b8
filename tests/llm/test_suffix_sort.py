"""Test suffix array construction by induced sorting against a naive suffix sort."""

import os
import random
import tracemalloc
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rigtally.llm import suffix_sort
from tests.llm import corpus


def assert_matches_naive_sort(data):
    suffix_array, lcp = suffix_sort.sort_suffixes(np.frombuffer(data, np.uint8))
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = [data[start:] for start in expected]
    assert suffix_array.tolist() == expected
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"abaab", b"\x00", b"\xff", b"ccc"]),
        max_size=40,
    ),
    st.sampled_from([2, 7, suffix_sort.BLOCK]),
)
def test_matches_brute_force_at_any_block_size(parts, block):
    with mock.patch.object(suffix_sort, "BLOCK", block):
        assert_matches_naive_sort(b"".join(parts))


def test_inputs_that_cause_deep_recursion():
    previous, fibonacci = b"b", b"a"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    random_bytes = random.Random(15).randbytes(400)
    for data in (
        fibonacci,
        b"a" * 300,
        b"ab" * 200,
        random_bytes * 3,
        corpus.generate_text(16, 90).encode() * 2,
    ):
        assert_matches_naive_sort(data)


def test_peak_memory_stays_below_shard_size(monkeypatch):
    data = corpus.generate_text(17, 120_000).encode()
    monkeypatch.setattr(suffix_sort, "BLOCK", 1024)
    tracemalloc.start()
    suffix_array, lcp = suffix_sort.sort_suffixes(np.frombuffer(data, np.uint8))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(data)
    for rank in range(1, len(data), 97):
        previous, current = (
            data[start : start + lcp[rank] + 1]
            for start in suffix_array[rank - 1 : rank + 1]
        )
        assert previous < current and previous[: lcp[rank]] == current[: lcp[rank]]
