"""Tests for chunking and slicing Arrow record batches."""

from collections import defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rigtally.llm import batches


@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 6))
def test_chunks_end_at_first_key_boundary_after_target_size(
    keys, batch_rows, chunk_rows
):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    chunks = defaultdict(list)
    for chunk_id, batch in batches.chunk_by_key(
        table.to_batches(batch_rows), "key", chunk_rows
    ):
        chunks[chunk_id] += batch["key"].to_pylist()
    assert sum(chunks.values(), []) == sorted(keys)
    assert sum(len(set(chunk)) for chunk in chunks.values()) == len(set(keys))
    assert all(chunk.index(chunk[-1]) < chunk_rows for chunk in chunks.values())


def test_slice_by_bytes_preserves_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    batch = pa.record_batch({"text": ["", "ab", "c", "a long one", "d", ""]})
    slices = [
        part["text"].to_pylist()
        for part in batches.slice_by_bytes([batch[:0], batch], "text")
    ]
    assert slices == [["", "ab", "c"], ["a long one", "d", ""]]
