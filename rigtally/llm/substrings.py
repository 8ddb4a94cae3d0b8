"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a substring of ``length`` bytes. Identical windows must be co-located in one shard, so
the data is partitioned by content:

1. The *anchor* (minimizer) of a window is its short substring with the smallest hash. Consecutive
   windows with the same anchor form a *segment*, and segments are grouped by anchor. A segment that
   is the only one in its group cannot contain a duplicate.
2. Identical segments are marked as duplicates in full. Only one representative is processed
   further, so a large group of copies costs no more than a single segment.
3. A group that is still skewed, such as the boundary of a passage shared by many documents, is
   split on progressively longer substrings around the anchor.
4. The groups are partitioned into shards. Each shard builds a suffix array and a longest common
   prefix (LCP) array, in which identical windows are adjacent.

The result is exact, barring a 64-bit hash collision within a group.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.llm.batches import Batches, slice_by_bytes, chunk_by_key
from rigtally.llm.columns import bind, document_key, text_or_empty
from rigtally.llm.storage import write_checkpoint
from rigtally.llm.suffix_sort import (
    blocks,
    allocate_disk_array,
    sort_suffixes,
    open_spill_file,
)
from rigtally.operators.joins import salted_join
from rigtally.sources.scratch import materialize

WINDOW_BYTES = 400
# Each segment is less than twice the window length.
SHARD_SEGMENTS = 6_000
CROWDED_GROUP = 500

_SHORTEST_ANCHOR = 8
_SPLIT_FACTOR = 6
_STRETCH = 1 << 20
_PLACE_MASK = np.uint64((1 << 32) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_FIELDS = ("group", "digest", "start", "windows", "anchor", "copies")
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    *,
    crowded_group: int = CROWDED_GROUP,
    shard_segments: int = SHARD_SEGMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. ``crowded_group`` (the skew threshold) and
    ``shard_segments`` control task size and do not affect the result.

    Returns one row per input row: ``doc_id``, the UTF-8 size ``n_bytes``, the maximal removed
    ``spans`` as half-open byte ranges, the ``kept`` bytes, and those bytes decoded as ``text``,
    with partially removed characters replaced by U+FFFD.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Rows with the same
    text count as duplicates regardless of their ids, which may be null. Other columns are ignored,
    and empty input produces an empty result.
    """
    if length < _SHORTEST_ANCHOR or min(crowded_group, shard_segments) < 1:
        raise ValueError(
            f"Windows need {_SHORTEST_ANCHOR} bytes or more, and sizes 1 or more"
        )
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).cast("binary").alias("data"),
    )
    spans = _find_duplicate_spans(texts, length, crowded_group, shard_segments)
    spans_by_doc = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    with_spans = texts.join(spans_by_doc, "key", "left").select(
        "key.doc_id", "data", "spans"
    )
    return with_spans.mapInArrow(
        _remove_spans,
        f"{with_spans.select('doc_id').schema.toDDL()}, n_bytes bigint,"
        " spans array<struct<start: bigint, end: bigint>>, kept binary",
    ).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _find_duplicate_spans(
    texts: DataFrame, length: int, skew_threshold: int, shard_segments: int
) -> DataFrame:
    """Return the duplicate byte ranges as (key, start, end) rows. Ranges may overlap."""
    key_ddl = texts.select("key").schema.toDDL()
    fields_ddl = ", ".join(f"{name} bigint" for name in _SEGMENT_FIELDS)
    segments = texts.mapInArrow(
        functools.partial(_segment_batches, length), f"{key_ddl}, {fields_ddl}"
    )
    shared_segments = write_checkpoint(
        _filter_candidate_segments(write_checkpoint(segments, "segments")),
        "shared-segments",
    )
    duplicate_spans, candidates = _deduplicate_segments(shared_segments, length)
    span_dfs = [duplicate_spans]
    candidates = write_checkpoint(
        _with_segment_bytes(candidates, texts, length), "contested-segments"
    )

    is_skewed = F.col("rivals") > skew_threshold
    width = length - _anchor_bytes(length) + 1
    unskewed_dfs = []
    while candidates.filter(is_skewed).count():
        unskewed_dfs.append(candidates.filter(~is_skewed))
        width = max(width // _SPLIT_FACTOR, 1)
        split_segments = _split_groups(candidates.filter(is_skewed), width, length)
        duplicate_spans, candidates = _deduplicate_segments(split_segments, length)
        span_dfs = [*span_dfs, duplicate_spans]
        candidates = write_checkpoint(candidates, "contested-segments")

    suffix_array_spans = (
        functools.reduce(DataFrame.unionByName, [*unskewed_dfs, candidates])
        .select("group", "key", "start", "data")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            functools.partial(_sort_shards, length, shard_segments),
            f"{key_ddl}, start bigint, end bigint",
        )
    )
    return functools.reduce(
        DataFrame.unionByName,
        [*span_dfs, write_checkpoint(suffix_array_spans, "spans")],
    )


def _filter_candidate_segments(segments: DataFrame) -> DataFrame:
    """Keep segments whose group has multiple occurrences, adding the group total as ``rivals``."""
    group_sizes = materialize(
        segments.groupBy("group")
        .agg(F.sum("copies").alias("rivals"))
        .filter(F.col("rivals") > 1)
    )
    return salted_join(
        segments.drop("rivals"), group_sizes, ["group"], "inner", key_rows=group_sizes
    )


def _deduplicate_segments(
    segments: DataFrame, length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all duplicate segments, and the distinct segments that share a group."""
    dedup_keys = ["group", "digest"]
    payload_cols = [
        name
        for name in segments.columns
        if name not in (*dedup_keys, "copies", "rivals")
    ]
    distinct_segments = write_checkpoint(
        segments.groupBy(*dedup_keys).agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*payload_cols)).alias("first"),
        ),
        "distinct-segments",
    )
    duplicates = distinct_segments.filter(F.col("copies") > 1).select(
        *dedup_keys, "copies"
    )
    end = F.col("start") + F.col("windows") * F.col("copies") + length - 1
    spans = salted_join(
        segments.select(*dedup_keys, "key", "start", end.alias("end")),
        duplicates.select(*dedup_keys),
        dedup_keys,
        "left_semi",
        key_rows=duplicates,
    )
    representatives = distinct_segments.select(
        "group", "first.*", F.lit(1).alias("copies")
    )
    return spans.drop(*dedup_keys), _filter_candidate_segments(representatives).drop(
        "copies"
    )


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    payload_cols = [name for name in segments.columns if name != "key"]
    segments_by_doc = segments.groupBy("key").agg(
        F.collect_list(F.struct(*payload_cols)).alias("segments")
    )

    def slice_segments(data: Column) -> Column:
        def with_data(segment: Column) -> Column:
            segment_bytes = F.substring(
                data, segment["start"] + 1, segment["windows"] + length - 1
            )
            return segment.withField("data", segment_bytes)

        return F.transform("segments", with_data)

    return (
        texts.join(segments_by_doc, "key")
        .dropDuplicates(["key"])
        .select("key", F.inline(bind(F.col("data"), slice_segments)))
    )


def _split_groups(segments: DataFrame, width: int, length: int) -> DataFrame:
    """Regroup windows by anchor offset, in bands of ``width``, and by their core substring.

    The core is the substring around the anchor that every window in a band covers, so identical
    windows stay in the same group. At width 1 the core is the whole window, so each group contains
    only one distinct segment.
    """
    anchor, band = F.col("anchor"), F.col("band")
    bands = F.sequence(
        F.floor((anchor - F.col("windows") + 1) / width), F.floor(anchor / width)
    )
    core_start = anchor - band * width
    first_window = F.greatest(core_start - width + 1, F.lit(0))
    n_windows = F.least(core_start + 1, F.col("windows")) - first_window
    core = F.substring("data", core_start + 1, length - width + 1)
    data = F.substring("data", first_window + 1, n_windows + length - 1)
    return segments.withColumn("band", F.explode(bands)).select(
        F.xxhash64("group", band, core).alias("group"),
        F.xxhash64(data).alias("digest"),
        "key",
        (F.col("start") + first_window).alias("start"),
        n_windows.alias("windows"),
        (anchor - first_window).alias("anchor"),
        F.lit(1).alias("copies"),
        data.alias("data"),
    )


def _anchor_bytes(length: int) -> int:
    """Return the largest power of two up to ``length / 3``, but at least ``_SHORTEST_ANCHOR``."""
    return max(1 << (length // 3).bit_length() - 1, _SHORTEST_ANCHOR)


def _segment_batches(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "data"):
        row_indices, segment_arrays = [], []
        for row_idx, data in enumerate(batch["data"].to_pylist()):
            for start in range(0, len(data) - length + 1, _STRETCH):
                chunk = data[start : start + _STRETCH + length - 1]
                segment_arrays.append(_extract_segments(chunk, start, length))
                row_indices.append(row_idx)
        if segment_arrays:
            keys = batch["key"].take(
                np.repeat(row_indices, [array.shape[1] for array in segment_arrays])
            )
            yield pa.record_batch(
                [keys, *np.hstack(segment_arrays)], ["key", *_SEGMENT_FIELDS]
            )


def _extract_segments(data: bytes, offset: int, length: int) -> np.ndarray:
    """Split ``data`` into segments, returning an array with one row per ``_SEGMENT_FIELDS`` entry.

    ``anchor`` is the anchor's offset from the segment start. Periodic text produces runs of
    identical segments, which are run-length encoded as one entry with a ``copies`` count.
    """
    anchor_bytes = _anchor_bytes(length)
    hashed_bytes = _SHORTEST_ANCHOR
    hashes = (
        np.ndarray(len(data) - hashed_bytes + 1, "<u8", data, strides=1) * _MULTIPLIER
    )
    while hashed_bytes < anchor_bytes:
        hashes = (
            hashes[:-hashed_bytes] >> 29 ^ hashes[:-hashed_bytes]
        ) * _MULTIPLIER + hashes[hashed_bytes:]
        hashed_bytes *= 2
    minimizers = hashes & ~_PLACE_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, length - anchor_bytes + 1 - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    bounds = _find_run_boundaries(minimizers)
    contents = (
        data[start : end + length - 1]
        for start, end in itertools.pairwise(bounds.tolist())
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64)
    run_bounds = _find_run_boundaries(digests)
    run_starts = run_bounds[:-1]
    segment_starts = bounds[run_starts]
    anchor_positions = (minimizers[segment_starts] & _PLACE_MASK).view(np.int64)
    return np.array(
        [
            hashes[anchor_positions].view(np.int64),
            digests[run_starts].view(np.int64),
            segment_starts + offset,
            bounds[run_starts + 1] - segment_starts,
            anchor_positions - segment_starts,
            run_bounds[1:] - run_starts,
        ]
    )


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def _sort_shards(
    length: int, shard_segments: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    chunks = chunk_by_key(batches, "group", shard_segments)
    for _, shard in itertools.groupby(chunks, key=lambda entry: entry[0]):
        locations, sizes = [], []
        with open_spill_file() as file:
            for _, batch in shard:
                file.writelines(batch["data"].to_pylist())
                locations.append(batch.select(["key", "start"]))
                sizes.extend(pc.binary_length(batch["data"]).to_pylist())
            file.flush()
            text = np.asarray(np.memmap(file, np.uint8, "r"))
        bounds = np.cumsum([0, *sizes])
        starts, ends = _find_duplicate_windows(text, bounds, length)
        segment_idx = np.searchsorted(bounds, starts, "right") - 1
        matches = pa.concat_batches(locations).take(segment_idx)
        shift = matches["start"].to_numpy() - bounds[segment_idx]
        yield pa.record_batch(
            [matches["key"], starts + shift, ends + shift + length - 1],
            ["key", "start", "end"],
        )


def _find_duplicate_windows(text: np.ndarray, bounds: np.ndarray, length: int):
    """Return the half-open ranges of shard positions at which a duplicate window starts."""
    is_window_start = allocate_disk_array(len(text), bool)
    for start, end in itertools.pairwise(bounds):
        is_window_start[start : end - length + 1] = True
    suffix_array, lcp = sort_suffixes(text)

    # Offset by one so that a run starting at position 0 also has a boundary.
    is_duplicate = allocate_disk_array(len(text) + 1, bool)
    n_classes = 0
    class_ids = np.empty(0, np.int64)
    positions = np.empty(0, np.int64)
    for block in blocks(len(suffix_array)):
        block_class_ids = n_classes + np.cumsum(lcp[block] < length)
        is_valid = is_window_start[suffix_array[block]]
        class_ids = np.append(class_ids[-1:], block_class_ids[is_valid])
        positions = np.append(positions[-1:], suffix_array[block][is_valid] + 1)
        match_idx = np.flatnonzero(class_ids[1:] == class_ids[:-1])
        is_duplicate[positions[match_idx]] = is_duplicate[positions[match_idx + 1]] = (
            True
        )
        n_classes = block_class_ids[-1]
    run_bounds = np.concatenate(
        [
            b.start + np.flatnonzero(is_duplicate[1:][b] != is_duplicate[b])
            for b in blocks(len(text))
        ]
    )
    return run_bounds[::2], run_bounds[1::2]


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "data"):
        merged_spans, kept_bytes = [], []
        for data, spans in zip(batch["data"].to_pylist(), batch["spans"].to_pylist()):
            bounds = []
            for start, end in sorted(
                (span["start"], span["end"]) for span in spans or ()
            ):
                if bounds and start <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], end)
                else:
                    bounds += start, end
            kept_ranges = zip([0, *bounds[1::2]], [*bounds[::2], len(data)])
            kept_bytes.append(b"".join(data[start:end] for start, end in kept_ranges))
            merged_spans.append(list(zip(bounds[::2], bounds[1::2])))
        n_bytes = pc.binary_length(batch["data"]).cast(pa.int64())
        results = [
            n_bytes,
            pa.array(merged_spans, _SPANS),
            pa.array(kept_bytes, pa.binary()),
        ]
        yield pa.record_batch(
            [batch["doc_id"], *results], ["doc_id", "n_bytes", "spans", "kept"]
        )
