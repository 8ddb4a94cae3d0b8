"""Detect benchmark items in a corpus, including copies with different numbers, names or units.

Documents and items are normalized to templates, and their token windows are joined by hash. Aligned
windows must have consistent slot substitutions: each item value always maps to the same document
value, and two names never map to one. Inconsistent windows are dropped, and the rest count towards
the document's coverage of the item.

A fixed-size Bloom filter of benchmark windows limits the shuffle to candidate document windows. A
larger benchmark increases false positives but never causes false negatives. Documents with
identical candidate windows are scored once, which avoids a many-to-many join explosion on phrases
that are common in both the corpus and the benchmark.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.llm.batches import Batches, slice_by_bytes
from rigtally.llm.columns import bind, document_key, text_or_empty
from rigtally.llm.templates import NAME, Template, WindowHasher
from rigtally.operators.joins import lookup_join, salted_join
from rigtally.sources.scratch import materialize

# Yields a tuple matching ``_WINDOW_ARROW_TYPE`` for each selected window of a template.
WindowFinder = Callable[[WindowHasher, Template], Iterator[tuple]]

_FILTER_WORDS = 1 << 21
_WINDOW_ARROW_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "start": pa.int32(),
        "width": pa.int32(),
        "n_tokens": pa.int32(),
        "slots": pa.list_(pa.string()),
    }
)
_WINDOW_DDL = (
    "struct<hash: bigint, start: int, width: int, n_tokens: int, slots: array<string>>"
)


@dataclass(frozen=True)
class MatchSettings:
    """Window size and thresholds for contamination detection.

    An item has leaked if a document covers at least ``enough_tokens`` or ``enough_share`` of its
    tokens. An item shorter than ``window`` is treated as a single window. A window with fewer than
    ``min_literals`` non-placeholder tokens requires exact slot values to match, and an item with
    fewer tokens than that in total is skipped as too short to be informative.
    """

    window: int = 8
    min_literals: int = 4
    enough_tokens: int = 13
    enough_share: float = 0.7


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Check ``docs`` for contamination against a ``benchmark`` of (item_id, text).

    Returns one row per input row with ``doc_id``, ``contaminated`` and ``n_items``, the number of
    leaked items. ``item_id``, ``coverage`` and ``reparameterised`` describe the item with the
    highest coverage, with ties broken by smallest ID. They are null, 0 and false for clean
    documents.

    Null or empty text on either side never matches. Long text is searched in full. IDs may be null
    or duplicated, and duplicate items count once. Other columns are ignored. An empty benchmark
    leaves all documents clean, and an empty corpus produces an empty result.
    """
    return _score_documents(docs, benchmark, matching, id_col, text_col).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.coverage").alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags, leaving all columns unchanged.

    The text is shuffled only if the set of contaminated keys is too large to broadcast.
    """
    scored = _score_documents(docs, benchmark, matching, id_col, text_col)
    contaminated = materialize(
        scored.filter(F.col("n_items") > 0).groupBy("key").count()
    )
    keyed = docs.select(
        document_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )
    return lookup_join(
        keyed, contaminated, ["key"], "left_anti", key_rows=contaminated
    ).select("row.*")


def _score_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's ``key`` with its ``n_items`` and ``best`` match, both null if clean."""
    find_windows = functools.partial(_find_benchmark_windows, matching)
    item_windows = _extract_windows(
        benchmark, "item_id", "text", matching, find_windows
    ).withColumnRenamed("key", "item")
    item_windows = materialize(
        item_windows.select("item", F.inline("windows")).distinct()
    )
    widths = sorted(
        width for (width,) in item_windows.select("width").distinct().collect()
    )
    bits = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_windows))

    find_windows = functools.partial(_find_candidate_windows, widths, bits)
    candidates = _extract_windows(docs, id_col, text_col, matching, find_windows)
    candidates = materialize(candidates.withColumn("evidence", F.xxhash64("windows")))
    distinct_candidates = (
        candidates.filter(F.size("windows") > 0)
        .drop("key")
        .dropDuplicates(["evidence"])
    )
    ranked_match = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "reparameterised"
    )
    scores = (
        _find_leaked_items(
            distinct_candidates.select("evidence", F.inline("windows")),
            item_windows,
            matching,
        )
        .groupBy("evidence")
        .agg(F.count("*").alias("n_items"), F.min(ranked_match).alias("best"))
    )
    return salted_join(candidates.drop("windows"), scores, ["evidence"])


def _find_leaked_items(
    doc_windows: DataFrame, item_windows: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Return one row per (``evidence``, item) pair that meets a contamination threshold."""
    candidates = doc_windows.selectExpr(
        "evidence", "hash", "start AS found_at", "slots AS new"
    )
    references = item_windows.withColumnRenamed("slots", "old")
    window = F.struct("start", "width", F.arrays_zip("old", "new").alias("fills"))
    offset = (F.col("found_at") - F.col("start")).alias("shift")
    alignments = (
        salted_join(candidates, references, ["hash"], "inner")
        .groupBy("evidence", "item", "n_tokens", offset)
        .agg(F.collect_set(window).alias("windows"))
    )
    token_positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    covered_count = F.col("covered")
    return (
        alignments.select(
            "evidence",
            "item",
            "n_tokens",
            F.inline(_filter_consistent_windows(F.col("windows"))),
        )
        .groupBy("evidence", "item", "n_tokens")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(token_positions)))).alias(
                "covered"
            ),
            F.bool_or(F.exists("fills", _is_slot_changed)).alias("reparameterised"),
        )
        .withColumn("coverage", covered_count / F.col("n_tokens"))
        .filter(
            (covered_count >= matching.enough_tokens)
            | (F.col("coverage") >= matching.enough_share)
        )
        .select(
            "evidence",
            F.col("item.doc_id").alias("item_id"),
            "coverage",
            "reparameterised",
        )
    )


def _is_slot_changed(fill: Column) -> Column:
    return fill["old"] != fill["new"]


def _filter_consistent_windows(windows: Column) -> Column:
    """Drop windows with a changed slot that conflicts with another slot in the same alignment."""

    def has_conflict(left: Column, right: Column) -> Column:
        same_old = left["old"] == right["old"]
        same_new = left["new"] == right["new"]
        merges_names = same_new & ~same_old & left["old"].startswith(NAME)
        return (same_old & ~same_new) | merges_names

    def find_conflicts(fills: Column) -> Column:
        changed = F.filter(fills, _is_slot_changed)
        return F.filter(
            changed,
            lambda left: F.exists(fills, lambda right: has_conflict(left, right)),
        )

    return bind(
        bind(F.array_distinct(F.flatten(windows["fills"])), find_conflicts),
        lambda conflicts: F.filter(
            windows, lambda window: ~F.arrays_overlap(window["fills"], conflicts)
        ),
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets one bit per window hash.

    The upper 32 bits of the hash are masked to index a word, and the top 6 select a bit within it.
    """
    word_index = F.shiftright("hash", 32).bitwiseAND(_FILTER_WORDS - 1)
    bit_mask = F.expr("shiftleft(1L, int(shiftrightunsigned(hash, 58)))")
    nonzero_words = item_windows.groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow()
    bits = np.zeros(_FILTER_WORDS, np.int64)
    bits[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bits


def _extract_windows(
    df: DataFrame,
    id_col: str,
    text_col: str,
    matching: MatchSettings,
    find_windows: WindowFinder,
) -> DataFrame:
    """Return each row's ``key`` and the ``windows`` that ``find_windows`` selects from its text."""

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher(matching.window, matching.min_literals)
        for batch in slice_by_bytes(batches, "text"):
            row_windows = [
                list(find_windows(hasher, template))
                for template in hasher.read(batch["text"].to_pylist())
            ]
            windows = pa.array(row_windows, pa.list_(_WINDOW_ARROW_TYPE))
            yield pa.record_batch([batch["key"], windows], ["key", "windows"])

    texts = df.select(
        document_key(id_col, text_col).alias("key"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    key_ddl = texts.select("key").schema.toDDL()
    return texts.mapInArrow(process_batches, f"{key_ddl}, windows array<{_WINDOW_DDL}>")


def _find_benchmark_windows(
    matching: MatchSettings, hasher: WindowHasher, written: Template
) -> Iterator[tuple]:
    """Yield an item's original and case-folded windows. Case folding turns names into literals."""
    folded_tokens = pa.array(
        [token.casefold() for token in written.tokens.to_pylist()], pa.string()
    )
    width = min(matching.window, len(folded_tokens))
    for template in (written, hasher.template(folded_tokens)):
        for start, window_hash in enumerate(hasher.windows(template, width).tolist()):
            yield window_hash, start, width, len(folded_tokens), hasher.slots(
                template, start, width
            )


def _find_candidate_windows(
    widths: list[int], bits: Broadcast, hasher: WindowHasher, template: Template
) -> Iterator[tuple]:
    """Yield the windows that pass the Bloom filter.

    Start offsets are relative to the first candidate, so they do not depend on surrounding text.
    """
    base_offset = None
    for width in widths:
        hashes = hasher.windows(template, width)
        is_candidate = (
            bits.value[hashes >> 32 & _FILTER_WORDS - 1] >> (hashes >> 58 & 63) & 1
        )
        for start in np.flatnonzero(is_candidate).tolist():
            base_offset = start if base_offset is None else base_offset
            slots = hasher.slots(template, start, width)
            yield int(hashes[start]), start - base_offset, width, None, slots
