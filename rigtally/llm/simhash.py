"""Near-duplicate detection with SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance d if and only if some variant is within floor(d / 2) of
one and ceil(d / 2) of the other. Each distinct fingerprint therefore emits all variants within half
the distance, the variants are shuffled, and fingerprints whose variants collide are verified and
linked. Exact duplicates share a fingerprint, which is processed only once.

Variants are partitioned by their lowest bits, called the *route*. A fingerprint's variants that
share a route are shuffled as a single row and expanded afterwards: 137 rows instead of 2,081 at
distance 3. A skewed route is split on more bits, up to the full variant, where its size is bounded
by that of a Hamming ball. If the corpus is so large that the average route would exceed the skew
threshold, the initial routes use more bits.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigtally.llm.batches import Batches, slice_by_bytes, chunk_by_key
from rigtally.llm.columns import document_key, text_or_empty
from rigtally.llm.components import connected_components
from rigtally.operators.joins import salted_join
from rigtally.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
ROUTE_SKEW_THRESHOLD = 200_000

_MIN_ROUTE_BITS = 16
_SPLIT_BITS = (0, 8, 16, 32, 48)
_CHUNK_ROWS = 50_000
_VARIANTS_PER_BLOCK = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased,
    and words are delimited by ASCII whitespace. A text with fewer than ``shingle_words`` words is a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(shingle_size)]))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VARIANTS_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _VARIANTS_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Long texts are not truncated. Duplicate rows belong
    to the same group. ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input produces an empty result.
    """
    return _assign_groups(docs, shingle_words, max_distance, id_col, text_col).select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, with all columns unchanged.

    The row with the smallest id is kept. Ties on both id and text are broken arbitrarily.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    canonical_keys = grouped.filter(F.col("key") == F.col("leader")).select("key")
    return (
        docs.select(
            document_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
        )
        .join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    crowded_route: int = ROUTE_SKEW_THRESHOLD,
) -> DataFrame:
    """Build an edge list that links near-duplicates among distinct fingerprints.

    The edges have the same connected components as the set of all pairs within ``max_distance``.
    A dense cluster has a quadratic number of such pairs, so each task returns only a spanning
    forest of those it finds. ``crowded_route`` is the skew threshold and only affects task size.
    """
    radius = (max_distance + 1) // 2
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("flips"))
    edge_dfs = []
    route_widths = compute_route_widths(fingerprints.count(), radius, crowded_route)
    for prev_bits, route_bits in itertools.pairwise([0, *route_widths]):
        masks_by_flip_count = F.array(
            *[
                F.lit(_hamming_ball_masks(prev_bits, route_bits, radius - n_flips))
                for n_flips in range(radius + 1)
            ]
        )
        flip_mask = F.col("flips").bitwiseOR(F.col("more"))
        route = F.shiftleft(F.col("fingerprint").bitwiseXOR(flip_mask), 64 - route_bits)
        exploded = pending.withColumn(
            "more", F.explode(masks_by_flip_count[F.bit_count("flips")])
        )
        routed = exploded.select(
            "fingerprint", flip_mask.alias("flips"), route.alias("route")
        )
        should_split = (F.col("count") > crowded_route) & F.lit(route_bits < 64)
        skewed_routes = materialize(
            routed.groupBy("route").count().filter(should_split)
        )
        find_edges = functools.partial(
            _link_within_routes, route_bits=route_bits, max_distance=max_distance
        )
        if not skewed_routes.count():
            break
        flagged = salted_join(routed, skewed_routes, ["route"], key_rows=skewed_routes)
        edge_dfs.append(
            find_edges(flagged.filter(F.col("count").isNull()).drop("count"))
        )
        pending = materialize(
            flagged.filter(F.col("count").isNotNull()).drop("route", "count")
        )
    return functools.reduce(DataFrame.union, [*edge_dfs, find_edges(routed)])


def compute_route_widths(
    n_fingerprints: int, radius: int, crowded_route: int = ROUTE_SKEW_THRESHOLD
) -> list[int]:
    """Return the route width in bits for the initial pass and for each subsequent split.

    The initial width keeps the average route at or below half the skew threshold, so that only
    clusters are split.
    """
    width = _MIN_ROUTE_BITS
    while (
        width < 64
        and 2 * n_fingerprints * len(_hamming_ball_masks(0, width, radius))
        > crowded_route << width
    ):
        width += 1
    return sorted({min(width + extra_bits, 64) for extra_bits in _SPLIT_BITS})


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, canonical key (``leader``) and ``group_size``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and the distance cannot be negative")
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    doc_fingerprints = materialize(
        texts.mapInArrow(
            functools.partial(_compute_fingerprints, shingle_words),
            f"{texts.select('key').schema.toDDL()}, fingerprint bigint",
        )
    )
    nulls_last_key = F.struct(F.col("key.doc_id").isNull().alias("anonymous"), "key")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min(nulls_last_key).alias("first")
        )
    )
    roots = connected_components(link_fingerprints(distinct_fingerprints, max_distance))
    with_roots = materialize(
        distinct_fingerprints.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("leader"), F.sum("copies").alias("group_size")
    )
    fingerprint_groups = salted_join(
        with_roots.select("fingerprint", "root"), groups, ["root"], "inner"
    )
    doc_counts = distinct_fingerprints.select("fingerprint", "copies")
    return salted_join(
        doc_fingerprints,
        fingerprint_groups,
        ["fingerprint"],
        "inner",
        key_rows=doc_counts,
    )


def _compute_fingerprints(
    shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_bytes(batches, "text"):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            [batch["key"], pa.array(fingerprints, pa.int64())], ["key", "fingerprint"]
        )


def _hamming_ball_masks(low_bit: int, high_bit: int, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` bits set in the range ``[low_bit, high_bit)``."""
    bits = [1 << bit for bit in range(low_bit, high_bit)]
    bit_combinations = (
        itertools.combinations(bits, count) for count in range(radius + 1)
    )
    return np.array([*map(sum, itertools.chain(*bit_combinations))], np.uint64).view(
        np.int64
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _link_within_routes(
    routed: DataFrame, route_bits: int, max_distance: int
) -> DataFrame:
    ball_masks = [
        _hamming_ball_masks(route_bits, 64, radius)
        for radius in range((max_distance + 1) // 2 + 1)
    ]

    def link_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks = chunk_by_key(batches, "route", _CHUNK_ROWS)
        for _, chunk in itertools.groupby(chunks, key=lambda entry: entry[0]):
            rows = pa.concat_batches([batch for _, batch in chunk])
            fingerprints = rows["fingerprint"].to_numpy()
            flip_masks = rows["flips"].to_numpy()
            forest = _build_spanning_forest(
                fingerprints,
                _find_collision_pairs(
                    fingerprints, flip_masks, ball_masks, max_distance
                ),
            )
            yield pa.record_batch(forest, ["one", "other"])

    partitioned = routed.repartition("route").sortWithinPartitions("route")
    return partitioned.mapInArrow(link_partition, "one bigint, other bigint")


def _generate_variants(
    fingerprints: np.ndarray,
    flip_masks: np.ndarray,
    ball_masks: list[np.ndarray],
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand rows into their variants within ``radius``, yielding (variants, fingerprints) blocks."""
    for n_flips in range(radius + 1):
        row_idx = np.flatnonzero(_hamming_distance(flip_masks, 0) == n_flips)
        masks = ball_masks[radius - n_flips]
        for block in np.array_split(
            row_idx, 1 + len(row_idx) * len(masks) // _VARIANTS_PER_BLOCK
        ):
            variants = (fingerprints[block] ^ flip_masks[block])[:, None] ^ masks
            yield variants.ravel(), fingerprints[block].repeat(len(masks))


def _find_collision_pairs(
    fingerprints: np.ndarray,
    flip_masks: np.ndarray,
    ball_masks: list[np.ndarray],
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield verified pairs of fingerprints whose variants collide.

    Each fingerprint that emits a variant is paired with the variant's nearest fingerprint, its hub.
    The hub is within ``max_distance`` of all of them, so no further pairs are needed. A pair is
    emitted only for variants on a shortest path between the two, which drops most duplicates.
    """
    hub_variants, hubs = map(
        np.concatenate,
        zip(
            *_generate_variants(fingerprints, flip_masks, ball_masks, max_distance // 2)
        ),
    )
    if not len(hub_variants):
        return
    sort_order = np.lexsort((hubs, _hamming_distance(hub_variants, hubs), hub_variants))
    hub_variants = hub_variants[sort_order]
    hubs = hubs[sort_order]
    for variants, sources in _generate_variants(
        fingerprints, flip_masks, ball_masks, len(ball_masks) - 1
    ):
        hub_idx = hub_variants.searchsorted(variants)
        match_idx = np.flatnonzero(hub_variants.take(hub_idx, mode="clip") == variants)
        variant = variants[match_idx]
        source = sources[match_idx]
        hub = hubs[hub_idx[match_idx]]
        distance = _hamming_distance(source, hub)
        on_shortest_path = distance == _hamming_distance(
            source, variant
        ) + _hamming_distance(variant, hub)
        is_verified = on_shortest_path & (distance <= max_distance)
        yield source[is_verified], hub[is_verified]


def _build_spanning_forest(
    fingerprints: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Use union-find to link each non-root fingerprint to the smallest one in its component."""
    nodes = np.unique(fingerprints)
    root = np.arange(len(nodes))
    for endpoints in pairs:
        left, right = nodes.searchsorted(endpoints)
        while (needs_union := root[left] != root[right]).any():
            left = root[left[needs_union]]
            right = root[right[needs_union]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    non_root_idx = np.flatnonzero(root != np.arange(len(nodes)))
    return [nodes[non_root_idx], nodes[root[non_root_idx]]]
