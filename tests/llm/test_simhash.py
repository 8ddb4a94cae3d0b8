"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import itertools
import random
import re

import pytest
import xxhash

from rigtally.llm import queries
from rigtally.llm.components import connected_components
from rigtally.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    compute_route_widths,
)
from rigtally.sources.literals import create_literal_df
from tests.llm import corpus

ALL_BITS = 2**64 - 1


def brute_force_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance],
    )


def brute_force_groups(rows):
    fingerprints = [brute_force_fingerprint(row[1]) for row in rows]
    roots = brute_force_components(fingerprints, 3)
    for row, fingerprint in zip(rows, fingerprints):
        doc_ids = [
            other_row[0]
            for other_row, other_fingerprint in zip(rows, fingerprints)
            if roots[other_fingerprint] == roots[fingerprint]
        ]
        yield row[0], f"{fingerprint:016x}", min(
            set(doc_ids) - {None}, default=None
        ), len(doc_ids)


def test_initial_route_width_scales_with_corpus_size():
    assert (
        compute_route_widths(0, 2)
        == compute_route_widths(15_000_000, 2)
        == [16, 24, 32, 48, 64]
    )
    assert compute_route_widths(50_000_000_000, 2) == [28, 36, 44, 60, 64]
    assert compute_route_widths(260, 2, crowded_route=1)[0] == 17
    assert compute_route_widths(1, 2, crowded_route=0) == [64]


@pytest.mark.parametrize(
    ("distance", "crowded"),
    [(0, 999), (1, 999), (3, 999), (3, 9), (3, 1), (3, 0), (4, 999)],
)
def test_fingerprint_links_give_same_components_as_brute_force(
    spark, distance, crowded
):
    rng = random.Random(distance)
    fingerprints = [0, ALL_BITS, *[rng.getrandbits(64) for _ in range(25)]]
    for step in range(250):
        parent = fingerprints[0] if step < 60 else rng.choice(fingerprints)
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed = {(value ^ 2**63) - 2**63 for value in fingerprints}
    fingerprints_df = create_literal_df(spark, zip(signed), "fingerprint bigint")
    edges = link_fingerprints(fingerprints_df, distance, crowded).collect()
    assert find_connected_components(signed, edges) == brute_force_components(
        signed, distance
    )


def test_connected_components_of_chain_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(20)
    edges = (
        [(n, n + 1) for n in range(20)]
        + [(150, n) for n in range(100, 150)]
        + [(7, 7), (1, 0)]
    )
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    expected = find_connected_components(itertools.chain(*edges), edges)
    actual_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    corpus.assert_rows_equal(
        actual_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_grouping_and_deduplication_with_edge_case_rows(spark, as_if_large, tmp_path):
    original = corpus.generate_text(21, 900)
    texts = [f"{original} {corpus.generate_text(n, n)}" for n in range(40)] + [
        original.title()
    ] * 20
    rows = corpus.with_edge_case_rows(
        [*texts, corpus.generate_text(22, 30_000), corpus.generate_text(23, 50)]
    )
    rows.append((None, "a group of its own"))
    docs_df = corpus.table(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = list(brute_force_groups(rows))
    corpus.assert_rows_equal(queries.near_duplicates(spark, str(tmp_path)), expected)

    deduplicated = drop_near_duplicates(docs_df).collect()
    roots = brute_force_components(
        [brute_force_fingerprint(text) for _, text in rows], 3
    )
    assert set(deduplicated) <= set(docs_df.collect())
    remaining_groups = sorted(
        roots[brute_force_fingerprint(row.text)] for row in deduplicated
    )
    assert remaining_groups == sorted(set(roots.values()))
    assert {row.doc_id for row in deduplicated} == {row[2] for row in expected}


def test_sample_corpus(spark, ordinary):
    rows = queries.read(spark, ordinary, "documents").collect()
    corpus.assert_rows_equal(
        queries.near_duplicates(spark, ordinary), brute_force_groups(rows)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(corpus.table(spark, [])).count() == 0
