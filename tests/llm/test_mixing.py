"""Tests for source mixing against iterative budget redistribution and Sainte-Laguë allocation."""

import re
from collections import Counter, defaultdict

import pytest

from rigtally.llm import queries
from rigtally.llm.mixing import MixSettings, plan_mix
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SMALL_MIX_SETTINGS = MixSettings(block_words=16, shard_blocks=10)


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while over_cap := [
        s
        for s in uncapped_weights
        if budget * uncapped_weights[s] / sum(uncapped_weights.values()) > 2 * sizes[s]
    ]:
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del uncapped_weights[source]
    return {
        s: (
            targets[s]
            if s in targets
            else budget * uncapped_weights[s] / sum(uncapped_weights.values())
        )
        for s in sources
    }


def brute_force_quotas(targets, settings):
    block_counts, quotas = Counter(), Counter()
    while candidates := [
        s
        for s in targets
        if block_counts[s] * settings.block_words < int(targets[s] + 0.5)
    ]:
        next_source = max(
            candidates,
            key=lambda source: targets[source] / (2 * block_counts[source] + 1),
        )
        quotas[block_counts.total() // settings.shard_blocks, next_source] += 1
        block_counts[next_source] += 1
    return quotas


def check_usage(usage, rows):
    expected = Counter((row[0], len(words(row[1]))) for row in rows)
    assert Counter((row.doc_id, row.size) for row in usage) == expected
    sizes, sampled_words = defaultdict(int), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = brute_force_targets(sizes)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        assert row.size * (row.target >= row.source_size) <= row.taken <= 2 * row.size
    return targets


@pytest.fixture(scope="module")
def rows():
    texts = [corpus.generate_text(n, n * 7 % 45, per_line=5) for n in range(1, 90)]
    sources = ["hot", "hot", "hot", "Z", "é", "b", None]
    rows = [
        (*row, sources[(row[0] or 0) % 7]) for row in corpus.with_edge_case_rows(texts)
    ]
    return [
        *rows,
        (200, corpus.generate_text(0, 2_000), "long"),
        (201, "", "void"),
        (202, "a b", "tiny"),
    ]


def test_targets_quotas_and_passages(spark, as_if_large, rows):
    mix = plan_mix(
        corpus.table(spark, rows, DOCUMENTS_SCHEMA), (3, 1, 2), SMALL_MIX_SETTINGS
    )
    usage = mix.usage().collect()
    expected_targets = check_usage(usage, rows)
    targets = {
        source: next(r.target for r in usage if r.source == source)
        for source in expected_targets
    }
    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas().collect()}
    assert quotas == brute_force_quotas(targets, SMALL_MIX_SETTINGS)

    blocks = defaultdict(list)
    for passage in mix.passages().orderBy("offset").collect():
        word_slice = slice(passage.first_word, passage.first_word + passage.n_words)
        assert words(passage.text) in [
            words(r[1])[word_slice] for r in rows if r[0] == passage.doc_id
        ]
        block = blocks[passage.shard, passage.slot, passage.source]
        assert passage.offset == len(block)
        block += words(passage.text)
    assert sum(map(len, blocks.values())) == sum(row.taken for row in usage)
    partial_block_counts = Counter(
        key[2]
        for key, block in blocks.items()
        if len(block) != SMALL_MIX_SETTINGS.block_words
    )
    assert max(partial_block_counts.values()) == 1


def test_sampling_depends_on_seed_not_partitioning(spark, rows):
    def collect_sample(n_partitions, seed):
        docs = corpus.table(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)
        mix = plan_mix(
            docs, {"hot": 1, None: 0.25}, MixSettings(0.1, block_words=16, seed=seed)
        )
        return Counter(
            mix.usage()
            .filter("taken > 0")
            .select("doc_id", "source", "taken")
            .collect()
        )

    baseline = collect_sample(1, 1)
    assert baseline == collect_sample(5, 1) != collect_sample(1, 2)
    assert {row.source for row in baseline} == {"hot", None}


def test_sample_corpus(spark, ordinary):
    usage = queries.source_mix(spark, ordinary)
    corpus.assert_no_python_udfs(usage)
    check_usage(usage.collect(), queries.read(spark, ordinary, "documents").collect())


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_yields_no_passages(spark, rows):
    mix = plan_mix(corpus.table(spark, rows, DOCUMENTS_SCHEMA), (3, 1, 2))
    corpus.assert_rows_equal(mix.usage(), [(1, 0, 0, 0.0, 0, None, None)] * len(rows))
    assert mix.passages().count() == 0


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        plan_mix(corpus.table(spark, [], DOCUMENTS_SCHEMA), weights)
