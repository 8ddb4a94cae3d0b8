"""Weighted mixing of sources using Sainte-Laguë apportionment.

1. The word budget is allocated by weight. No source is read more than ``max_repeats`` times, and
   any shortfall is redistributed to the other sources.
2. The mix consists of fixed-size blocks of words. Each block (a "seat" in apportionment terms) is
   allocated to the source with the highest quotient ``target / (2 * blocks + 1)``, excluding
   sources that have reached their target. Consecutive seats form a shard, so every shard has
   integer quotas close to the overall proportions.
3. Each source's documents are concatenated in a seeded order, once per epoch, and the resulting
   stream is split into blocks. A seeded permutation selects the block for each seat, exhausting one
   epoch of the source before starting the next.

Running totals and ranks are computed in slices, so a large source never ends up in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions import named
from rigtally.llm.columns import (
    WHITE_SPACE,
    WORD_PATTERN,
    bind,
    document_key,
    indices,
    text_or_empty,
    extract_words,
)
from rigtally.operators.joins import lookup_join
from rigtally.operators.ordering import with_ordered_sums, with_row_number
from rigtally.sources.literals import create_literal_df
from rigtally.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_BLOCKS_PER_ROW = 4096
# A prime larger than any block count, so this stride visits each block exactly once.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """Mixing settings. ``budget`` is the size of the mix as a multiple of the corpus word count."""

    budget: float = 1.5
    max_repeats: int = 2
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"Sizes must be positive: {self}")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, with views at shard, document and passage level."""

    _texts: DataFrame
    _documents: DataFrame
    _seats: DataFrame
    _pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` and ``words`` per ``shard`` and ``source``."""
        return self._seats.groupBy("shard", F.col("origin.source").alias("source")).agg(
            F.count("*").alias("blocks"), F.sum("words").alias("words")
        )

    def usage(self) -> DataFrame:
        """Return the number of words ``taken`` and the ``first_shard``, if any, per input row."""
        usage_df = self._pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken"), F.min("shard").alias("first_shard")
        )
        return self._documents.join(usage_df, "row", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "origin.source",
            "first_shard",
        )

    def passages(self) -> DataFrame:
        """Return the mixed corpus, with one row per document span within a block.

        Reading order is ``shard``, ``slot`` (the block's position in the shard) and ``offset`` (the
        span's word offset in the block). Each word keeps its trailing whitespace.
        """
        fields = [
            "shard",
            "slot",
            "offset",
            "origin.source",
            "epoch",
            "first_word",
            "n_words",
        ]
        spans_by_doc = self._pieces.groupBy("key", "row").agg(
            F.collect_list(F.struct(*fields)).alias("pieces")
        )

        def extract_passages(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                span_words = F.slice(words, span["first_word"] + 1, span["n_words"])
                return span.withField("text", F.concat_ws("", span_words))

            return F.transform("pieces", with_text)

        spaced_words = extract_words(F.col("text"), f"{WORD_PATTERN}[{WHITE_SPACE}]*")
        return spans_by_doc.join(self._texts.dropDuplicates(["key"]), "key").select(
            "key.doc_id", F.inline(bind(spaced_words, extract_passages))
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    *,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> MixPlan:
    """Plan a mix in which each source supplies its target, rounded to whole words.

    ``weights`` maps sources to weights, defaulting to 0 for omitted sources. A plain sequence is
    instead cycled over the sources in code point order. Only a source's last block can be partial.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0 and are
    never selected; long texts span as many blocks as needed. Duplicate rows are separate documents,
    and ids may be null. Ties between quotients go to the earlier source. The plan depends on the
    rows and the seed, not on partitioning. Other columns are ignored, and empty input gives an
    empty mix.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        F.struct(named(source_col).cast("string").alias("source")).alias("origin"),
        text_or_empty(text_col).alias("text"),
    )
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = materialize(
        texts.withColumns(
            {"size": word_count, "row": F.monotonically_increasing_id()}
        ).drop("text")
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = _compute_targets(_with_weights(sources, weights), settings)
    allocations = _allocate_blocks(targets, settings)

    seeded_order = [F.xxhash64(F.lit(settings.seed), "key"), "key", "row"]
    doc_offsets = with_ordered_sums(
        doc_sizes, seeded_order, {"end": "size"}, by=["origin"]
    )
    documents = lookup_join(doc_offsets, targets, ["origin"], "inner")
    spans = _pieces(
        documents,
        allocations.withColumn("block", _permuted_block_index(settings)),
        settings,
    )
    return MixPlan(texts.drop("origin"), documents, allocations, spans)


def _source_order() -> Column:
    return F.col("origin.source").asc_nulls_last()


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError("Weights must be given, finite and not negative")
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            sources.sparkSession, zip(weights, values), "source string, weight double"
        ).select(F.struct("source").alias("origin"), "weight")
        return sources.join(F.broadcast(weights_df), "origin", "left").fillna(
            {"weight": 0.0}
        )
    ranked = with_row_number(sources, [_source_order()], "rank")
    weight_index = ((F.col("rank") - 1) % len(values)).cast("int")
    return ranked.withColumn("weight", F.lit(values)[weight_index]).drop("rank")


def _compute_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's target as ``weight * words_per_weight``, capped at its capacity.

    Order the sources by how soon they are exhausted. Assuming that all sources before a given one
    are exhausted gives a lower bound on ``words_per_weight``. The bound is tight for the first
    source that is not exhausted.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * settings.max_repeats
    running_totals = materialize(
        with_ordered_sums(
            sources,
            [F.try_divide(capacity, weight).desc_nulls_first(), "origin"],
            running={"weight_from_here": weight, "supply_from_here": capacity},
            totals={"all_words": "source_size"},
        )
    )
    exhausted_capacity = F.col("all_words") * settings.max_repeats - F.col(
        "supply_from_here"
    )
    remaining_budget = F.col("all_words") * settings.budget - exhausted_capacity
    words_per_weight = (
        running_totals.agg(
            F.max(F.try_divide(remaining_budget, "weight_from_here"))
        ).first()[0]
        or 0.0
    )
    return running_totals.select(
        "origin",
        "source_size",
        F.least(capacity, weight * words_per_weight).alias("target"),
    )


def _allocate_blocks(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per block, with its per-source ``seat`` index, ``words``, shard and slot."""
    block_words = settings.block_words
    seat = F.col("seat")
    target_words = F.round("target").cast("bigint")
    n_blocks = _div(target_words + block_words - 1, block_words)
    batch_start = F.col("batch") * _BLOCKS_PER_ROW
    blocks = (
        targets.withColumn(
            "batch", F.explode(indices(F.ceil(n_blocks / _BLOCKS_PER_ROW)))
        )
        .repartition("origin", "batch")
        .withColumn(
            "step",
            F.explode(indices(F.least(n_blocks - batch_start, F.lit(_BLOCKS_PER_ROW)))),
        )
        .withColumn("seat", batch_start + F.col("step"))
        .select(
            "origin",
            "source_size",
            "seat",
            F.least(target_words - seat * block_words, F.lit(block_words)).alias(
                "words"
            ),
            (F.col("target") / (2 * seat + 1)).alias("quotient"),
        )
    )
    ranked = with_row_number(blocks, [F.desc("quotient"), _source_order()], "rank")
    position = F.col("rank") - 1
    return ranked.withColumns(
        {
            "shard": _div(position, settings.shard_blocks),
            "slot": position % settings.shard_blocks,
        }
    ).drop("quotient", "rank")


def _permuted_block_index(settings: MixSettings) -> Column:
    """Map each ``seat`` to a block index in its source's stream.

    Blocks that lie entirely within one epoch are permuted. A block that crosses an epoch boundary
    keeps its position as the last block of the earlier epoch.
    """
    block_words = settings.block_words
    seat = F.col("seat")
    source_size = F.col("source_size")
    epoch = _div(seat * block_words, source_size)
    start = _div(epoch * source_size + block_words - 1, block_words)
    end = _div((epoch + 1) * source_size, block_words)
    strided_index = seat.cast("decimal(18,0)") * _STRIDE + F.xxhash64(
        F.lit(settings.seed), "origin", epoch
    )
    return F.when(
        seat < end, start + F.pmod(strided_index, end - start).cast("bigint")
    ).otherwise(seat)


def _pieces(
    documents: DataFrame, blocks: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return the spans where documents overlap the selected blocks of their source's stream."""
    block_words = settings.block_words
    start = F.col("start")
    size = F.col("size")
    block_range = F.sequence(
        _div(start, block_words), _div(start + size - 1, block_words)
    )
    doc_blocks = (
        documents.filter(size > 0)
        .withColumn(
            "epoch", F.explode(indices(F.ceil(F.col("target") / F.col("source_size"))))
        )
        .withColumn(
            "start", F.col("epoch") * F.col("source_size") + F.col("end") - size
        )
        .select(
            "origin",
            "key",
            "row",
            "size",
            "epoch",
            "start",
            F.explode(block_range).alias("block"),
        )
    )
    block_start = F.col("block") * block_words
    overlap_start = F.greatest(start, block_start)
    overlap_end = F.least(start + size, block_start + F.col("words"))
    return (
        doc_blocks.join(blocks, ["origin", "block"])
        .withColumns(
            {"offset": overlap_start - block_start, "first_word": overlap_start - start}
        )
        .withColumn("n_words", overlap_end - overlap_start)
        .filter(F.col("n_words") > 0)
    )
